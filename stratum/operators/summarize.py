"""Aggregations over listing tables.

All counts are ``groupBy`` aggregations, which Spark computes partially before the shuffle: a key
holding a large share of the rows (a hot city, the NULL id) costs one row per map task in the
exchange, so skewed keys do not concentrate raw rows in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import mask_shape


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key tuple; NULL is a group of its own and absent combinations give no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Key tuples seen more than once, with their counts. Nothing is removed from ``df``."""
    return count_by(df, keys, count_col).where(F.col(count_col) > 1)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The values ``col`` takes, NULL included (at most one NULL row)."""
    return df.select(col).distinct()


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows for display; ordered first only when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_n(
    df: DataFrame, key: str, value: str, n: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """The ``n`` keys with the greatest value (ties: key ascending), ranked from 1.

    ``orderBy(...).limit(n)`` plans as a TakeOrderedAndProject: each task keeps its own top n and
    only those reach the final merge, so no global sort of the input happens.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), key, value)


def rollup_counts(df: DataFrame, levels: Sequence[str], name: str = "count") -> DataFrame:
    """Counts at every prefix of ``levels`` plus a grand total, with ``level`` = number of grouped
    columns. A grouped NULL stays a group of its own, told apart from a subtotal by ``level``."""
    grouping = F.grouping_id(*levels)
    n = len(levels)
    level = F.lit(n)
    for i in range(n):
        # each rolled-up column sets one bit of grouping_id, so the level is n minus set bits
        level = level - F.shiftright(grouping, i).bitwiseAND(F.lit(1))
    return df.rollup(*levels).agg(F.count(F.lit(1)).alias(name), level.cast("int").alias("level")).select(
        "level", *levels, name
    )


def shape_profile(df: DataFrame, col: str, mask_col: str = "mask", name: str = "records") -> DataFrame:
    """Rows per masked shape of ``col`` (digits as 'D', ASCII letters as 'A'); NULL is one group."""
    return df.select(mask_shape(col).alias(mask_col)).groupBy(mask_col).agg(
        F.count(F.lit(1)).alias(name)
    )


def grid_counts(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Listings per one-degree cell; rows without both coordinates are left out."""
    return (
        df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
        .select(
            F.floor(F.col(lat)).cast("int").alias("lat_cell"),
            F.floor(F.col(lon)).cast("int").alias("lon_cell"),
        )
        .groupBy("lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: NULL count, '' count (0 for non-text) and distinct non-NULL values.

    One aggregation computes every column's counts; the exact distinct counts share one expansion
    of the input (Spark's plan for several distinct aggregates) instead of one job per column.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        is_text = f.dataType.typeName() == "string"
        aggs += [
            F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
            (F.count_if(c == "") if is_text else F.lit(0).cast("bigint")).alias(f"{f.name}__empties"),
            F.count_distinct(c).alias(f"{f.name}__distinct"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{f.name}', `{f.name}__nulls`, `{f.name}__empties`, `{f.name}__distinct`" for f in df.schema.fields
    )
    return wide.selectExpr(
        f"stack({len(df.schema.fields)}, {stack}) as (column_name, nulls, empties, distinct_values)"
    )
