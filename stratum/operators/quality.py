"""Data-quality rules: each yields a lazy violations DataFrame and a count, never a driver-side list.

A :class:`Rule` measures violations in one of three ways:

* ``rows``       rows matching a predicate (e.g. a NULL key, a comma in a coordinate);
* ``values``     distinct values of a column that match a predicate, NULL counting as one value
                 (e.g. types outside an allow-list);
* ``duplicates`` distinct values of a key seen in more than one row, NULL counting as one value.

:func:`report` evaluates a whole suite with one aggregation for all ``rows`` and ``values`` rules
(one scan, no matter how many rules) plus one grouped count per ``duplicates`` rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import in_range, lower_trim, mask_digits
from stratum.schemas import (
    ACCEPTED_COUNTRIES,
    ACCEPTED_TYPES,
    GOLD_COUNT_BOUND,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    POSTAL_MASKS,
    URL_PREFIX,
)

ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """One data-quality rule: a name, a severity, how violations are measured and the test."""

    name: str
    severity: str
    kind: str  # "rows", "values" or "duplicates"
    column: str | None = None
    predicate: Callable[[], Column] | None = None  # violation test; built lazily per use
    value: Callable[[], Column] | None = None  # value a "values" rule reports (default: column)

    def value_col(self) -> Column:
        return self.value() if self.value is not None else F.col(self.column)


class QualityError(RuntimeError):
    """Raised when an error-severity rule has violations; carries the report rows."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        names = ", ".join(f"{r['rule']}={r['violations']}" for r in failed)
        super().__init__(f"data-quality gate failed: {names}")


# --- rule constructors -------------------------------------------------------------------------


def unique(col: str, name: str | None = None, severity: str = ERROR) -> Rule:
    """Values of ``col`` (NULL as one value) found in more than one row."""
    return Rule(name or f"unique_{col}", severity, "duplicates", col)


def not_null(col: str, name: str | None = None, severity: str = ERROR) -> Rule:
    """Rows whose ``col`` is NULL ('' passes)."""
    return Rule(name or f"not_null_{col}", severity, "rows", col, lambda: F.col(col).isNull())


def accepted_values(
    col: str, allowed: Sequence[str], name: str | None = None, severity: str = ERROR,
    normalize: bool = False,
) -> Rule:
    """Distinct values outside ``allowed``; NULL is a violation (it is not in the list).
    With ``normalize`` the values are lower-cased and stripped first and reported that way."""
    value = (lambda: lower_trim(col)) if normalize else (lambda: F.col(col))
    allowed = list(allowed)

    def outside() -> Column:
        return ~F.coalesce(value().isin(allowed), F.lit(False))

    return Rule(name or f"accepted_{col}", severity, "values", col, outside, value)


def format_mask(col: str, masks: Sequence[str] = POSTAL_MASKS, name: str | None = None,
                severity: str = WARN) -> Rule:
    """Rows whose digit mask is none of ``masks``; NULL passes."""
    masks = list(masks)
    return Rule(
        name or f"{col}_mask", severity, "rows", col,
        lambda: F.col(col).isNotNull() & ~mask_digits(col).isin(masks),
    )


def no_decimal_comma(col: str, name: str | None = None, severity: str = ERROR) -> Rule:
    """Rows whose value, as text, holds a comma; NULL passes."""
    return Rule(
        name or f"{col}_comma", severity, "rows", col,
        lambda: F.coalesce(F.col(col).cast("string").contains(","), F.lit(False)),
    )


def in_bounds(col: str, lo: float, hi: float, name: str | None = None, severity: str = ERROR) -> Rule:
    """Rows beyond [lo, hi] (NaN included); the bounds and NULL pass."""
    return Rule(
        name or f"{col}_range", severity, "rows", col,
        lambda: F.col(col).isNotNull() & ~in_range(col, lo, hi),
    )


def prefix_or_empty(col: str, prefix: str = URL_PREFIX, name: str | None = None,
                    severity: str = ERROR) -> Rule:
    """Rows whose value is neither '' nor starts with ``prefix``; NULL passes."""
    return Rule(
        name or f"{col}_prefix", severity, "rows", col,
        lambda: F.col(col).isNotNull() & (F.col(col) != "") & ~F.col(col).startswith(prefix),
    )


def at_most(col: str, bound: float, name: str | None = None, severity: str = ERROR) -> Rule:
    """Rows whose value is above ``bound``; the bound itself passes."""
    return Rule(name or f"{col}_at_most_{bound}", severity, "rows", col, lambda: F.col(col) > bound)


# --- evaluation ----------------------------------------------------------------------------------


def violations(df: DataFrame, rule: Rule) -> DataFrame:
    """The violations of one rule, lazily: offending rows, distinct values, or duplicated keys."""
    if rule.kind == "rows":
        return df.where(rule.predicate())
    if rule.kind == "values":
        return df.where(rule.predicate()).select(rule.value_col().alias(rule.column)).distinct()
    if rule.kind == "duplicates":
        return df.groupBy(rule.column).agg(F.count(F.lit(1)).alias("count")).where("count > 1")
    raise ValueError(f"unknown rule kind {rule.kind}")


def _measure(rule: Rule) -> Column:
    if rule.kind == "rows":
        return F.count_if(rule.predicate())
    value = rule.value_col()
    bad = rule.predicate()
    distinct_non_null = F.count_distinct(F.when(bad, value))
    null_seen = F.coalesce(F.max(F.when(bad & value.isNull(), F.lit(1))), F.lit(0))
    return distinct_non_null + null_seen


def report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, severity, violations, passed — in the order of ``rules``."""
    parts = []
    scan_rules = [r for r in rules if r.kind in ("rows", "values")]
    if scan_rules:
        wide = df.agg(*[_measure(r).cast("bigint").alias(f"v{i}") for i, r in enumerate(scan_rules)])
        pairs = ", ".join(f"{i}, '{r.name}', '{r.severity}', v{i}" for i, r in enumerate(scan_rules))
        parts.append(
            wide.selectExpr(f"stack({len(scan_rules)}, {pairs}) as (pos, rule, severity, violations)")
        )
    for r in rules:
        if r.kind == "duplicates":
            counted = violations(df, r).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
            parts.append(
                counted.select(
                    F.lit(-1).alias("pos"), F.lit(r.name).alias("rule"),
                    F.lit(r.severity).alias("severity"), "violations",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {r.name: i for i, r in enumerate(rules)}
    order_col = F.lit(None).cast("int")
    for name, i in order.items():
        order_col = F.when(F.col("rule") == name, F.lit(i)).otherwise(order_col)
    return (
        out.withColumn("pos", order_col)
        .orderBy("pos")
        .select("rule", "severity", "violations", (F.col("violations") == 0).alias("passed"))
    )


def gate_unique(df: DataFrame, col: str) -> None:
    """Fail (before anything is written) when ``col`` has a value, NULL included, seen twice."""
    n = violations(df, unique(col)).limit(1).count()
    if n:
        sample = [r.asDict() for r in violations(df, unique(col)).limit(5).collect()]
        raise QualityError([{"rule": f"unique_{col}", "violations": f">=1, e.g. {sample}"}])


# --- the directory's suites ----------------------------------------------------------------------


def silver_rules() -> list[Rule]:
    """The silver suite: key, country, coordinate and URL rules block; type and postal warn."""
    return [
        unique("id", "unique_id"),
        not_null("id", "not_null_id"),
        accepted_values("country", ACCEPTED_COUNTRIES, "accepted_country", ERROR, normalize=True),
        no_decimal_comma("longitude", "longitude_comma"),
        no_decimal_comma("latitude", "latitude_comma"),
        in_bounds("longitude", *LONGITUDE_RANGE, name="longitude_range"),
        in_bounds("latitude", *LATITUDE_RANGE, name="latitude_range"),
        prefix_or_empty("website_url", URL_PREFIX, "url_prefix"),
        accepted_values("brewery_type", ACCEPTED_TYPES, "accepted_type", WARN),
        format_mask("postal_code", POSTAL_MASKS, "postal_mask", WARN),
    ]


def iqr_fence(df: DataFrame, col: str = "count", k: float = 1.5) -> Column:
    """Tukey's upper fence Q3 + k (Q3 - Q1) with exact, linearly interpolated quartiles, as an
    aggregate expression."""
    q1 = F.percentile(F.col(col), 0.25)
    q3 = F.percentile(F.col(col), 0.75)
    return q3 + F.lit(k) * (q3 - q1)


def iqr_outliers(df: DataFrame, col: str = "count", k: float = 1.5) -> DataFrame:
    """Rows above the upper fence, with the fence on every row.

    The fence is a scalar subquery: Spark evaluates the one-row aggregate once and uses its value in
    the filter, so the rows stay in their partitions (no window over the whole frame, no join).
    """
    fence = df.agg(iqr_fence(df, col, k)).scalar()
    return df.where(F.col(col) > fence).withColumn("fence", fence.cast("double"))


def gold_rules(gold: DataFrame) -> DataFrame:
    """The gold suite as report rows: the fixed bound (error) and the IQR fence (warn)."""
    fence = gold.agg(iqr_fence(gold)).scalar()
    counted = gold.agg(
        F.count_if(F.col("count") > GOLD_COUNT_BOUND).cast("bigint").alias("bound"),
        F.count_if(F.col("count") > fence).cast("bigint").alias("iqr"),
    )
    return counted.selectExpr(
        f"stack(2, 'count_at_most_{GOLD_COUNT_BOUND}', '{ERROR}', bound, "
        f"'iqr_fence', '{WARN}', iqr) as (rule, severity, violations)"
    ).withColumn("passed", F.col("violations") == 0)
