"""Entry points of the analyses over raw, silver and gold rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.jobs.common import bronze_rows, gold_rows, silver_rows
from stratum.jobs.checks import NEWEST_RUN_RECORDS_SQL, NUMBER_PATTERN
from stratum.operators import summarize
from stratum.operators.cleanse import to_silver
from stratum.operators.sampling import repeatable_sample
from stratum.schemas import (
    ACCEPTED_COUNTRIES,
    ACCEPTED_TYPES,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    RAW_FIELDS,
)
from stratum.functions import fold_case, lower_trim, mask_digits, parse_decimal_comma, in_range
from stratum.sources import inputs, tables
from stratum.sources.landing import PAGE_KEY, require_latest_committed
from stratum.sources.records import placed_records
from stratum.workspace import job_root


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver column: NULLs, empty strings and distinct non-NULL values."""
    return summarize.profile_columns(silver_rows(spark, data_dir))


def postal_mask_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postal codes counted by shape (digits as 'D', ASCII letters as 'A')."""
    return summarize.shape_profile(bronze_rows(spark, data_dir), "postal_code")


def state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose state_province differs from state (NULL equals only NULL)."""
    return bronze_rows(spark, data_dir).where(
        ~F.col("state_province").eqNullSafe(F.col("state"))
    ).select("id", "state_province", "state")


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the most listings (ties by name), from the gold counts."""
    per_city = (
        gold_rows(spark, data_dir)
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.sum("count").cast("bigint").alias("listings"))
    )
    return summarize.top_n(per_city, "city", "listings", 10)


def type_by_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver listings by country, state and type with subtotals and a grand total."""
    out = summarize.rollup_counts(silver_rows(spark, data_dir), ["country", "state", "brewery_type"])
    return out.withColumn("count", F.col("count").cast("bigint"))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver listings per one-degree latitude/longitude cell."""
    return summarize.grid_counts(silver_rows(spark, data_dir))


def sample_for_review(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About 1% of silver listings per type, each row drawn independently (seeded)."""
    run_id, _ = require_latest_committed(inputs.runs(spark, data_dir))
    pages = inputs.page_responses(spark, data_dir).where(F.col("run_id") == run_id)
    place = [*PAGE_KEY, "position"]
    return to_silver(repeatable_sample(placed_records(pages), place, fraction, seed).drop(*place))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows tagged with every rule they break; written as a quarantine table and a clean table.

    The page bodies are parsed once. Duplicate ids are found with a grouped count (partial aggregation)
    and attached with a join on non-NULL ids only; whether the NULL id repeats is one scalar, so the
    many NULL-id rows never meet in one join partition.
    """
    rows = bronze_rows(spark, data_dir).checkpoint()
    null_repeats = rows.agg(F.count_if(F.col("id").isNull()) > 1).scalar()
    dup_ids = (
        rows.where(F.col("id").isNotNull())
        .groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("id", F.lit(True).alias("dup"))
    )
    named = rows.where(F.col("id").isNotNull()).join(dup_ids, "id", "left")
    nameless = rows.where(F.col("id").isNull()).withColumn("dup", F.lit(null_repeats))
    tagged = named.withColumn("dup", F.coalesce("dup", F.lit(False))).unionByName(nameless)
    lon = parse_decimal_comma("longitude")
    lat = parse_decimal_comma("latitude")
    t = fold_case("brewery_type")
    c = lower_trim("country")
    rules = [
        ("null_id", F.col("id").isNull()),
        ("duplicate_id", F.col("dup")),
        ("bad_type", ~F.coalesce(t.isin(ACCEPTED_TYPES), F.lit(False))),
        ("bad_country", ~F.coalesce(c.isin(ACCEPTED_COUNTRIES), F.lit(False))),
        ("bad_postal", F.col("postal_code").isNotNull() & ~mask_digits("postal_code").isin("DDDDD", "DDDDD-DDDD")),
        ("comma_longitude", F.coalesce(F.col("longitude").contains(","), F.lit(False))),
        ("comma_latitude", F.coalesce(F.col("latitude").contains(","), F.lit(False))),
        ("range_longitude", lon.isNotNull() & ~in_range(lon, *LONGITUDE_RANGE)),
        ("range_latitude", lat.isNotNull() & ~in_range(lat, *LATITUDE_RANGE)),
        ("bad_url", F.col("website_url").isNotNull() & (F.col("website_url") != "") & ~F.col("website_url").startswith("http")),
    ]
    ordered = sorted(rules, key=lambda r: r[0])
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in ordered]), lambda x: x.isNotNull()
    )
    out = tagged.select(*RAW_FIELDS, reasons.alias("reasons"))
    root = job_root(spark, data_dir, "quarantine_rows")
    tables.overwrite(out.where(F.size("reasons") > 0), f"{root}/quarantine")
    tables.overwrite(out.where(F.size("reasons") == 0).drop("reasons"), f"{root}/clean")
    return tables.read(spark, f"{root}/quarantine").select("id", "reasons")


def approx_count_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and upper percentiles of gold counts from a quantile sketch (no exact sort);
    every value is a count present in gold, within 1/accuracy of n in rank."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    est = gold_rows(spark, data_dir).agg(F.percentile_approx("count", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint"),
    )


# --- Reference SQL (DuckDB, over the input tables as views) used by the tests ----------------------

STATE_MISMATCHES_SQL = f"""
SELECT id, state_province, state FROM ({NEWEST_RUN_RECORDS_SQL})
WHERE state_province IS DISTINCT FROM state
"""

_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

POSTAL_SHAPES_SQL = f"""
SELECT translate(postal_code, '0123456789{_LETTERS}', '{"D" * 10}{"A" * len(_LETTERS)}') AS mask,
       count(*)::BIGINT AS records
FROM ({NEWEST_RUN_RECORDS_SQL}) GROUP BY 1
"""

ONE_DEGREE_CELLS_SQL = f"""
WITH parsed AS (
  SELECT
    CASE WHEN regexp_full_match(replace(longitude, ',', '.'), '{NUMBER_PATTERN}')
         THEN TRY_CAST(trim(replace(longitude, ',', '.')) AS FLOAT) END AS lon,
    CASE WHEN regexp_full_match(replace(latitude, ',', '.'), '{NUMBER_PATTERN}')
         THEN TRY_CAST(trim(replace(latitude, ',', '.')) AS FLOAT) END AS lat
  FROM ({NEWEST_RUN_RECORDS_SQL})),
reset AS (
  SELECT CASE WHEN isnan(lon) OR lon < -180 OR lon > 180 THEN 0::FLOAT ELSE lon END AS lon,
         CASE WHEN isnan(lat) OR lat < -90 OR lat > 90 THEN 0::FLOAT ELSE lat END AS lat
  FROM parsed WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT floor(lat)::INTEGER AS lat_cell, floor(lon)::INTEGER AS lon_cell, count(*)::BIGINT AS listings
FROM reset GROUP BY 1, 2
"""
