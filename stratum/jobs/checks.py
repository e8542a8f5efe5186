"""Entry points of the data-quality checks over raw, silver and gold rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import parse_decimal_comma
from stratum.jobs.common import bronze_rows, gold_rows, silver_rows
from stratum.jobs.extraction import LANDED_RECORDS_SQL
from stratum.operators import quality
from stratum.operators.cleanse import fold_columns
from stratum.schemas import (
    ACCEPTED_COUNTRIES,
    ACCEPTED_TYPES,
    GOLD_COUNT_BOUND,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
)
from stratum.sources import inputs
from stratum.sources.metadata import run_totals
from stratum.sources.records import committed_records

_COORDS = "stack(2, 'longitude', longitude, 'latitude', latitude) as (coordinate, value)"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed run: ids (NULL as one value) found in two or more records."""
    runs = inputs.runs(spark, data_dir)
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id",))
    dup = (
        records.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("duplicated_ids"))
    )
    committed = runs.where("committed").select("run_id")
    return (
        committed.join(dup, "run_id", "left")
        .select("run_id", F.coalesce("duplicated_ids", F.lit(0)).cast("bigint").alias("duplicated_ids"))
        .withColumn("passed", F.col("duplicated_ids") == 0)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed run: records without an id (an all-NULL record from a bad body counts)."""
    runs = inputs.runs(spark, data_dir)
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id",))
    nulls = records.groupBy("run_id").agg(F.count_if(F.col("id").isNull()).alias("null_ids"))
    committed = runs.where("committed").select("run_id")
    return (
        committed.join(nulls, "run_id", "left")
        .select("run_id", F.coalesce("null_ids", F.lit(0)).cast("bigint").alias("null_ids"))
        .withColumn("passed", F.col("null_ids") == 0)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased listing types outside the allow-list; NULL is a violation."""
    rows = fold_columns(bronze_rows(spark, data_dir), ["brewery_type"])
    return quality.violations(rows, quality.accepted_values("brewery_type", ACCEPTED_TYPES))


def check_accepted_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalised countries outside the allow-list; NULL is a violation."""
    rule = quality.accepted_values("country", ACCEPTED_COUNTRIES, normalize=True)
    return quality.violations(bronze_rows(spark, data_dir), rule)


def check_format_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose masked postal code is neither DDDDD nor DDDDD-DDDD; NULL passes."""
    rule = quality.format_mask("postal_code")
    return quality.violations(bronze_rows(spark, data_dir), rule).select("id", "postal_code")


def check_decimal_separator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and coordinates whose raw text holds a comma."""
    return (
        bronze_rows(spark, data_dir)
        .selectExpr("id", _COORDS)
        .where(F.col("value").contains(","))
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and coordinates whose parsed value lies beyond the valid range (NaN included)."""
    parsed = bronze_rows(spark, data_dir).select(
        "id",
        parse_decimal_comma("longitude").alias("longitude"),
        parse_decimal_comma("latitude").alias("latitude"),
    )
    lo = F.when(F.col("coordinate") == "longitude", F.lit(LONGITUDE_RANGE[0])).otherwise(LATITUDE_RANGE[0])
    hi = F.when(F.col("coordinate") == "longitude", F.lit(LONGITUDE_RANGE[1])).otherwise(LATITUDE_RANGE[1])
    v = F.col("value")
    beyond = v.isNotNull() & (F.isnan(v) | (v < lo) | (v > hi))
    return parsed.selectExpr("id", _COORDS).where(beyond)


def check_url_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose URL is neither empty nor starts with 'http'; NULL passes."""
    rule = quality.prefix_or_empty("website_url")
    return quality.violations(bronze_rows(spark, data_dir), rule).select("id", "website_url")


def check_upper_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold groups whose count is above the fixed bound."""
    gold = gold_rows(spark, data_dir)
    return quality.violations(gold, quality.at_most("count", GOLD_COUNT_BOUND))


def check_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold groups above Tukey's upper fence of the counts (exact quartiles)."""
    return quality.iqr_outliers(gold_rows(spark, data_dir), "count").select(
        "city", "brewery_type", "count", "fence"
    )


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: the record total its metadata reports over all shards must be above zero."""
    runs = inputs.runs(spark, data_dir).select("run_id")
    totals = run_totals(inputs.meta_calls(spark, data_dir))
    return runs.join(totals, "run_id", "left").select(
        "run_id",
        F.col("total").cast("bigint").alias("total"),
        F.coalesce(F.col("total") > 0, F.lit(False)).alias("passed"),
    )


def check_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver suite in one pass: each rule's violations and verdict."""
    return quality.report(silver_rows(spark, data_dir), quality.silver_rules())


def check_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold suite: the fixed bound (error) and the IQR fence (warn)."""
    return quality.gold_rules(gold_rows(spark, data_dir))


# --- Reference SQL (DuckDB, over the input tables as views) used by the tests ----------------------

NEWEST_RUN_RECORDS_SQL = f"""
SELECT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
       country, longitude, latitude, phone, website_url, state, street
FROM ({LANDED_RECORDS_SQL})
WHERE run_id = (SELECT run_id FROM extraction_runs WHERE committed ORDER BY snapshot_id DESC LIMIT 1)
"""

DUPLICATED_IDS_PER_RUN_SQL = f"""
WITH recs AS (SELECT l.run_id, l.id FROM ({LANDED_RECORDS_SQL}) l
              JOIN extraction_runs r USING (run_id) WHERE r.committed),
dups AS (SELECT run_id, count(*) AS duplicated_ids FROM (
           SELECT run_id, id FROM recs GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id)
SELECT r.run_id, coalesce(d.duplicated_ids, 0)::BIGINT AS duplicated_ids,
       coalesce(d.duplicated_ids, 0) = 0 AS passed
FROM extraction_runs r LEFT JOIN dups d USING (run_id) WHERE r.committed
"""

NULL_IDS_PER_RUN_SQL = f"""
WITH recs AS (SELECT l.run_id, l.id FROM ({LANDED_RECORDS_SQL}) l
              JOIN extraction_runs r USING (run_id) WHERE r.committed),
nulls AS (SELECT run_id, count(*) FILTER (WHERE id IS NULL) AS null_ids FROM recs GROUP BY run_id)
SELECT r.run_id, coalesce(n.null_ids, 0)::BIGINT AS null_ids, coalesce(n.null_ids, 0) = 0 AS passed
FROM extraction_runs r LEFT JOIN nulls n USING (run_id) WHERE r.committed
"""

BAD_POSTAL_MASKS_SQL = f"""
SELECT id, postal_code FROM ({NEWEST_RUN_RECORDS_SQL})
WHERE postal_code IS NOT NULL
  AND translate(postal_code, '0123456789', 'DDDDDDDDDD') NOT IN ('DDDDD', 'DDDDD-DDDD')
"""

COMMA_COORDINATES_SQL = f"""
SELECT id, 'longitude' AS coordinate, longitude AS value FROM ({NEWEST_RUN_RECORDS_SQL})
WHERE contains(longitude, ',')
UNION ALL
SELECT id, 'latitude' AS coordinate, latitude AS value FROM ({NEWEST_RUN_RECORDS_SQL})
WHERE contains(latitude, ',')
"""

BAD_URL_PREFIXES_SQL = f"""
SELECT id, website_url FROM ({NEWEST_RUN_RECORDS_SQL})
WHERE website_url IS NOT NULL AND website_url <> '' AND NOT starts_with(website_url, 'http')
"""

# Decimal text accepted as one number (the SQL form of the coordinate parser's pattern).
NUMBER_PATTERN = "\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\\s*"

COORDINATES_BEYOND_RANGE_SQL = f"""
WITH parsed AS (
  SELECT id,
    CASE WHEN regexp_full_match(replace(longitude, ',', '.'), '{NUMBER_PATTERN}')
         THEN TRY_CAST(trim(replace(longitude, ',', '.')) AS FLOAT) END AS longitude,
    CASE WHEN regexp_full_match(replace(latitude, ',', '.'), '{NUMBER_PATTERN}')
         THEN TRY_CAST(trim(replace(latitude, ',', '.')) AS FLOAT) END AS latitude
  FROM ({NEWEST_RUN_RECORDS_SQL}))
SELECT id, 'longitude' AS coordinate, longitude AS value FROM parsed
WHERE isnan(longitude) OR longitude < -180 OR longitude > 180
UNION ALL
SELECT id, 'latitude' AS coordinate, latitude AS value FROM parsed
WHERE isnan(latitude) OR latitude < -90 OR latitude > 90
"""
