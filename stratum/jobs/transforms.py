"""Entry points of the column operators and the simple summaries, applied to the change feed
(every row, redeliveries included) or to the landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import functions as fx
from stratum.operators.summarize import count_by as count_rows
from stratum.operators.summarize import distinct_values as distinct_of
from stratum.operators.summarize import duplicate_keys as duplicates_of
from stratum.schemas import LATITUDE_RANGE, LONGITUDE_RANGE
from stratum.sources import inputs
from stratum.sources.records import run_records


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """name, country, state and street lower-cased and stripped of outer spaces."""
    ch = inputs.listing_changes(spark, data_dir)
    return ch.select("change_id", *[fx.lower_trim(c).alias(c) for c in ("name", "country", "state", "street")])


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """brewery_type and city lower-cased with their spaces kept."""
    ch = inputs.listing_changes(spark, data_dir)
    return ch.select("change_id", *[fx.fold_case(c).alias(c) for c in ("brewery_type", "city")])


def merge_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three address lines merged into one address value."""
    ch = inputs.listing_changes(spark, data_dir)
    return ch.select("change_id", fx.merge_address("address_1", "address_2", "address_3").alias("address"))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row without the address lines and the redundant region column."""
    ch = inputs.read_input(spark, data_dir, inputs.CHANGES)
    return ch.drop("address_1", "address_2", "address_3", "state_province")


def parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates read as 32-bit floats, a decimal comma allowed; no range rule."""
    ch = inputs.listing_changes(spark, data_dir)
    return ch.select(
        "change_id",
        fx.parse_decimal_comma("longitude").alias("longitude"),
        fx.parse_decimal_comma("latitude").alias("latitude"),
    )


def reset_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed coordinates with values beyond their range (NaN included) set to 0."""
    ch = inputs.listing_changes(spark, data_dir)
    return ch.select(
        "change_id",
        fx.reset_out_of_range(fx.parse_decimal_comma("longitude"), *LONGITUDE_RANGE).alias("longitude"),
        fx.reset_out_of_range(fx.parse_decimal_comma("latitude"), *LATITUDE_RANGE).alias("latitude"),
    )


def sanitize_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs kept when they start with 'http', else ''."""
    ch = inputs.listing_changes(spark, data_dir)
    return ch.select("change_id", fx.sanitize_url("website_url").alias("website_url"))


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per exact (city, brewery_type); NULL is one value."""
    ch = inputs.listing_changes(spark, data_dir)
    return count_rows(ch, ["city", "brewery_type"]).select(
        "city", "brewery_type", F.col("count").cast("bigint").alias("count")
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact brewery_type values of the feed, NULL included."""
    return distinct_of(inputs.listing_changes(spark, data_dir), "brewery_type")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, listing ids (NULL as one value) found in more than one landed record."""
    records = run_records(inputs.page_responses(spark, data_dir), keep=("run_id",))
    return duplicates_of(records, ["run_id", "id"]).select(
        "run_id", "id", F.col("count").cast("bigint").alias("count")
    )


def city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities the gold grouping would split: one key (lower-cased, stripped) with two or more raw
    spellings, listed in code-point order, and the number of rows with any of them.

    Rows are first counted per raw spelling (a partial aggregation), so the per-key list holds
    one entry per spelling, never one per row.
    """
    ch = inputs.listing_changes(spark, data_dir).where((F.col("op") != "delete") & F.col("city").isNotNull())
    per_spelling = ch.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy(fx.lower_trim("city").alias("city_key"))
        .agg(
            F.sort_array(F.collect_list("city")).alias("spellings"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.size("spellings") >= 2)
    )


# --- Reference SQL (DuckDB, over the input tables as views) used by the tests ----------------------

CITY_TYPE_COUNTS_SQL = """
SELECT city, brewery_type, count(*)::BIGINT AS count FROM listing_changes GROUP BY ALL
"""

DISTINCT_TYPES_SQL = "SELECT DISTINCT brewery_type FROM listing_changes"

ROWS_WITHOUT_MERGED_COLUMNS_SQL = """
SELECT change_id, op, changed_at, received_at, id, name, brewery_type, city, postal_code, country,
       longitude, latitude, phone, website_url, state, street
FROM listing_changes
"""

SANITIZED_URLS_SQL = """
SELECT change_id, CASE WHEN starts_with(website_url, 'http') THEN website_url ELSE '' END AS website_url
FROM listing_changes
"""

PARSED_COORDINATES_SQL = """
SELECT change_id,
  CASE WHEN regexp_full_match(replace(longitude, ',', '.'),
            '\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\\s*')
       THEN TRY_CAST(trim(replace(longitude, ',', '.')) AS FLOAT) END AS longitude,
  CASE WHEN regexp_full_match(replace(latitude, ',', '.'),
            '\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\\s*')
       THEN TRY_CAST(trim(replace(latitude, ',', '.')) AS FLOAT) END AS latitude
FROM listing_changes
"""

RESET_COORDINATES_SQL = f"""
SELECT change_id,
  CASE WHEN longitude IS NULL THEN NULL
       WHEN isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 0::FLOAT
       ELSE longitude END AS longitude,
  CASE WHEN latitude IS NULL THEN NULL
       WHEN isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 0::FLOAT
       ELSE latitude END AS latitude
FROM ({PARSED_COORDINATES_SQL})
"""

MERGED_ADDRESSES_SQL = """
WITH j AS (SELECT change_id, coalesce(address_1, '') || '|' || coalesce(address_2, '') || '|'
                  || coalesce(address_3, '') AS joined FROM listing_changes)
SELECT change_id, CASE WHEN joined = '||' THEN NULL
                       ELSE trim(lower(replace(joined, '||', '')), ' ') END AS address
FROM j
"""
