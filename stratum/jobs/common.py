"""Shared inputs of the entry points: newest-run bronze rows, silver rows and gold rows.

The analytic jobs compute their layer input lazily from the raw tables (no write), exactly as the
layer jobs would store it; the layer jobs themselves write and read back through
:mod:`stratum.plans.layers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.operators.cleanse import as_stored_city, to_silver
from stratum.plans.layers import gold_counts, newest_run_records
from stratum.sources import inputs


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the newest committed run with the 16 raw text fields."""
    _, _, records = newest_run_records(
        inputs.runs(spark, data_dir), inputs.page_responses(spark, data_dir)
    )
    return records


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed newest-run records, as build_silver writes them (before storage)."""
    return to_silver(bronze_rows(spark, data_dir))


def stored_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows as the partitioned table returns them: a city of '' reads as NULL."""
    return as_stored_city(silver_rows(spark, data_dir))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (city, brewery_type) over stored silver rows."""
    return gold_counts(stored_silver_rows(spark, data_dir))
