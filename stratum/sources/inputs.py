"""Reading the input tables of a directory extraction from a folder of Parquet files.

The four tables are ``extraction_runs`` (one row per run), ``meta_calls`` (metadata requests),
``page_responses`` (one row per page request, the largest in bytes) and ``listing_changes`` (the
change feed, the largest in rows). Reads are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.schemas import RAW_FIELDS

RUNS = "extraction_runs"
META = "meta_calls"
PAGES = "page_responses"
CHANGES = "listing_changes"

# The most runs a job will broadcast as a dimension table (one row per extraction run).
MAX_RUNS = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table in a folder of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, all columns (lazy; pruning and filters reach the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extraction runs: one row per run."""
    return read_input(spark, data_dir, RUNS).select(
        "run_id", "snapshot_id", "started_at", "finished_at", "committed", "per_page", "page_limit"
    )


def meta_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata responses, one row per request to one shard."""
    return read_input(spark, data_dir, META).select(
        "call_id", "run_id", "shard", "called_at", "status", "body"
    )


def page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page responses, one row per page request, with the JSON body."""
    return read_input(spark, data_dir, PAGES).select(
        "response_id", "run_id", "shard", "page", "per_page", "status", "fetched_at", "body"
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed, one row per delivered listing version."""
    return read_input(spark, data_dir, CHANGES).select(
        "change_id", "op", "changed_at", "received_at", *RAW_FIELDS
    )


def checked_broadcast(df: DataFrame, max_rows: int = MAX_RUNS) -> DataFrame:
    """Broadcast a dimension only after checking that it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unhinted and the planner picks a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
