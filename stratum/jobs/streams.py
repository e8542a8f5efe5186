"""Entry points of the streaming jobs: each reads an input table as a stream, runs until it has
caught up, and returns the stored result. Rerunning resumes from the checkpoint, so input that
was already processed is not applied again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import changes as ch
from stratum.sources import inputs, tables
from stratum.streaming import feeds
from stratum.workspace import job_root


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page responses as a stream; every record of each status-200 response appended to a raw
    table (retries and double fetches included)."""
    root = job_root(spark, data_dir, "stream_bronze_append")
    feeds.append_raw_records(
        spark, inputs.table_path(data_dir, inputs.PAGES), f"{root}/raw", f"{root}/checkpoint"
    )
    return feeds.read_raw_records(spark, f"{root}/raw")


def stream_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed as a stream, merged per micro-batch into the current-listings table."""
    root = job_root(spark, data_dir, "stream_listing_upsert")
    store = ch.ListingStore(listings=f"{root}/listings")
    feeds.upsert_listings(
        spark, inputs.table_path(data_dir, inputs.CHANGES), store, f"{root}/checkpoint"
    )
    return ch.read_current(spark, store)


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed as a stream, keeping gold counts per city and type current per batch."""
    root = job_root(spark, data_dir, "stream_gold_counts")
    store = ch.ListingStore(listings=f"{root}/listings", gold=f"{root}/gold")
    feeds.upsert_listings(
        spark, inputs.table_path(data_dir, inputs.CHANGES), store, f"{root}/checkpoint"
    )
    return ch.read_gold(spark, store)


def stream_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per hour of event time and kind from the feed stream, with a one-day watermark."""
    root = job_root(spark, data_dir, "stream_change_windows")
    source = inputs.table_path(data_dir, inputs.CHANGES)
    start = inputs.listing_changes(spark, data_dir).agg(F.min("received_at")).first()[0]
    feeds.count_change_windows(spark, source, f"{root}/windows", f"{root}/checkpoint", start)
    return tables.read_or_empty(spark, f"{root}/windows", feeds.WINDOW_SCHEMA)
