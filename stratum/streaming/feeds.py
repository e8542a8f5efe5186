"""Structured Streaming jobs over page responses and the change feed.

Sources are folders (or files) of Parquet rows read with a fixed schema; each file is a unit of
arrival, so ``max_files_per_trigger`` turns files into micro-batches in arrival order. Every job
takes a checkpoint folder, so a stopped job resumes where it left off, and each sink is
exactly-once:

* the raw append uses Spark's file sink, whose metadata log lists only committed files, so a
  replayed micro-batch never adds rows twice;
* the listing upsert and the gold counts go through :func:`stratum.operators.changes.merge_batch`,
  whose tables note the last applied micro-batch, so a replay changes nothing twice;
* the hourly window counts upsert each emitted window by key, which is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.bodies import parse_listing_body
from stratum.operators import changes as ch
from stratum.schemas import RAW_FIELDS
from stratum.sources import tables

PAGE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("shard", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)

WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("changes", T.LongType()),
    ]
)


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet stream over a folder, or over one file (its folder, filtered to that name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = tables._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def _run(writer, until_caught_up: bool = True) -> None:
    """Start a query; with ``until_caught_up`` process what is available and stop."""
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if until_caught_up:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def append_raw_records(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> None:
    """Append every record of every status-200 response to the raw table at ``table``.

    Parsing is per row (no state); a body that is not a valid JSON array gives one all-NULL record.
    """
    pages = read_stream(spark, source, PAGE_RESPONSE_SCHEMA, max_files_per_trigger)
    records = pages.where(F.col("status") == 200).select(
        "response_id", "run_id", "shard", "page", F.inline(parse_listing_body(F.col("body")))
    ).select("response_id", "run_id", "shard", "page", *RAW_FIELDS)
    writer = (
        records.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    _run(writer, until_caught_up)


def read_raw_records(spark: SparkSession, table: str) -> DataFrame:
    """Rows committed by the streaming file sink (its metadata log hides uncommitted files)."""
    return spark.read.parquet(table)


def upsert_listings(
    spark: SparkSession,
    source: str,
    store: ch.ListingStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
) -> None:
    """Merge each micro-batch of feed rows into the stored listings (and gold, if configured)."""
    feed = read_stream(spark, source, CHANGE_SCHEMA, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        ch.merge_batch(batch, store, epoch=epoch)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    _run(writer, until_caught_up)


def count_change_windows(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    feed_start,
    max_files_per_trigger: int | None = None,
    until_caught_up: bool = True,
    lateness: str = "1 day",
) -> None:
    """Changes per UTC hour of event time and kind, with a watermark of ``lateness``.

    Versions are deduplicated by change_id within the watermark (state for a change_id is dropped
    once the watermark passes it). A window's count is final once the watermark passes its end;
    versions arriving behind the watermark are dropped. Each micro-batch upserts the windows it
    updated into ``table``, so the table always holds every window with its latest count.
    """
    feed = read_stream(spark, source, CHANGE_SCHEMA, max_files_per_trigger)
    counted = (
        feed.where(F.col("changed_at") >= F.lit(feed_start))
        .withWatermark("changed_at", lateness)
        .dropDuplicates(["change_id", "changed_at"])
        .groupBy(F.window("changed_at", "1 hour"), "op")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(F.col("window.start").alias("window_start"), "op", "changes")
    )

    def upsert(batch: DataFrame, epoch: int) -> None:
        current = tables.read_or_empty(spark, table, WINDOW_SCHEMA)
        stamped = batch.select("window_start", "op", "changes", F.lit(1).alias("fresh"))
        merged = (
            current.select("window_start", "op", "changes", F.lit(0).alias("fresh"))
            .unionByName(stamped)
            .groupBy("window_start", "op")
            .agg(F.max_by("changes", "fresh").cast("bigint").alias("changes"))
        )
        tables.overwrite(merged, table, notes={"epoch": epoch})

    writer = counted.writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    _run(writer, until_caught_up)
