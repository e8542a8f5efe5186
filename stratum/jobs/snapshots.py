"""Stored history that answers later questions: snapshots without gaps, and daily summaries of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.jobs.extraction import LANDED_RECORDS_SQL
from stratum.jobs.feed import utc_date
from stratum.schemas import RAW_FIELDS
from stratum.sources import inputs, tables
from stratum.sources.records import placed_records
from stratum.workspace import job_root

REPAIRED_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("source_run_id", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS]
)
#: 2 to this power registers per daily summary: 16 KB, with a standard error below 1 %.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("ids", T.BinaryType())])


def repair(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Snapshots of all ``runs`` without gaps: one record per run and id, and the run it comes from.

    An id that a run lacks, while an earlier and a later one have it, comes from the newest earlier run
    with it. ``records`` holds run_id, shard, page, position and the raw fields; of several records of one
    id in a run, the first in that order counts. Records without an id are left out.
    """
    order = F.transform(F.array_sort(F.collect_list(F.struct("snapshot_id", "run_id"))), lambda r: r.run_id)
    order = F.broadcast(runs.agg(order.alias("order")))  # one row with the id of every run
    held = records.where(F.col("id").isNotNull()).join(order)
    held = held.withColumn("at", F.array_position("order", F.col("run_id")).cast("int")).drop("order")
    # Both windows use the same rows of an id in the same order, so records are shuffled and sorted once.
    same_id = Window.partitionBy("id")
    before = F.lag("at").over(same_id.orderBy("at", "shard", "page", "position"))
    firsts = held.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") < F.col("at")))
    until = F.coalesce(F.lead("at").over(same_id.orderBy("at")), F.col("at") + 1)
    spans = firsts.withColumn("until", until).join(order)
    filled = spans.withColumn("run", F.explode(F.slice("order", F.col("at"), F.col("until") - F.col("at"))))
    return filled.select(F.col("run").alias("run_id"), F.col("run_id").alias("source_run_id"), *RAW_FIELDS)


def repair_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete snapshot with the listings that its pages lost, stored with all raw fields beside
    the landed ones; returns the ids of each and the run whose record stands for them."""
    runs = inputs.runs(spark, data_dir).where("committed").select("run_id", "snapshot_id")
    pages = inputs.page_responses(spark, data_dir).join(runs, "run_id", "left_semi")
    path = f"{job_root(spark, data_dir, 'repair_snapshots')}/repaired"
    tables.overwrite(repair(placed_records(pages, first_of="id"), runs), path, partition_by=["run_id"])
    return tables.read(spark, path, REPAIRED_SCHEMA).select("run_id", "id", "source_run_id")


def summarize_days(feed: DataFrame, path: str) -> DataFrame:
    """Brings the stored daily summaries of ids up to date with the feed, and returns them.

    Rows of earlier days than the last one stored are not read. That day is summarised again, as it may
    not have been over.
    """
    spark = feed.sparkSession
    stored = tables.read_or_empty(spark, path, SUMMARY_SCHEMA)
    last = stored.agg(F.max("day")).first()[0]
    if last is not None:
        stored = stored.where(F.col("day") < F.lit(last))
        start = F.timestamp_micros(F.unix_date(F.lit(last)).cast("long") * 86_400_000_000)
        feed = feed.where(F.col("received_at") >= start)
    days = feed.groupBy(utc_date("received_at").alias("day")).agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("ids"))
    tables.overwrite(stored.unionByName(days).coalesce(1), path)  # a row per day
    return tables.read(spark, path)


def distinct_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many different listings changed in any range of arrival days, from stored summaries."""
    path = f"{job_root(spark, data_dir, 'distinct_in_range')}/days"
    days = summarize_days(inputs.listing_changes(spark, data_dir), path)
    starts = F.broadcast(days.agg(F.array_sort(F.collect_list("day")).alias("starts")))  # one row
    started = F.explode(F.filter("starts", lambda start: start <= F.col("day"))).alias("first_day")
    ranges = days.join(starts).select(started, F.col("day").alias("last_day"), "ids")
    sofar = Window.partitionBy("first_day").orderBy("last_day")
    return ranges.select(
        "first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("ids").over(sofar)).alias("listings")
    )


# --- Reference SQL (DuckDB, over the input tables as views) used by the tests ----------------------

SNAPSHOTS_WITHOUT_GAPS_SQL = f"""
WITH r AS (SELECT run_id, row_number() OVER (ORDER BY snapshot_id) AS k FROM extraction_runs WHERE committed),
held AS (SELECT DISTINCT r.k, l.id FROM ({LANDED_RECORDS_SQL}) l JOIN r USING (run_id) WHERE l.id IS NOT NULL),
spans AS (SELECT id, k, lead(k, 1, k + 1) OVER (PARTITION BY id ORDER BY k) AS until FROM held)
SELECT r.run_id, s.id, o.run_id AS source_run_id
FROM spans s JOIN r ON r.k >= s.k AND r.k < s.until JOIN r o ON o.k = s.k
"""
