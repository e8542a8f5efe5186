"""Entry points that tell how fresh the directory is: failing shards, listings that snapshots no longer
deliver, and daily counts that late feed rows change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import bodies, fold_case
from stratum.jobs.extraction import LANDED_RECORDS_SQL
from stratum.jobs.feed import CURRENT_LISTINGS_SQL, utc_date
from stratum.operators.changes import DELETE
from stratum.sources import inputs
from stratum.sources.records import committed_records

#: A day's counts from the rows that had arrived by its end, and from all rows.
VIEWS = ("reported", "restated")


def shard_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and shard: page requests, failed and repeated ones, and the share of malformed bodies.

    A shard known only from its metadata has zeros. The share is NULL when no request succeeded.
    """
    ok = F.col("status") == 200
    pages = inputs.page_responses(spark, data_dir).select(
        "run_id", "shard", "page", ok.alias("ok"), (ok & ~bodies.is_json_array("body")).alias("malformed")
    )
    per_page = pages.groupBy("run_id", "shard", "page").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("ok").alias("ok"), F.count_if("malformed").alias("malformed")
    )
    counted = per_page.groupBy("run_id", "shard").agg(
        F.sum("requests").alias("requests"),
        (F.sum("requests") - F.sum("ok")).alias("failed"),
        (F.sum("requests") - F.count(F.lit(1))).alias("repeated"),
        F.when(F.sum("ok") > 0, F.sum("malformed") / F.sum("ok")).alias("malformed_share"),
    )
    shards = inputs.meta_calls(spark, data_dir).select("run_id", "shard").distinct()
    return shards.join(counted, ["run_id", "shard"], "full").fillna(0, ["requests", "failed", "repeated"])


def stale_listings(spark: SparkSession, data_dir: str, snapshots: int = 3) -> DataFrame:
    """Current listings of the feed that none of the last complete snapshots delivered.

    ``last_run_id`` is the newest complete run that did, and ``due_runs`` counts the last runs that started
    once the feed knew the listing. A listing is missing from the last snapshots exactly if the newest
    snapshot with it is older than all of them, so one newest snapshot per id is enough.
    """
    runs = inputs.runs(spark, data_dir).where("committed").select("run_id", "snapshot_id", "started_at")
    last = runs.orderBy(F.desc("snapshot_id")).limit(snapshots).agg(
        F.collect_list("started_at").alias("starts"), F.min("snapshot_id").alias("oldest")
    )
    listings = inputs.listing_changes(spark, data_dir).groupBy("id").agg(
        F.max_by("op", F.struct("changed_at", "change_id")).alias("op"), F.min("changed_at").alias("since")
    )
    records = committed_records(inputs.page_responses(spark, data_dir), runs).where(F.col("id").isNotNull())
    delivered = records.join(runs, "run_id").groupBy("id").agg(
        F.max(F.struct("snapshot_id", "run_id")).alias("newest")
    )
    known = listings.where(F.col("op") != DELETE).join(delivered, "id", "left")
    stale = known.join(F.broadcast(last)).where(  # one row of last runs
        F.col("newest").isNull() | (F.col("newest.snapshot_id") < F.col("oldest"))
    )
    due = F.size(F.filter("starts", lambda start: start >= F.col("since")))
    return stale.select("id", F.col("newest.run_id").alias("last_run_id"), due.cast("bigint").alias("due_runs"))


def restated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per UTC day and type, as known at the end of that day and as known now.

    A version counts from the day it is known until a newer one is. Only the newest version per listing and
    day matters, so a listing with very many versions costs one row per day. Counts then follow from what
    each day adds and takes away.
    """
    feed = inputs.listing_changes(spark, data_dir)
    changed, received = utc_date("changed_at"), utc_date("received_at")
    first, end = F.min(received).alias("first"), F.date_add(F.max(received), 1).alias("end")
    known = F.inline(
        F.array(
            F.struct(F.lit("reported").alias("view"), F.greatest(changed, received).alias("day")),
            F.struct(F.lit("restated").alias("view"), changed.alias("day")),
        )
    )
    place = F.struct("changed_at", "change_id")
    newest = (
        feed.select("id", "op", "brewery_type", place.alias("place"), known)
        .groupBy("id", "view", "day")
        .agg(F.max_by(F.struct("op", "brewery_type"), "place").alias("v"), F.max("place").alias("place"))
    )
    newer = Window.partitionBy("id", "view").orderBy("place").rowsBetween(1, Window.unboundedFollowing)
    spans = newest.withColumn("until", F.min("day").over(newer)).where(
        (F.col("v.op") != DELETE) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    )
    steps = F.inline(
        F.array(
            F.struct(F.col("day"), F.lit(1).alias("step")),
            F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")),
        )
    )
    steps = spans.select("view", fold_case("v.brewery_type").alias("brewery_type"), steps)
    steps = steps.join(F.broadcast(feed.agg(first, end))).where(F.col("day") < F.col("end"))  # one row
    daily = steps.groupBy("brewery_type", F.greatest("day", "first").alias("day"), "end").agg(
        *(F.sum(F.when(F.col("view") == view, F.col("step")).otherwise(0)).alias(view) for view in VIEWS)
    )
    by_day = Window.partitionBy("brewery_type").orderBy("day")
    totals = daily.select(
        "brewery_type",
        "day",
        F.coalesce(F.lead("day").over(by_day), "end").alias("next"),
        *(F.sum(view).over(by_day).alias(view) for view in VIEWS),
    )
    every_day = F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day")
    totals = totals.select("brewery_type", every_day, *VIEWS)
    return totals.where("reported > 0 OR restated > 0").select("day", "brewery_type", *VIEWS)


# --- Reference SQL (DuckDB, over the input tables as views) used by the tests ----------------------

REQUESTS_PER_SHARD_SQL = """
WITH shards AS (SELECT run_id, shard FROM meta_calls UNION SELECT run_id, shard FROM page_responses),
p AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS valid FROM page_responses)
SELECT s.run_id, s.shard, count(p.response_id)::BIGINT AS requests,
       count(*) FILTER (WHERE p.status <> 200)::BIGINT AS failed,
       (count(p.response_id) - count(DISTINCT p.page))::BIGINT AS repeated,
       avg(CASE WHEN p.valid THEN 0.0 ELSE 1.0 END) FILTER (WHERE p.status = 200) AS malformed_share
FROM shards s LEFT JOIN p USING (run_id, shard) GROUP BY s.run_id, s.shard
"""

UNDELIVERED_LISTINGS_SQL = f"""
WITH runs AS (SELECT run_id, snapshot_id, started_at FROM extraction_runs WHERE committed),
latest AS (SELECT * FROM runs ORDER BY snapshot_id DESC LIMIT 3),
delivered AS (SELECT DISTINCT r.run_id, r.snapshot_id, l.id FROM ({LANDED_RECORDS_SQL}) l JOIN runs r USING (run_id)
              WHERE l.id IS NOT NULL),
newest AS (SELECT id, arg_max(run_id, snapshot_id) AS last_run_id FROM delivered GROUP BY id),
due AS (SELECT f.id, count(latest.run_id) AS n FROM (SELECT id, min(changed_at) AS since FROM listing_changes GROUP BY id) f
        LEFT JOIN latest ON latest.started_at >= f.since GROUP BY f.id)
SELECT c.id, n.last_run_id, due.n::BIGINT AS due_runs
FROM ({CURRENT_LISTINGS_SQL}) c JOIN due USING (id) LEFT JOIN newest n USING (id)
WHERE c.id NOT IN (SELECT id FROM delivered JOIN latest USING (run_id))
"""

COUNTS_AS_KNOWN_SQL = """
WITH v AS (SELECT DISTINCT change_id, id, op, changed_at, lower(brewery_type) AS brewery_type,
                  CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS changed, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received
           FROM listing_changes),
days AS (SELECT CAST(unnest(generate_series(min(received), max(received), INTERVAL 1 DAY)) AS DATE) AS day FROM v),
seen AS (SELECT day, v.*, 'restated' AS view FROM v JOIN days ON changed <= day
         UNION ALL SELECT day, v.*, 'reported' FROM v JOIN days ON changed <= day AND received <= day),
deciding AS (SELECT *, row_number() OVER (PARTITION BY view, day, id ORDER BY changed_at DESC, change_id DESC) AS rn FROM seen)
SELECT day, brewery_type, count(*) FILTER (WHERE view = 'reported')::BIGINT AS reported,
       count(*) FILTER (WHERE view = 'restated')::BIGINT AS restated
FROM deciding WHERE rn = 1 AND op <> 'delete' GROUP BY day, brewery_type
"""
