"""Entry points over the change feed: dedupe, merge, history, lateness, volumes, incremental gold,
sketches and the reconciliation of snapshots against the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum import functions as fx
from stratum.jobs.extraction import LANDED_RECORDS_SQL
from stratum.operators import changes as ch
from stratum.operators.classify import NaiveBayes
from stratum.operators.clusters import clusters
from stratum.schemas import ACCEPTED_TYPES, CHANGE_FIELDS
from stratum.sources import inputs
from stratum.sources.records import committed_records
from stratum.workspace import job_root

_DAY_MICROS = 86_400_000_000


def utc_date(col) -> "F.Column":
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_MICROS)).cast("int"))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.listing_changes(spark, data_dir)


def _in_feed_window(changes: DataFrame) -> DataFrame:
    """Rows that changed at or after the feed's start (its earliest arrival), redeliveries included."""
    start = changes.agg(F.min("received_at")).scalar()
    return changes.where(F.col("changed_at") >= start)


def dedupe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct change_id with all its columns."""
    return ch.dedupe_changes(_feed(spark, data_dir)).select(*CHANGE_FIELDS)


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole feed into the stored current-listings table and return its current rows.

    Rerunning over the same feed leaves the same rows (the merge keeps the newest version per id).
    """
    store = ch.ListingStore(listings=f"{job_root(spark, data_dir, 'merge_changes')}/listings")
    ch.merge_batch(_feed(spark, data_dir), store)
    return ch.read_current(spark, store)


def listing_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity history of every listing version, merged into the stored history table (only the
    id buckets the feed touches are rewritten) and read back."""
    path = f"{job_root(spark, data_dir, 'listing_scd2')}/history"
    ch.merge_history(_feed(spark, data_dir), path)
    return ch.read_history(spark, path)


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions that arrived more than a day after they happened at the source."""
    v = _in_feed_window(_feed(spark, data_dir))
    delay = (F.unix_micros("received_at") - F.unix_micros("changed_at")) / F.lit(1_000_000.0)
    late = v.select("change_id", "id", "changed_at", "received_at", delay.alias("delay_seconds"))
    return ch.dedupe_changes(late.where(F.col("delay_seconds") > 86_400))


def change_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions and distinct listings per UTC day of change and kind of change."""
    v = _in_feed_window(_feed(spark, data_dir)).select("change_id", "id", "op", "changed_at")
    return ch.dedupe_changes(v).groupBy(utc_date("changed_at").alias("day"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("listings")
    )


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts kept current from the feed in two batches: all arrival days but the last, then that.

    A batch rewrites only the listing buckets it touches and adds the difference to the stored counts,
    which equal a full recount of the current listings after every batch.
    """
    root = job_root(spark, data_dir, "incremental_gold")
    store = ch.ListingStore(listings=f"{root}/listings", gold=f"{root}/gold")
    feed = _feed(spark, data_dir)
    split = feed.agg(F.max(utc_date("received_at"))).first()[0]
    batches = [
        feed.where(utc_date("received_at") < F.lit(split)),
        feed.where(utc_date("received_at") >= F.lit(split)),
    ]
    ch.finish_gold(spark, store)
    last = ch.last_epoch(spark, store.listings)
    base = 0 if last is None else last + 1
    for i, batch in enumerate(batches):
        ch.merge_batch(batch, store, epoch=base + i)
    return ch.read_gold(spark, store)


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival, an estimate (HyperLogLog++, 1% relative error) of distinct ids."""
    feed = _feed(spark, data_dir)
    return feed.groupBy(utc_date("received_at").alias("day")).agg(
        F.approx_count_distinct("id", 0.01).cast("bigint").alias("listings")
    )


def approx_top_cities(spark: SparkSession, data_dir: str, share: float = 0.05) -> DataFrame:
    """Cities holding at least ``share`` of current listings (normalised, NULL and '' left out).

    The per-city counts are exact and cheap: they aggregate partially before the shuffle, so even
    a city holding a third of all listings costs one row per map task.
    """
    current = ch.current_listings(_feed(spark, data_dir), ["city"])
    counted = current.groupBy(fx.lower_trim("city").alias("city")).agg(F.count(F.lit(1)).alias("listings"))
    counted = counted.checkpoint()  # one row per city, read for the total and for the result
    total = counted.agg(F.sum("listings")).scalar()
    named = counted.where(F.col("city").isNotNull() & (F.col("city") != ""))
    return named.where(F.col("listings") >= total * F.lit(share)).select(
        "city", F.col("listings").cast("bigint")
    )


def feed_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed run: ids only the feed (as of the run's start) or only the snapshot has.

    The feed state at a run's start comes from the validity intervals of all versions (deletes
    included): the version valid at that instant decides. The starts of all runs form one array, from
    which each version takes those that fall into its interval.
    """
    runs = inputs.runs(spark, data_dir)
    starts = runs.where("committed").agg(
        F.collect_list(F.struct("run_id", F.col("started_at").alias("at"))).alias("starts")
    )
    versions = ch.dedupe_changes(_feed(spark, data_dir).select("change_id", "id", "changed_at", "op"))
    w = Window.partitionBy("id").orderBy("changed_at", "change_id")
    spans = versions.withColumn("until", F.lead("changed_at").over(w))
    valid = F.filter(
        "starts", lambda r: (F.col("changed_at") <= r.at) & (F.col("until").isNull() | (F.col("until") > r.at))
    )
    at_start = spans.join(F.broadcast(starts)).select("id", "op", F.inline(valid))  # one row of starts
    feed_side = at_start.where(F.col("op") != ch.DELETE).select("run_id", "id", F.lit(1).alias("f"))
    records = committed_records(inputs.page_responses(spark, data_dir), runs, keep=("run_id",))
    snap_side = records.where(F.col("id").isNotNull()).select("run_id", "id", F.lit(2).alias("f"))
    sides = (
        feed_side.unionByName(snap_side)
        .groupBy("run_id", "id")
        .agg(F.bit_or("f").alias("sides"))
        .where(F.col("sides") != 3)
    )
    return sides.select(
        "run_id", "id", F.when(F.col("sides") == 1, "feed_only").otherwise("snapshot_only").alias("side")
    )


def listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings sharing a phone number or web host, grouped into connected clusters."""
    current = ch.current_listings(_feed(spark, data_dir), ["phone", "website_url"])
    keys = {"phone": fx.phone_key("phone"), "host": fx.url_host("website_url")}
    return clusters(current, "id", keys)


def _labelled_split(spark: SparkSession, data_dir: str, seed: int = 17):
    """Current listings with their label (accepted type, normalised) and a 20% hold-out flag."""
    current = ch.current_listings(_feed(spark, data_dir))
    label = fx.lower_trim("brewery_type")
    rows = current.withColumn(
        "label", F.when(label.isin(ACCEPTED_TYPES), label)
    ).withColumn("holdout", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(5)) == 0)
    return rows


def type_model(spark: SparkSession, data_dir: str) -> tuple[NaiveBayes, DataFrame]:
    """The type model trained on 80% of labelled listings, and all current listings (labelled,
    with the hold-out flag)."""
    rows = _labelled_split(spark, data_dir)
    train = rows.where(F.col("label").isNotNull() & ~F.col("holdout"))
    return NaiveBayes.fit(train, "label"), rows


def type_model_quality(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    """(hold-out accuracy, hold-out share of the most frequent label) of the type model."""
    model, rows = type_model(spark, data_dir)
    held = rows.where(F.col("label").isNotNull() & F.col("holdout"))
    scored = model.predict(held, "id").join(held.select("id", "label"), "id")
    acc = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    top = held.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    return float(acc), float(top)


def infer_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted accepted type for every current listing whose type is missing or not accepted.

    Quality is measured by :func:`type_model_quality` on a 20% hold-out; the model that predicts
    here is refit on every labelled listing.
    """
    rows = _labelled_split(spark, data_dir)
    model = NaiveBayes.fit(rows.where(F.col("label").isNotNull()), "label")
    unlabelled = rows.where(F.col("label").isNull())
    return model.predict(unlabelled, "id").select("id", F.col("predicted").alias("predicted_type"))


def listing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions whose normalised city or state differ from the previous version of the listing.

    Versions (distinct change_ids, deletes left out) are ordered per id by (changed_at, change_id);
    city and state are compared lower-cased and stripped, NULL equal only to NULL.
    """
    versions = ch.dedupe_changes(
        _feed(spark, data_dir).where(F.col("op") != ch.DELETE).select(
            "change_id", "id", "changed_at",
            fx.lower_trim("city").alias("city"), fx.lower_trim("state").alias("state"))
    )
    w = Window.partitionBy("id").orderBy("changed_at", "change_id")
    with_prev = versions.select(
        "*", F.lag("city").over(w).alias("previous_city"), F.lag("state").over(w).alias("previous_state"),
        F.lag("change_id").over(w).alias("previous_change_id"),
    )
    moved = F.col("previous_change_id").isNotNull() & (
        ~F.col("city").eqNullSafe(F.col("previous_city")) | ~F.col("state").eqNullSafe(F.col("previous_state"))
    )
    return with_prev.where(moved).select(
        "id", "change_id", "changed_at", "previous_city", "city", "previous_state", "state"
    )


# --- Reference SQL (DuckDB, over the input tables as views) used by the tests ----------------------

DISTINCT_VERSIONS_SQL = "SELECT DISTINCT * FROM listing_changes"

CURRENT_LISTINGS_SQL = """
SELECT id, change_id, changed_at, name, brewery_type, address_1, address_2, address_3, city,
       state_province, postal_code, country, longitude, latitude, phone, website_url, state, street
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
      FROM listing_changes)
WHERE rn = 1 AND op <> 'delete'
"""

VERSION_INTERVALS_SQL = """
WITH v AS (SELECT DISTINCT change_id, id, changed_at, op FROM listing_changes),
l AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to FROM v)
SELECT id, change_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM l WHERE op <> 'delete'
"""

LATE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT change_id, id, changed_at, received_at FROM listing_changes
           WHERE changed_at >= (SELECT min(received_at) FROM listing_changes))
SELECT change_id, id, changed_at, received_at,
       (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay_seconds
FROM v WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000
"""

DAILY_CHANGE_VOLUME_SQL = """
WITH v AS (SELECT DISTINCT change_id, id, changed_at, op FROM listing_changes
           WHERE changed_at >= (SELECT min(received_at) FROM listing_changes))
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, op, count(*)::BIGINT AS changes,
       count(DISTINCT id)::BIGINT AS listings
FROM v GROUP BY 1, 2
"""

SNAPSHOT_FEED_DIFFERENCES_SQL = f"""
WITH v AS (SELECT DISTINCT change_id, id, changed_at, op FROM listing_changes),
r AS (SELECT run_id, started_at FROM extraction_runs WHERE committed),
decided AS (
  SELECT * FROM (
    SELECT r.run_id, v.id, v.op,
           row_number() OVER (PARTITION BY r.run_id, v.id ORDER BY v.changed_at DESC, v.change_id DESC) AS rn
    FROM v JOIN r ON v.changed_at <= r.started_at) WHERE rn = 1),
feed AS (SELECT DISTINCT run_id, id FROM decided WHERE op <> 'delete'),
snap AS (SELECT DISTINCT l.run_id, l.id FROM ({LANDED_RECORDS_SQL}) l JOIN r USING (run_id) WHERE l.id IS NOT NULL)
SELECT coalesce(f.run_id, s.run_id) AS run_id, coalesce(f.id, s.id) AS id,
       CASE WHEN s.id IS NULL THEN 'feed_only' ELSE 'snapshot_only' END AS side
FROM feed f FULL OUTER JOIN snap s ON f.run_id = s.run_id AND f.id = s.id
WHERE f.id IS NULL OR s.id IS NULL
"""
