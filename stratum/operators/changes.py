"""The change feed: one row per delivered listing version (create, update or delete).

Rows sharing a change_id are redeliveries of one version. For each listing id the *deciding*
version is the one with the greatest changed_at (ties: greatest change_id); arrival order does not
matter. ``max_by`` over (changed_at, change_id) is idempotent and order-free, so a redelivery or a
late row cannot change the outcome, and it aggregates partially before the shuffle, so an id with
very many versions does not pile raw rows into one task.

The stored *listings* table keeps the deciding version of every id, deletes included (as
tombstones), hash-bucketed by id. Keeping tombstones is what stops a late, older update from
resurrecting a deleted listing. :func:`merge_batch` folds a batch of changes into that table,
rewriting only the buckets the batch touches, and can keep a gold table of counts per (city, type)
current from the same batch by adding +1/-1 for the listings that changed, without a recount.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions import fold_case
from stratum.schemas import RAW_FIELDS
from stratum.sources import tables

DELETE = "delete"

# Columns of a current-listings row (deciding version per id).
CURRENT_FIELDS = ["id", "change_id", "changed_at"] + [f for f in RAW_FIELDS if f != "id"]

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RAW_FIELDS if f != "id"]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("brewery_type", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redeliveries are identical copies, so any one is kept)."""
    return changes.dropDuplicates(["change_id"])


def newest_versions(changes: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """The deciding version per id (deletes included): id, change_id, changed_at, op, ``fields``.

    Only the fields asked for go through the shuffle.
    """
    payload = F.struct("change_id", "changed_at", "op", *[f for f in fields if f != "id"])
    order = F.struct("changed_at", "change_id")
    return (
        changes.groupBy("id")
        .agg(F.max_by(payload, order).alias("v"))
        .select("id", "v.*")
    )


def current_listings(changes: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Listings as the feed leaves them: the deciding version of each id unless it is a delete."""
    kept = [f for f in CURRENT_FIELDS if f not in RAW_FIELDS or f == "id" or f in fields]
    return newest_versions(changes, fields).where(F.col("op") != DELETE).select(*kept)


def version_history(changes: DataFrame) -> DataFrame:
    """Validity intervals of every non-delete version (type-2 history).

    Versions (distinct change_ids) of one id are ordered by (changed_at, change_id); a version is
    valid until the next version of its id, whatever that version's kind. A delete closes the
    version before it and opens none, so a deleted listing has no current row.
    """
    versions = dedupe_changes(changes.select("change_id", "id", "changed_at", "op"))
    w = Window.partitionBy("id").orderBy("changed_at", "change_id")
    return (
        versions.withColumn("valid_to", F.lead("changed_at").over(w))
        .where(F.col("op") != DELETE)
        .select(
            "id",
            "change_id",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def merge_history(batch: DataFrame, table: str, buckets: int | None = None) -> None:
    """Fold feed rows into the stored version history, rewriting only the touched id buckets.

    The table keeps every distinct version (deletes included, as markers) with the changed_at of
    the next version of its id; a new version closes the interval before it and opens its own, and
    a rerun over rows already stored leaves the same rows (versions are distinct by change_id).
    """
    spark = batch.sparkSession
    buckets = tables.bucket_count(spark, table, buckets)
    new = _bucketed(
        batch.select("id", "change_id", "changed_at", "op").dropDuplicates(["change_id"]), buckets
    ).persist()
    try:
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        old = tables.read_or_empty(spark, table, HISTORY_SCHEMA, touched).drop("valid_to")
        versions = old.unionByName(new.select(*old.columns)).dropDuplicates(["change_id"])
        w = Window.partitionBy("id").orderBy("changed_at", "change_id")
        history = versions.withColumn("valid_to", F.lead("changed_at").over(w)).select(
            *HISTORY_SCHEMA.fieldNames()
        )
        tables.replace_buckets(history, table, "bucket", touched, notes={"buckets": buckets})
    finally:
        new.unpersist()


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Validity intervals of the stored non-delete versions (see :func:`version_history`)."""
    rows = tables.read_or_empty(spark, table, HISTORY_SCHEMA)
    return rows.where(F.col("op") != DELETE).select(
        "id", "change_id", F.col("changed_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def gold_keys(df: DataFrame) -> DataFrame:
    """city and brewery_type as gold groups them: lower-cased, spaces kept, '' city as NULL."""
    city = fold_case("city")
    return df.withColumns({"city": F.when(city != "", city), "brewery_type": fold_case("brewery_type")})


@dataclass(frozen=True)
class ListingStore:
    """Locations of the stored listings table and its optional gold table.

    ``buckets`` counts for a new listings table (see :func:`stratum.sources.tables.bucket_count`). Size
    them so that one holds up to a few hundred MB: a batch rewrites only the buckets it touches.
    """

    listings: str
    gold: str | None = None
    buckets: int | None = None


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", tables.bucket_of("id", buckets))


def last_epoch(spark: SparkSession, table: str) -> int | None:
    """The number of the batch that a stored table last took in."""
    state = tables.current(spark, table)
    return state["notes"].get("epoch") if state else None


def merge_batch(batch: DataFrame, store: ListingStore, epoch: int | None = None) -> None:
    """Fold one batch of feed rows into the listings table (and the gold table, if any).

    Only buckets holding ids of the batch are read and rewritten. With an ``epoch`` (a micro-batch id)
    each table notes the one it last took in, so a replay after a stop changes nothing twice: a batch
    that the listings hold already is skipped, and gold is recounted if it does not have it yet.
    """
    spark = batch.sparkSession
    if epoch is not None and last_epoch(spark, store.listings) == epoch:
        finish_gold(spark, store)
        return
    buckets = tables.bucket_count(spark, store.listings, store.buckets)
    # The batch's winners feed the bucket list, the merge and the gold deltas: keep them cached
    # for this call (a lost block is recomputed from the batch).
    winners = _bucketed(newest_versions(batch), buckets).persist()
    try:
        touched = [r["bucket"] for r in winners.select("bucket").distinct().collect()]
        if not touched:
            return
        # Stored folders never change, so these rows stay readable after the merge.
        old = tables.read_or_empty(spark, store.listings, LISTINGS_SCHEMA, touched)
        merged = newest_versions(old.drop("bucket").unionByName(winners.drop("bucket")))
        merged = _bucketed(merged, buckets).select(*LISTINGS_SCHEMA.fieldNames())
        notes = {"epoch": epoch, "buckets": buckets}
        tables.replace_buckets(merged, store.listings, "bucket", touched, notes)
        if store.gold:
            new = tables.read_or_empty(spark, store.listings, LISTINGS_SCHEMA, touched)
            _add_to_gold(old, new, winners.select("id"), store.gold, epoch)
    finally:
        winners.unpersist()


def _add_to_gold(old: DataFrame, new: DataFrame, changed: DataFrame, gold: str, epoch: int | None) -> None:
    """Move the counts from the ``old`` to the ``new`` rows of the changed ids; groups at zero go."""

    def live(df: DataFrame, sign: int) -> DataFrame:
        rows = df.join(changed, "id", "left_semi").where(F.col("op") != DELETE)
        return gold_keys(rows.select("city", "brewery_type")).withColumn("count", F.lit(sign).cast("bigint"))

    before = tables.read_or_empty(old.sparkSession, gold, COUNTS_SCHEMA)
    counts = before.unionByName(live(new, 1)).unionByName(live(old, -1)).groupBy("city", "brewery_type")
    counts = counts.agg(F.sum("count").alias("count")).where(F.col("count") > 0)
    tables.overwrite(counts, gold, notes={"epoch": epoch})


def finish_gold(spark: SparkSession, store: ListingStore) -> None:
    """Recount gold if the last merge stopped after the listings and before the counts.

    The two tables then note different batches. Afterwards both hold the same ones.
    """
    if store.gold is None or tables.current(spark, store.listings) is None:
        return
    epoch = last_epoch(spark, store.listings)
    if epoch == last_epoch(spark, store.gold) and tables.exists(spark, store.gold):
        return
    counts = gold_keys(read_current(spark, store).select("city", "brewery_type"))
    counts = counts.groupBy("city", "brewery_type").agg(F.count(F.lit(1)).alias("count"))
    tables.overwrite(counts, store.gold, notes={"epoch": epoch})


def read_current(spark: SparkSession, store: ListingStore) -> DataFrame:
    """Current listings (tombstones left out) from the stored table."""
    rows = tables.read_or_empty(spark, store.listings, LISTINGS_SCHEMA)
    return rows.where(F.col("op") != DELETE).select(*CURRENT_FIELDS)


def read_gold(spark: SparkSession, store: ListingStore) -> DataFrame:
    """The stored gold counts (city, brewery_type, count) kept by :func:`merge_batch`."""
    return tables.read_or_empty(spark, store.gold, COUNTS_SCHEMA)
