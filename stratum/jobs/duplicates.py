"""Listings that were entered more than once: similar pairs, and one master record for each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import similar
from stratum.operators.changes import current_listings
from stratum.operators.clusters import linked_components
from stratum.schemas import RAW_FIELDS
from stratum.sources import inputs, tables
from stratum.workspace import job_root, shared_dir

#: What tells listings apart, and what may come from an older listing of the same group.
COMPARED = ("name", "address_1", "city")
FILLED = ("name", "brewery_type", "phone", "website_url")


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of current listings that share 70 % of the words in name, first address line and city."""
    shared_dir(spark)  # where checkpoints go
    current = current_listings(inputs.listing_changes(spark, data_dir), COMPARED)
    return similar.similar_rows(current.select("id", similar.word_key(COMPARED).alias("key")).checkpoint())


def master_records(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One record per group of similar listings, and the (id, master_id) of every listing.

    ``listings`` holds id, change_id, changed_at and the raw fields. A group is named by its smallest id.
    Name, type, phone and web page come from the newest listing that has one, all else from the newest
    listing, so that no address or position mixes two. ``listings`` is read several times and should be
    stored.
    """
    keys = listings.select("id", similar.word_key(COMPARED).alias("key"))
    sets = similar.word_sets(keys).checkpoint()
    groups = linked_components(similar.similar_links(sets)).withColumnsRenamed({"node": "set_id", "component": "master_id"})
    owners = keys.join(sets.select("key", "set_id"), "key", "left").join(groups, "set_id", "left")
    owners = owners.select("id", F.coalesce("master_id", "set_id", "id").alias("master_id"))
    newest = F.struct("changed_at", "change_id")
    others = [f for f in RAW_FIELDS if f != "id" and f not in FILLED]
    filled = [F.max_by(f, F.when(F.col(f) != "", newest)).alias(f) for f in FILLED]
    grouped = listings.join(owners, "id").groupBy("master_id").agg(
        F.count(F.lit(1)).alias("listings"), *filled, F.max_by(F.struct(*others), newest).alias("newest")
    )
    columns = [f if f in FILLED else f"newest.{f}" for f in RAW_FIELDS if f != "id"]
    return grouped.select("master_id", "listings", *columns), owners


def master_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings merged into one master record per group of similar ones; both the records and the
    master of every listing are stored."""
    root = job_root(spark, data_dir, "master_listings")
    shared_dir(spark)
    listings = current_listings(inputs.listing_changes(spark, data_dir)).checkpoint()
    records, owners = master_records(listings)
    tables.overwrite(owners, f"{root}/owners")
    tables.overwrite(records, f"{root}/masters")
    return tables.read(spark, f"{root}/masters")
