"""Stored tables stay right after interruptions, refetched pages and changed settings."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stratum.functions.bodies import is_json_array, parse_listing_body
from stratum.jobs import feed
from stratum.operators import changes as ch
from stratum.operators.sampling import repeatable_sample
from stratum.sources import inputs, tables
from stratum.workspace import job_root

from tests.conftest import data_dir


def test_gold_recovers_after_a_stop_between_its_two_commits(spark):
    folder = data_dir("sf0.001")
    root = job_root(spark, folder, "incremental_gold")
    rows = inputs.listing_changes(spark, folder)
    last = rows.agg(F.max(feed.utc_date("received_at"))).first()[0]
    first_batch = rows.where(feed.utc_date("received_at") < F.lit(last))
    last = ch.last_epoch(spark, f"{root}/listings")
    epoch = 0 if last is None else last + 1
    ch.merge_batch(first_batch, ch.ListingStore(listings=f"{root}/listings"), epoch)  # the counts are missing
    got = {(r.city, r.brewery_type): r["count"] for r in feed.incremental_gold(spark, folder).collect()}
    recount = ch.gold_keys(ch.current_listings(rows)).groupBy("city", "brewery_type").count()
    assert got == {(r.city, r.brewery_type): r["count"] for r in recount.collect()}


def test_interrupted_write_does_not_block_the_next(spark):
    table = tempfile.mkdtemp() + "/t"
    tables.overwrite(spark.range(2), table)
    spark.range(9).write.parquet(f"{table}/v1")  # what a stop before the new pointer leaves behind
    with open(f"{table}/.current.json-left", "w") as left:
        left.write("{")
    assert tables.read(spark, table).count() == 2
    assert tables.overwrite(spark.range(3), table) == 2
    assert tables.read(spark, table).count() == 3


def test_rows_read_before_a_write_stay(spark):
    table = tempfile.mkdtemp() + "/t"
    tables.overwrite(spark.range(2), table)
    before = tables.read(spark, table)
    tables.overwrite(spark.range(3), table)
    assert before.count() == 2 and tables.read(spark, table).count() == 3
    assert tables.overwrite(tables.read(spark, table).union(spark.range(1)), table) == 2  # onto itself
    assert tables.read(spark, table).count() == 4


def test_bucket_count_stays_with_the_table(spark):
    path = tempfile.mkdtemp() + "/listings"
    rows = inputs.listing_changes(spark, data_dir("sf0.001"))
    ch.merge_batch(rows, ch.ListingStore(listings=path, buckets=4))
    before = sorted(r.id for r in ch.read_current(spark, ch.ListingStore(path)).collect())
    again = rows.where(F.col("id") == before[0])
    ch.merge_batch(again, ch.ListingStore(listings=path, buckets=8))
    assert sorted(r.id for r in ch.read_current(spark, ch.ListingStore(path)).collect()) == before


def test_numbers_and_nested_values_in_bodies(spark):
    wanted = {
        '[{"id":41.}]': None, '[{"id":007}]': None, '[{"id":1-2}]': None, '[{"id":+1}]': None, '[{"id":.5}]': None,
        '[{"id":-0.50}]': "-0.50", '[{"id" : 1E+5 }]': "1E+5", '[{"id":12345678901234567890.10}]': "12345678901234567890.10",
        '[{"id":{"id":5}}]': '{"id":5}', '[{"id":[5,"x"],"name":7.10}]': '[5,"x"]', '[{"id":true}]': "true",
        '[{"id":"{\\"id\\": 5}"}]': '{"id": 5}', '[{"id":": 5, x"}]': ": 5, x", '[{"tags":{"id":1.0},"id":2.0}]': "2.0",
    }
    df = spark.createDataFrame([(b,) for b in wanted], "body string")
    got = {r.body: (r.ok, r.found[0] and r.found[0].id) for r in df.select("body", is_json_array("body").alias("ok"), parse_listing_body("body").alias("found")).collect()}
    assert got == {body: (id is not None, id) for body, id in wanted.items()}
    mixed = df.where("body LIKE '%7.10%'").select(F.inline(parse_listing_body("body"))).first()
    assert (mixed.id, mixed.name) == ('[5,"x"]', "7.10")


def test_sample_does_not_depend_on_the_split(spark):
    rows = spark.range(20_000)
    one, other = (repeatable_sample(df, ["id"], 0.01, 7) for df in (rows.coalesce(1), rows.repartition(7)))
    ids = sorted(r.id for r in one.collect())
    assert ids == sorted(r.id for r in other.collect()) and 150 < len(ids) < 250
