"""Change-feed merge, incremental counts and streaming restarts on hand-built and sample feeds."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.jobs import feed as feed_jobs
from stratum.operators import changes as ch
from stratum.plans.layers import gold_counts
from stratum.schemas import CHANGE_FIELDS, RAW_FIELDS
from stratum.sources import inputs, tables
from stratum.sources.records import parse_records
from stratum.streaming import feeds
from tests.conftest import data_dir

T0 = datetime(2026, 5, 1, 12, 0, 0)


def feed_rows(spark, rows):
    """Feed rows (change_id, op, changed_at offset in hours, id, city, type); arrival = change + 1h."""
    out = []
    for cid, op, hours, lid, city, typ in rows:
        rec = {f: None for f in RAW_FIELDS}
        rec.update(id=lid, city=city, brewery_type=typ)
        at = T0 + timedelta(hours=hours)
        out.append((cid, op, at, at + timedelta(hours=1), *[rec[f] for f in RAW_FIELDS]))
    schema = "change_id long, op string, changed_at timestamp, received_at timestamp, " + ", ".join(
        f"{f} string" for f in RAW_FIELDS)
    return spark.createDataFrame(out, schema)


def current(spark, store):
    return sorted((r.id, r.change_id) for r in ch.read_current(spark, store).collect())


def test_merge_newest_wins_deletes_stick_and_reruns_change_nothing(spark):
    store = ch.ListingStore(listings=tempfile.mkdtemp() + "/l", buckets=4)
    first = feed_rows(spark, [(1, "create", 0, "a", "X", "micro"), (2, "create", 0, "b", "Y", "nano"),
                              (3, "delete", 5, "b", None, None)])
    ch.merge_batch(first, store)
    assert current(spark, store) == [("a", 1)]
    late = feed_rows(spark, [(4, "update", 2, "b", "Y", "bar"),  # older than the delete: ignored
                             (1, "create", 0, "a", "X", "micro"),  # redelivery
                             (5, "update", 3, "a", "Z", "micro")])
    ch.merge_batch(late, store)
    ch.merge_batch(late, store)
    assert current(spark, store) == [("a", 5)]


def test_incremental_gold_equals_recount_after_each_batch(spark):
    root = tempfile.mkdtemp()
    store = ch.ListingStore(listings=root + "/l", gold=root + "/g", buckets=4)
    feed = inputs.listing_changes(spark, data_dir("odd"))
    days = sorted(r[0] for r in feed.select(F.to_date("received_at")).distinct().collect())
    for epoch, cut in enumerate(days[::4] + [days[-1] + timedelta(days=1)]):
        seen = feed.where(F.to_date("received_at") < F.lit(cut))
        batch = seen.where(F.to_date("received_at") >= F.lit(days[0] if epoch == 0 else prev))
        ch.merge_batch(batch, store, epoch=epoch)
        ch.merge_batch(batch, store, epoch=epoch)  # a replayed batch is applied once
        prev = cut
        expect = gold_counts(ch.gold_keys(ch.current_listings(seen))).collect()
        got = ch.read_gold(spark, store).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expect), key=str)


def split_by_arrival(spark, df, folder, parts):
    """Write the feed as ``parts`` files in arrival order, so each file is one micro-batch."""
    ordered = df.withColumn("_n", F.ntile(parts).over(Window.orderBy("received_at", "change_id")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(1, parts + 1)]


def stage_files(src_dirs, target):
    """Copy the written part files of ``src_dirs`` into the stream's input folder."""
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(d, name), os.path.join(target, os.path.basename(d) + name))


def test_stream_upsert_and_counts_survive_restarts(spark):
    root = tempfile.mkdtemp()
    feed = inputs.listing_changes(spark, data_dir("odd")).select(*CHANGE_FIELDS)
    parts = split_by_arrival(spark, feed, root + "/staged", 4)
    source = root + "/incoming"
    os.makedirs(source)
    store = ch.ListingStore(listings=root + "/l", gold=root + "/g", buckets=4)
    stage_files(parts[:2], source)
    feeds.upsert_listings(spark, source, store, root + "/ckpt", max_files_per_trigger=1)
    feeds.upsert_listings(spark, source, store, root + "/ckpt", max_files_per_trigger=1)  # nothing new
    stage_files(parts[2:], source)
    feeds.upsert_listings(spark, source, store, root + "/ckpt", max_files_per_trigger=1)
    expect = ch.current_listings(feed)
    assert sorted(map(tuple, ch.read_current(spark, store).collect()), key=str) == sorted(
        map(tuple, expect.collect()), key=str)
    want_gold = gold_counts(ch.gold_keys(expect)).collect()
    assert sorted(map(tuple, ch.read_gold(spark, store).collect()), key=str) == sorted(
        map(tuple, want_gold), key=str)


def test_stream_raw_append_is_exactly_once(spark):
    root = tempfile.mkdtemp()
    pages = inputs.page_responses(spark, data_dir("odd"))
    staged = root + "/staged"
    for i, run in enumerate([1, 2, 3]):
        pages.where(F.col("run_id") == run).coalesce(1).write.parquet(f"{staged}/p{i}")
    source = root + "/incoming"
    os.makedirs(source)
    stage_files([f"{staged}/p0"], source)
    feeds.append_raw_records(spark, source, root + "/raw", root + "/ckpt", max_files_per_trigger=1)
    stage_files([f"{staged}/p1", f"{staged}/p2"], source)
    feeds.append_raw_records(spark, source, root + "/raw", root + "/ckpt", max_files_per_trigger=1)
    feeds.append_raw_records(spark, source, root + "/raw", root + "/ckpt", max_files_per_trigger=1)
    got = feeds.read_raw_records(spark, root + "/raw")
    ok = pages.where(F.col("run_id").isin(1, 2, 3) & (F.col("status") == 200))
    want = parse_records(ok, keep=("response_id", "run_id", "shard", "page"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_change_windows_within_watermark_bounds(spark):
    root = tempfile.mkdtemp()
    feed = inputs.listing_changes(spark, data_dir("odd")).select(*CHANGE_FIELDS)
    parts = split_by_arrival(spark, feed, root + "/staged", 3)
    source = root + "/incoming"
    os.makedirs(source)
    stage_files(parts, source)
    start = feed.agg(F.min("received_at")).first()[0]
    feeds.count_change_windows(spark, source, root + "/w", root + "/ckpt", start, max_files_per_trigger=1)
    got = {(r.window_start, r.op): r.changes for r in
           tables.read(spark, root + "/w").collect()}
    exact = (
        ch.dedupe_changes(feed).where(F.col("changed_at") >= F.lit(start))
        .groupBy(F.window("changed_at", "1 hour").start.alias("w"), "op").count().collect()
    )
    exact = {(r.w, r.op): r["count"] for r in exact}
    assert set(got) <= set(exact)
    assert all(got[k] <= exact[k] for k in got)
    assert sum(got.values()) >= 0.9 * sum(exact.values())  # only versions behind the watermark drop


def test_scd2_intervals(spark):
    rows = feed_rows(spark, [(1, "create", 0, "a", "X", "micro"), (2, "update", 2, "a", "X", "nano"),
                             (3, "delete", 4, "a", None, None), (4, "create", 1, "b", "Y", "bar"),
                             (4, "create", 1, "b", "Y", "bar")])
    got = {r.change_id: (r.valid_to, r.is_current) for r in ch.version_history(rows).collect()}
    assert got == {1: (T0 + timedelta(hours=2), False), 2: (T0 + timedelta(hours=4), False), 4: (None, True)}


def test_hot_listing_with_a_third_of_the_rows(spark):
    """One id carries a third of the feed (made-up rows); merge, history and gold stay exact."""
    rows = [(i, "update" if i else "create", i, "hot", f"City {i % 3}", "micro") for i in range(300)]
    rows += [(1000 + i, "create", i, f"id{i:03d}", "Port Alder", "nano") for i in range(600)]
    feed = feed_rows(spark, rows)
    store = ch.ListingStore(listings=tempfile.mkdtemp() + "/l", buckets=4)
    ch.merge_batch(feed, store)
    got = dict(current(spark, store))
    assert got["hot"] == 299 and len(got) == 601
    history = ch.version_history(feed)
    assert history.where("id = 'hot'").count() == 300
    assert history.where("id = 'hot' AND is_current").first().change_id == 299
    counts = {(r.city, r.brewery_type): r["count"] for r in gold_counts(ch.gold_keys(ch.read_current(spark, store))).collect()}
    assert counts == {("port alder", "nano"): 600, ("city 2", "micro"): 1}


def test_moves_of_hand_built_listings(spark):
    """Made-up versions: a spelling is no move, a redelivery no version, and NULL differs from a city."""
    rows = feed_rows(spark, [(1, "create", 0, "a", "X", None), (2, "update", 2, "a", " x ", None), (3, "update", 4, "a", "Y", None),
                             (3, "update", 4, "a", "Y", None), (4, "create", 0, "b", "X", None), (5, "delete", 1, "b", None, None),
                             (6, "update", 2, "b", None, None), (7, "create", 0, "c", "Z", None)])
    folder = tempfile.mkdtemp()
    rows.write.parquet(f"{folder}/listing_changes.parquet")
    got = sorted((r.id, r.change_id, r.previous_city, r.city) for r in feed_jobs.listing_moves(spark, folder).collect())
    assert got == [("a", 3, "x", "y"), ("b", 6, "x", None)]


def test_history_merged_in_batches_equals_one_pass(spark):
    feed = inputs.listing_changes(spark, data_dir("odd"))
    cut = feed.agg(F.expr("percentile_approx(unix_micros(received_at), 0.5)")).first()[0]
    table = tempfile.mkdtemp() + "/h"
    first = feed.where(F.unix_micros("received_at") < cut)
    ch.merge_history(first, table, buckets=4)
    ch.merge_history(feed, table, buckets=4)  # the second run re-reads old rows: no duplicates
    ch.merge_history(feed.where(F.unix_micros("received_at") >= cut), table, buckets=4)
    got = sorted(map(tuple, ch.read_history(spark, table).collect()), key=str)
    want = sorted(map(tuple, ch.version_history(feed).collect()), key=str)
    assert got == want
