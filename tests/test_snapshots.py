"""Repaired snapshots and daily summaries against brute force."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stratum.jobs import snapshots
from stratum.schemas import RAW_FIELDS
from stratum.sources import inputs, tables
from stratum.sources.records import placed_records
from stratum.workspace import job_root

from tests.conftest import data_dir


def test_lost_listings_come_from_the_run_before(spark):
    held = {1: "ab", 2: "b", 3: "bcc", 4: "a", 5: "bc"}  # made-up ids, a letter each
    runs = spark.createDataFrame([(k, f"s{k}") for k in held], "run_id long, snapshot_id string")
    rows = [(k, 1, 1, n, i, f"{i} of run {k}, place {n}") for k, ids in held.items() for n, i in enumerate(ids)]
    rows.append((2, 1, 1, 9, None, "no id"))
    records = spark.createDataFrame(rows, "run_id long, shard long, page long, position int, id string, name string")
    records = records.withColumns({f: F.lit("x") for f in RAW_FIELDS if f not in ("id", "name")})
    got = sorted((r.run_id, r.id, r.source_run_id, r.name) for r in snapshots.repair(records, runs).collect())
    assert got == [
        (1, "a", 1, "a of run 1, place 0"), (1, "b", 1, "b of run 1, place 1"),
        (2, "a", 1, "a of run 1, place 0"), (2, "b", 2, "b of run 2, place 0"),
        (3, "a", 1, "a of run 1, place 0"), (3, "b", 3, "b of run 3, place 0"), (3, "c", 3, "c of run 3, place 1"),
        (4, "a", 4, "a of run 4, place 0"), (4, "b", 3, "b of run 3, place 0"), (4, "c", 3, "c of run 3, place 1"),
        (5, "b", 5, "b of run 5, place 0"), (5, "c", 5, "c of run 5, place 1"),
    ]

    plan = snapshots.repair(records, runs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # all fields of the records move once


def test_first_record_of_each_id_in_a_page(spark):
    at = datetime(2026, 5, 1)
    bodies = [  # made-up pages
        '[{"id":"a","name":"1"},{"id":"b"},{"id":"a","name":"2"},{"name":"no id"},null,{"id":""},{"id":""}]',
        '[{"id":"a","name":"3"}]', "[]", "cut off [", None,
    ]
    rows = [(n, 1, 1, n, 200, at, body) for n, body in enumerate(bodies)]
    columns = "response_id long, run_id long, shard long, page long, status int, fetched_at timestamp, body string"
    pages = spark.createDataFrame(rows, columns)
    got = sorted((r.page, r.position, r.id, r.name) for r in placed_records(pages, first_of="id").collect())
    assert got == [(0, 0, "a", "1"), (0, 1, "b", None), (0, 5, "", None), (1, 0, "a", "3")]
    every = placed_records(pages).where("id IS NOT NULL").collect()
    assert len(every) == 6


def test_repaired_snapshots_hold_all_fields(spark):
    folder = data_dir("sf0.001")
    assert snapshots.repair_snapshots(spark, folder).count() > 0
    stored = tables.read(spark, f"{job_root(spark, folder, 'repair_snapshots')}/repaired", snapshots.REPAIRED_SCHEMA)
    assert stored.columns[2:] == list(RAW_FIELDS) and stored.where("name IS NOT NULL").count() > 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_distinct_ids_of_every_range(spark, name):
    ids = {}
    for r in inputs.listing_changes(spark, data_dir(name)).select("id", F.date_format("received_at", "yyyy-MM-dd").alias("day")).collect():
        ids.setdefault(r.day, set()).add(r.id)
    got = {(str(r.first_day), str(r.last_day)): r.listings for r in snapshots.distinct_in_range(spark, data_dir(name)).collect()}
    days = sorted(ids)
    assert got.keys() == {(a, b) for a in days for b in days if a <= b}
    for (a, b), found in got.items():
        assert found == pytest.approx(len(set().union(*(ids[d] for d in days if a <= d <= b))), rel=0.05)


def test_summaries_take_in_new_rows_only(spark):
    path = tempfile.mkdtemp() + "/days"

    def feed(*rows):
        return spark.createDataFrame([(i, datetime(2026, 5, day, hour)) for i, day, hour in rows], "id string, received_at timestamp")

    def counts(rows):
        days = snapshots.summarize_days(rows, path)
        return [r[0] for r in days.orderBy("day").select(F.hll_sketch_estimate("ids")).collect()]

    assert counts(feed(("a", 1, 0), ("b", 1, 23), ("a", 2, 5))) == [2, 1]
    # The first day is not read again, so what is missing from it now makes no difference.
    assert counts(feed(("z", 1, 0), ("a", 2, 5), ("c", 2, 6), ("d", 4, 0))) == [2, 2, 1]
