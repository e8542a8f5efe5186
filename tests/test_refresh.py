"""The refresh over several runs, with stops, and over runs without pages. All responses are made up."""

from __future__ import annotations

import dataclasses
import tempfile
from datetime import datetime

import pytest

from stratum.plans import layers
from stratum.plans.layers import LayerPaths
from stratum.plans.refresh import catch_up, refresh
from stratum.sources import landing, tables

AT = datetime(2026, 5, 1)
#: run id: committed, reported total, ids on its only page (None: the request failed)
RUNS = {
    1: (True, 2, ["a", "b"]),
    2: (False, 2, ["a", "b"]),
    3: (True, 2, ["c", "c"]),
    4: (True, 0, []),
    5: (True, 1, None),
    6: (True, 3, ["a", "b", "d"]),
    7: (False, 3, ["a"]),
}
WANTED = [
    (1, None, 1, 1, 1),
    (2, "extract", 1, 1, 1),
    (3, "bronze", 3, 1, 1),
    (4, "source", 3, 1, 1),
    (5, None, 5, 5, 5),
    (6, None, 6, 6, 6),
    (7, "extract", 6, 6, 6),
]


def _inputs(spark, found=RUNS):
    runs = [(k, f"s{k}", AT, AT, ok, 150, 0) for k, (ok, *_) in found.items()]
    meta = [(k, k, 1, AT, 200, f'{{"total":{total}}}') for k, (_, total, _) in found.items()]
    pages = []
    for k, (_, _, ids) in found.items():
        body = None if ids is None else "[" + ",".join(f'{{"id":"{i}","city":"x","country":"France"}}' for i in ids) + "]"
        pages.append((k, k, 1, 1, 150, 500 if ids is None else 200, AT, body))
    return (
        spark.createDataFrame(
            runs,
            "run_id long, snapshot_id string, started_at timestamp, finished_at timestamp, committed boolean, "
            "per_page int, page_limit int",
        ),
        spark.createDataFrame(
            meta, "call_id long, run_id long, shard long, called_at timestamp, status int, body string"
        ),
        spark.createDataFrame(
            pages,
            "response_id long, run_id long, shard long, page long, per_page int, status int, fetched_at timestamp, "
            "body string",
        ),
    )


def _stored(spark, paths):
    return [
        (tables.current(spark, p)["version"], sorted(map(tuple, tables.read(spark, p).collect()), key=str))
        for p in (paths.bronze, paths.silver, paths.gold)
    ]


def test_catch_up_takes_runs_that_were_committed_since(spark):
    paths = LayerPaths.under(tempfile.mkdtemp())
    catch_up(spark, *_inputs(spark, {1: RUNS[1], 7: RUNS[7]}), paths)
    rows = _inputs(spark, {1: RUNS[1], 7: (True, 3, ["a", "b", "d"])})
    assert [tuple(r) for r in catch_up(spark, *rows, paths).collect()] == [(1, None, 1, 1, 1), (7, None, 7, 7, 7)]


def test_refresh_of_a_run_without_pages(spark):
    paths = LayerPaths.under(tempfile.mkdtemp())
    assert all(r.passed for r in refresh(spark, *_inputs(spark, {6: RUNS[6]}), paths).collect() if r.severity == "error")
    assert layers.read_bronze(spark, paths.bronze).count() == 3
    for _ in range(2):  # the second time over the landed pages of the first
        refresh(spark, *_inputs(spark, {6: (True, 3, None)}), paths)
        assert layers.read_bronze(spark, paths.bronze).count() == 0
        assert layers.read_gold(spark, paths.gold).count() == 0


def test_catch_up_finds_repeated_pages_once_for_all_runs(spark, monkeypatch):
    runs, meta, responses = _inputs(spark)
    late = datetime(2026, 5, 2)
    again = [  # the page of run 1 fetched again, and one of run 6 that was not planned
        (11, 1, 1, 1, 150, 200, late, '[{"id":"new","city":"x","country":"France"}]'),
        (12, 6, 1, 2, 150, 200, late, '[{"id":"more","city":"x","country":"France"}]'),
        (13, 6, 1, None, 150, 200, late, None),
    ]
    responses = responses.unionByName(spark.createDataFrame(again, responses.schema))
    calls, find = [], landing.superseded_responses
    monkeypatch.setattr(landing, "superseded_responses", lambda pages: calls.append(1) or find(pages))
    paths = LayerPaths.under(tempfile.mkdtemp())
    found = [tuple(r) for r in catch_up(spark, runs, meta, responses, paths).collect()]
    assert found == WANTED[:5] + [(6, "silver", 6, 5, 5), (7, "extract", 6, 5, 5)]  # a page without a body
    assert len(calls) == 1
    assert [r.body for r in landing.landed_bodies(spark, paths.landing, "s1").collect()] == [again[0][-1]]
    assert landing.landed_bodies(spark, paths.landing, "s6").count() == 3
    # Run 4 planned no page and run 5 has none.
    assert landing.complete_snapshots(spark, paths.landing) == ["s1", "s3", "s6"]
    catch_up(spark, runs, meta, responses, paths)
    assert len(calls) == 1  # with no run left, the pages are not read
