"""Stored tables, landing, layer gates and quality rules on small hand-built inputs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from stratum.operators import quality
from stratum.operators.cleanse import to_silver
from stratum.plans import layers
from stratum.schemas import RAW_FIELDS, SILVER_SCHEMA
from stratum.sources import landing, tables


def scratch() -> str:
    return tempfile.mkdtemp(prefix="stratum-test-")


def raw_rows(spark, rows):
    """Raw listing rows from dicts; missing fields are NULL."""
    return spark.createDataFrame([tuple(r.get(f) for f in RAW_FIELDS) for r in rows],
                                 ", ".join(f"{f} string" for f in RAW_FIELDS))


def test_overwrite_replaces_everything_and_keeps_versions(spark):
    path = scratch() + "/t"
    tables.overwrite(spark.createDataFrame([(1,), (2,)], "x int"), path)
    tables.overwrite(spark.createDataFrame([(3,)], "x int"), path)
    assert [r.x for r in tables.read(spark, path).collect()] == [3]
    assert sorted(r.x for r in tables.read(spark, path, version=0).collect()) == [1, 2]


def test_failed_write_leaves_previous_content(spark):
    path = scratch() + "/t"
    tables.overwrite(spark.createDataFrame([(1,)], "x int"), path)
    bad = spark.createDataFrame([("a",)], "s string").select(
        F.raise_error(F.lit("boom")).cast("int").alias("x"))
    with pytest.raises(Exception):
        tables.overwrite(bad, path)
    assert [r.x for r in tables.read(spark, path).collect()] == [1]


def test_partition_round_trip_and_absent_partitions(spark):
    path = scratch() + "/silver"
    cities = [" a", "a/b", "a=b", "kraków", "007", "", None]
    rows = [{"id": str(i), "city": c} for i, c in enumerate(cities)]
    silver = to_silver(raw_rows(spark, rows))
    tables.overwrite(silver.withColumn("city", F.concat(F.lit("old"), F.col("city"))), path, ["city"])
    tables.overwrite(silver, path, ["city"])
    back = {r.id: r.city for r in tables.read(spark, path, SILVER_SCHEMA).collect()}
    assert back == {"0": " a", "1": "a/b", "2": "a=b", "3": "kraków", "4": "007", "5": None, "6": None}
    assert tables.read(spark, path, SILVER_SCHEMA).columns == SILVER_SCHEMA.fieldNames()


def test_replace_buckets_keeps_untouched(spark):
    path = scratch() + "/b"
    df = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "bucket int, v string")
    tables.replace_buckets(df, path, "bucket", [0, 1, 2])
    tables.replace_buckets(spark.createDataFrame([(1, "B")], "bucket int, v string"), path, "bucket", [1, 2])
    assert sorted((r.bucket, r.v) for r in tables.read(spark, path).collect()) == [(0, "a"), (1, "B")]
    assert [r.v for r in tables.read(spark, path, buckets=[0]).collect()] == ["a"]


def test_latest_snapshot_ignores_unfinished(spark):
    root = scratch() + "/landing"
    pages = spark.createDataFrame(
        [("20260101T000000", '[{"id":"1"}]'), ("20260102T000000", '[{"id":"2"}]'),
         ("20260103T000000", '[{"id":"3"}]')], "snapshot_id string, body string")
    landing.land_pages(pages, root, ["20260101T000000", "20260102T000000"])
    snap, bodies = landing.read_latest_snapshot(spark, root)
    assert snap == "20260102T000000"
    assert [r.body for r in bodies.collect()] == ['[{"id":"2"}]']


def test_landed_bodies_come_back_as_delivered(spark):
    root = scratch() + "/landing"
    pages = spark.createDataFrame([("s1", '[\n {"id": "1"},\n {"id": "2"}\n]')], "snapshot_id string, body string")
    landing.land_pages(pages, root, ["s1"])
    _, bodies = landing.read_latest_snapshot(spark, root)
    lines = [r.body for r in bodies.collect()]
    assert spark.read.text(f"{root}/snapshot=s1").count() == 1
    assert lines == ['[\n {"id": "1"},\n {"id": "2"}\n]']


def test_no_committed_run_fails(spark):
    runs = spark.createDataFrame([(1, "s", False)], "run_id long, snapshot_id string, committed boolean")
    with pytest.raises(LookupError):
        landing.require_latest_committed(runs)


def test_silver_gate_refuses_duplicates_and_writes_nothing(spark):
    path = scratch() + "/silver"
    ok = raw_rows(spark, [{"id": "1", "city": "x"}])
    layers.build_silver(ok, path)
    for dup in ([{"id": "1"}, {"id": "1"}], [{"id": None}, {"id": None}]):
        with pytest.raises(quality.QualityError):
            layers.build_silver(raw_rows(spark, dup), path)
    assert [r.id for r in layers.read_silver(spark, path).collect()] == ["1"]
    layers.build_silver(raw_rows(spark, [{"id": None}, {"id": "2"}]), path)  # one NULL id passes


def suite_counts(df):
    return {r.rule: (r.violations, r.passed) for r in quality.report(df, quality.silver_rules()).collect()}


def test_silver_rules_fail_and_pass(spark):
    clean = raw_rows(spark, [{"id": "1", "country": " United States", "brewery_type": "micro",
                              "postal_code": "12345", "longitude": "1", "latitude": "2",
                              "website_url": "http://x"}])
    assert all(passed for _, passed in suite_counts(to_silver(clean)).values())
    dirty = spark.createDataFrame(
        [("1", "Atlantis", "taproom", "1234", 200.0, 95.0, "www.x"),
         ("1", None, None, "12345-678", -200.0, -95.0, "HTTP://x"),
         (None, "atlantis", "micro ", None, None, None, "")],
        "id string, country string, brewery_type string, postal_code string, "
        "longitude float, latitude float, website_url string")
    got = suite_counts(dirty.withColumn("longitude", F.col("longitude")).withColumn("latitude", F.col("latitude")))
    assert got["unique_id"] == (1, False)
    assert got["not_null_id"] == (1, False)
    assert got["accepted_country"] == (2, False)  # 'atlantis' and NULL
    assert got["accepted_type"] == (3, False)  # 'taproom', NULL and 'micro '
    assert got["postal_mask"] == (2, False)
    assert got["longitude_range"] == (2, False) and got["latitude_range"] == (2, False)
    assert got["url_prefix"] == (2, False)
    assert got["longitude_comma"] == (0, True)


def test_gold_rules_fail_and_pass(spark):
    counts = [1, 2, 2, 3, 70]
    gold = spark.createDataFrame([(str(i), "micro", c) for i, c in enumerate(counts)],
                                 "city string, brewery_type string, count long")
    got = {r.rule: (r.violations, r.passed) for r in quality.gold_rules(gold).collect()}
    assert got["count_at_most_70"] == (0, True)
    assert got["iqr_fence"] == (1, False)  # Q1=2, Q3=3, fence 4.5: only 70
    gold2 = gold.union(spark.createDataFrame([("x", "nano", 71)], gold.schema))
    got2 = {r.rule: (r.violations, r.passed) for r in quality.gold_rules(gold2).collect()}
    assert got2["count_at_most_70"] == (1, False)
    fence = quality.iqr_outliers(gold, "count").collect()
    assert [(r.city, r.fence) for r in fence] == [("4", 4.5)]
