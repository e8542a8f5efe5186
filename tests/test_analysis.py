"""Clustering, classification, sampling, sketches and the refresh, checked against brute force,
exact counts, a held-out split or an uninterrupted run."""

from __future__ import annotations

import dataclasses
import itertools
import math

from pyspark.sql import functions as F

from stratum.jobs import analysis, feed
from stratum.operators import changes as ch
from stratum.operators.clusters import clusters
from stratum.plans.refresh import refresh
from stratum.sources import inputs
from tests.conftest import data_dir


def brute_force_components(pairs: dict[str, set]) -> dict[str, str]:
    """Union-find over listings linked by any shared key; label = smallest id."""
    parent = {n: n for n in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(sorted(pairs), 2):
        if pairs[a] & pairs[b]:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in pairs}


def test_clusters_match_union_find(spark):
    rows = [("a", "p1", None), ("b", "p1", "h1"), ("c", None, "h1"), ("d", "p2", None),
            ("e", "p3", "h2"), ("f", None, "h2"), ("g", None, None), ("h", "p4", None)]
    df = spark.createDataFrame(rows, "id string, phone string, host string")
    got = {r.id: (r.cluster_id, r.size) for r in
           clusters(df, "id", {"phone": F.col("phone"), "host": F.col("host")}).collect()}
    comps = brute_force_components({i: {x for x in (p and "p" + p, h and "h" + h) if x} for i, p, h in rows})
    sizes = {c: sum(1 for v in comps.values() if v == c) for c in comps.values()}
    want = {n: (c, sizes[c]) for n, c in comps.items() if sizes[c] >= 2}
    assert got == want


def test_listing_clusters_on_feed_match_union_find(spark):
    d = data_dir("odd")
    got = {r.id: r.cluster_id for r in feed.listing_clusters(spark, d).collect()}
    from stratum import functions as fx

    cur = ch.current_listings(inputs.listing_changes(spark, d)).select(
        "id", fx.phone_key("phone").alias("p"), fx.url_host("website_url").alias("h")).collect()
    keys = {r.id: {x for x in ("p:" + r.p if r.p else None, "h:" + r.h if r.h is not None else None) if x}
            for r in cur}
    by_key = {}
    for n, ks in keys.items():
        for k in ks:
            by_key.setdefault(k, []).append(n)
    parent = {n: n for n in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    comp = {n: find(n) for n in keys}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    want = {n: c for n, c in comp.items() if sizes[c] >= 2}
    assert got == want


def test_type_model_beats_majority_on_holdout(spark):
    acc, majority = feed.type_model_quality(spark, data_dir("sf0.01"))
    assert acc >= majority + 0.15
    preds = feed.infer_brewery_type(spark, data_dir("sf0.01")).collect()
    assert preds and all(r.predicted_type in ("micro", "nano", "regional", "brewpub", "large", "planning",
                                               "bar", "contract", "proprietor", "closed") for r in preds)


def test_sample_size_per_stratum(spark):
    d = data_dir("sf0.1")
    sample = analysis.sample_for_review(spark, d)
    n = {r.brewery_type: r["count"] for r in analysis.silver_rows(spark, d).groupBy("brewery_type").count().collect()}
    k = {r.brewery_type: r["count"] for r in sample.groupBy("brewery_type").count().collect()}
    for t, nt in n.items():
        assert abs(k.get(t, 0) - 0.01 * nt) <= 3 * math.sqrt(0.0099 * nt) + 1
    assert sample.count() == sample.distinct().count()


def test_approximations_within_bounds(spark):
    d = data_dir("sf0.01")
    est = {r.day: r.listings for r in feed.approx_distinct_ids(spark, d).collect()}
    exact = inputs.listing_changes(spark, d).groupBy(feed.utc_date("received_at").alias("day")).agg(
        F.count_distinct("id").alias("n")).collect()
    assert set(est) == {r.day for r in exact}
    assert all(abs(est[r.day] - r.n) <= 0.05 * r.n for r in exact)

    counts = sorted(r["count"] for r in analysis.gold_rows(spark, d).collect())
    n = len(counts)
    for r in analysis.approx_count_quantiles(spark, d).collect():
        ranks = [i for i, c in enumerate(counts, 1) if c == r.value]
        assert ranks and min(abs(i - r.q * n) for i in ranks) <= max(1, 0.01 * n)
