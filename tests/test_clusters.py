"""Connected components on chains, stars and mixed graphs."""

from __future__ import annotations

import random

from stratum.operators.clusters import linked_components


def _union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    chain = list(range(400))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:], strict=False))
    links += [(1000, n) for n in range(1001, 1100)] + [(5000, 5000)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)]
    df = spark.createDataFrame([*links, (None, 7000)], "a long, b long")
    assert {r.node: r.component for r in linked_components(df).collect()} == _union_find(links)


def test_long_chain_takes_few_rounds(spark):
    rounds = []
    frame = type(spark.range(0))
    original = frame.checkpoint
    frame.checkpoint = lambda self, *a: rounds.append(1) or original(self, *a)
    try:
        df = spark.range(0, 2000).selectExpr("id AS a", "id + 1 AS b")
        assert linked_components(df).select("component").distinct().count() == 1
    finally:
        frame.checkpoint = original
    assert len(rounds) < 25
