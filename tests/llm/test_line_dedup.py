"""Shared lines against a search over all lines, and the perfect hash against its definition."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from stratum.llm import line_dedup
from stratum.llm.perfect_hash import PerfectHash


def _by_definition(rows):
    """(n_lines, n_dropped, digest) of each row."""

    def key(line):
        found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
        return found if len(found) >= 20 else None

    holders = defaultdict(list)
    for doc, text in rows:
        for found in {key(line) for line in (text or "").split("\n")} - {None}:
            holders[found].append(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(key(x), [])) < 3 or max(h) == (-1 if doc is None else doc)]
        digest = hashlib.sha256("\n".join(kept).encode()).hexdigest()
        out.append((doc, len(lines), len(lines) - len(kept), digest))
    return out


def _rows(docs):
    found = line_dedup.remove_shared_lines(docs).collect()
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in found), key=str)


def test_shared_lines_stay_in_one_document(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 50)  # so that a few lines fill several shards
    rng = random.Random(3)
    shared = ["  Terms and Conditions apply here\t", "terms and conditions apply here", "é" * 20, "é" * 19, "x" * 19, " " + "y" * 20]
    rows = [(None, "é" * 20), (7, None), (8, ""), (9, "\n\n"), (10, "a line of its own, long enough\n" * 3)]
    for k in range(300):
        own = [rng.choice([*shared, f"line {rng.randrange(150)} is in some documents", f"only in {k}, this long line"]) for _ in range(rng.randint(1, 12))]
        rows.append((k + 20, "\n".join(own)))
    rows += [rows[-1], (5, "\n".join([shared[0]] * 50_000))]  # a repeated row and a very long text
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).selectExpr("*", "1 AS key", "2 AS names")
    assert _rows(docs) == sorted(_by_definition(rows), key=str)
    assert line_dedup.remove_shared_lines(docs.limit(0)).count() == 0


def test_one_line_in_all_documents(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('number ', id, '\\nthis line is everywhere, more or less') AS text")
    assert [r[0] for r in line_dedup.remove_shared_lines(docs).where("n_dropped = 0").select("doc_id").collect()] == [19_999]


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 100_000).astype("u8")
    keys = np.unique(keys)
    places = PerfectHash.of(keys)
    assert sorted(places(keys)) == list(range(len(keys)))
    assert 64 * len(places.words) < 5 * len(keys)
    assert (places(keys + np.uint64(1)) < len(keys)).all()
    assert len(PerfectHash.of(keys[:0])(keys[:5])) == 5
