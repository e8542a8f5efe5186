"""Importance resampling against a direct sum over all n-grams."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from stratum.llm import resampling


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    grams = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(g.encode()) % 10000 for g in grams]


def _by_definition(rows, target, per_cent=5):
    found = [(doc, *_features(text)) for doc, text in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in _features(text)[1])
    every, wanted = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (every + 10000) / ((s[b] + 1) * (wanted + 10000))))

    out = {}
    for doc, _, features in found:
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        luck = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(features), weight, weight + luck, None]
    long = sorted((-out[doc][2], doc) for doc, n, _ in found if n >= 20)
    for rank, (_, doc) in enumerate(long[: per_cent * len(long) // 100], 1):
        out[doc][3] = rank
    return out


def _result(docs, target, **options):
    return {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resampling.draw(docs, target, **options).collect()}


def test_every_gain_and_rank(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SLICE", 3000)  # so that a batch is cut
    rng = random.Random(2)
    words = ["River", "école", "42", "x", "straße", "don't", "A-B", "漢字", "end.", "\n", "__", "it", "was"]
    texts = [None, "", "...", "one", "one TWO", "a b c", "word " * 30_000]
    texts += [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(500)]
    rows, target = list(enumerate(texts)), [*texts[20:40], None, "", "it was it was it was"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "'x' AS weight", "1 AS part")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    assert _result(docs, aims) == _by_definition(rows, target)
    assert _result(docs, aims, per_cent=50) == _by_definition(rows, target, 50)
    assert _result(docs, aims.limit(0)) == _by_definition(rows, [])
    assert resampling.draw(docs.limit(0), aims).count() == 0


def test_repeated_rows(spark):
    rows = [(1, "one two three " * 20)] * 40 + [(None, "four")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = resampling.draw(docs, docs.select("text")).collect()
    assert len(found) == 41 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
