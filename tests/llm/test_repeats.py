"""Repeated passages against a brute-force search of all strings."""

from __future__ import annotations

import hashlib
import random

from stratum.llm.repeats import remove_repeats


def _by_definition(rows, length):
    seen, out = {}, {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if seen.setdefault(data[at : at + length], (doc, at)) != (doc, at):
                gone[at : at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not p for g, p in zip(gone, b"\0" + gone, strict=False))
        out[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_same_bytes_go(spark):
    rng = random.Random(7)

    def prose(n):
        return " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(1, 9))) for _ in range(n))

    shared = [prose(rng.randint(10, 80)) for _ in range(6)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 100, "x" * 1500, "ab" * 600, shared[0], shared[0]]
    for _ in range(60):
        parts = [rng.choice([prose(rng.randint(0, 40)), rng.choice(shared), rng.choice(shared)[7:150]]) for _ in range(4)]
        texts.append(" ".join(parts))
    long = prose(120_000)  # longer than the stretch that is parsed at once
    texts += [long, shared[1] + long[500_000:540_000]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "'x' AS span", "1 AS key")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs.drop("key")).collect()}
    assert got == _by_definition(rows, 100)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "one passage " * 3), (1, "one passage " * 3), (None, "z" * 120), (2, "y" + "z" * 120)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs, 100).collect())
    assert got == [(0, 119), (1, 0), (1, 0), (2, 120)]
    assert remove_repeats(docs.limit(0)).count() == 0
