"""Fingerprints bit by bit, and their links and groups, against brute force."""

from __future__ import annotations

import random
import re

from xxhash import xxh64_intdigest

from stratum.llm.simhash import fingerprint, near_duplicates, near_pairs


def _by_definition(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "one TWO", "É x É\x0b\x0cy  z", "a b c " * 30]
    texts += [" ".join(rng.choice("abcdefg") for _ in range(rng.randint(3, 60))) for _ in range(50)]
    for text in texts:
        assert fingerprint(text) % 2**64 == _by_definition(text)


def test_all_links_are_found(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    for v in list(values)[:60]:
        for _ in range(6):
            flips = rng.sample(range(64), rng.randint(1, 4))
            values.add(v ^ sum(1 << b for b in flips))
    values = sorted(v - 2**64 if v >> 63 else v for v in values)
    wanted = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 2}
    prints = spark.createDataFrame([(v,) for v in values * 2], "fingerprint long")
    assert {(r.a, r.b) for r in near_pairs(prints).collect()} == wanted and wanted


def test_groups(spark):
    text = "the quick brown fox jumps over the lazy dog again and again until night falls " * 6
    rows = [(5, text), (3, text), (9, text + "once"), (1, "something else entirely"), (1, "something else entirely")]
    rows += [(8, None), (7, ""), (None, text), (2, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    got = [(r.doc_id, r.component_id) for r in near_duplicates(docs.selectExpr("*", "1 AS fingerprint")).collect()]
    linked = ((fingerprint(text) ^ fingerprint(text + "once")) % 2**64).bit_count() <= 2
    wanted = [(5, 3), (3, 3), (9, 3 if linked else 9), (1, 1), (1, 1), (8, 2), (7, 2), (2, 2), (None, 3)]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
