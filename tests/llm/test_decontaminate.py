"""Benchmark search against a full edit-distance table."""

from __future__ import annotations

import random

from stratum.llm.decontaminate import leaks, least_distance, plain


def _table(item, text):
    row = [0] * (len(text) + 1)
    for k, a in enumerate(item, 1):
        last, row = row, [k]
        for n, b in enumerate(text, 1):
            row.append(min(last[n] + 1, row[-1] + 1, last[n - 1] + (a != b)))
    return min(row)


def test_distance():
    rng = random.Random(2)
    for _ in range(300):
        item = "".join(rng.choice("abc") for _ in range(rng.randint(1, 80)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 90)))
        assert least_distance(item, text) == _table(item, text)


def test_all_leaks_are_found(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))

    items = [(k, prose(30)) for k in range(12)] + [(50, None), (51, " ")]
    rows = [(100, None), (101, ""), (102, prose(3000)), (103, items[0][1] * 3), (103, items[0][1] * 3)]
    for k, text in items[:12]:
        for edits in (0, 4, 7, 12, 30):
            changed = list(text)
            for at in rng.sample(range(len(changed)), edits):
                changed[at] = rng.choice(["", "x", changed[at] + "y"])
            rows.append((len(rows), prose(20) + "\n " + "".join(changed).upper() + "  " + prose(9)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS item_id")
    known = spark.createDataFrame(items, "item_id int, text string")
    got = sorted((r.doc_id, r.item_id, r.edits) for r in leaks(docs, known).collect())
    wanted = []
    for doc, text in rows:
        for k, item in items[:12]:
            if text and (d := least_distance(plain(item), plain(text))) <= int(0.05 * len(plain(item))):
                wanted.append((doc, k, d))
    assert got == sorted(wanted) and len(wanted) > 20
    assert leaks(docs, known.limit(0)).count() == leaks(docs.limit(0), known).count() == 0
