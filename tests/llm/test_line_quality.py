"""Word and line rules against a plain count, and removal of shared lines."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stratum.llm.line_quality import judge, without_lines


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)), len(inside),
    )


def test_measures(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "x x x x", "é\x0bü # *|\x1c \x85z", "a\n\na\n b\na"]
    texts += ["".join(rng.choice(["a", "b", "c d", " ", "\n", "é$"]) + " " for _ in range(rng.randint(1, 300))) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate([*texts, "a b"])] + [(None, "n", None), (1, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS words")
    got = judge(docs).collect()
    found = [(r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in got]
    assert sorted(found, key=str) == sorted(((i, _measures(t)) for i, t, _ in rows), key=str)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert judge(docs.limit(0)).count() == 0


def test_shared_lines_go(spark):
    def own(k, n=60):
        rng = random.Random(k)
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))

    notice = "Terms of use 2024: all rights reserved, every copy needs written consent"
    rows = [(k, "busy", f"{own(k)}\n{notice.replace('2024', str(k))}") for k in range(30)]
    rows += [(100, "busy", notice + "\n" + own(100, 45)), (101, "busy", own(101, 55) + f"\n{notice}" * 9)]
    rows += [(200, "quiet", f"{own(200)}\n{notice}")]
    rows += [(300 + k, "busy", own(7_000)) for k in range(50)]  # copies of one document
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = judge(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert {k for k, r in got.items() if not r.kept} == {100, 101}
    assert got[3].removed_words == 12 and got[200].removed_words == got[300].removed_words == 0
    texts = docs.join(found.select("doc_id", "removed_lines"), "doc_id")
    cleaned = {r.doc_id: r.t for r in texts.select("doc_id", without_lines(F.col("text"), F.col("removed_lines")).alias("t")).collect()}
    assert cleaned[3] == own(3) and cleaned[200] == rows[32][2]
