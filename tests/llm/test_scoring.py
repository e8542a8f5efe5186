"""Document scores: word counts against a direct sum, the attention model against one window at a time."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import scoring
from stratum.llm.attention import CONTEXT, KINDS, ROUNDS, STRIDE, TRAINED, WINDOW, AttentionModel, Kinds, pair_counts, window_places, windows
from stratum.llm.language import held_out
from stratum.llm.scoring import score

from tests.conftest import data_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _sample(size, seed):
    """Ids in which each token usually follows from the one two places before it."""
    rng, ids = np.random.default_rng(seed), [1, 2]
    while len(ids) < size:
        ids.append((ids[-2] * 3 + 1) % 40 if rng.random() < 0.9 else int(rng.integers(40)))
    return np.array(ids)


def _trained(ids, lengths, vocabulary, passes=2):
    kinds = Kinds(np.bincount(ids, minlength=vocabulary))
    model = AttentionModel(kinds, pair_counts(kinds.of[ids], lengths))
    for turn in range(passes):
        model.learn(windows(kinds.of[ids], lengths, *window_places(lengths)), turn)
    return model


def test_pair_counts():
    lengths = np.array([5, 1, 20, 0, 3])
    kinds, wanted = _sample(29, 4), np.zeros((4, KINDS, KINDS), "i8")
    for end, n in zip(np.cumsum(lengths), lengths, strict=True):
        text = kinds[end - n : end]
        for j in range(n):
            for i in range(max(0, j - WINDOW + 1), j):
                wanted[min(j - i, 4) - 1, text[i], text[j]] += 1
    assert (pair_counts(kinds, lengths) == wanted).all()


def test_attention_model():
    model = _trained(_sample(60_000, 1), np.array([60_000]), 50)
    lengths = np.array([1, STRIDE, 3 * CONTEXT, 400, 7])
    ids = _sample(int(lengths.sum()), 2)
    got, at = model.log10(ids, lengths), 0
    for length, found in zip(lengths, got, strict=True):
        text, total = model.kinds.of[ids[at : at + length]].astype(int), 0.0
        for k in range(length):
            before = range(max(0, k // STRIDE * STRIDE - CONTEXT), k)
            weights = [math.exp(model.query[text[k - 1]] @ model.key[text[j]] + model.near[k - j - 1]) for j in before]
            votes = [model.votes[min(k - j, 4) - 1, text[j], text[k]] for j in before]
            weights.append(math.exp(model.alone[text[k - 1] if k else 0]))
            votes.append(model.kinds.share[text[k]])
            total += math.log10(np.dot(weights, votes) / sum(weights)) + model.kinds.inside[ids[at + k]]
        assert found == pytest.approx(total, rel=1e-4)
        at += length
    test = _sample(20_000, 3)
    unigram = np.log10((np.bincount(test, minlength=50) + 1e-9) / len(test))[test].mean()
    assert model.log10(test, np.array([len(test)]))[0] / len(test) > unigram + 0.5
    every = np.concatenate([np.append(ids[:6], w) for w in range(50)])  # all tokens that may come next
    chances = model.log10(every, np.full(50, 7)) - model.log10(ids[:6], np.array([6]))
    assert (10.0**chances).sum() == pytest.approx(1, abs=1e-3)


def test_slopes_of_training():
    """The slopes of the trained tables against small changes of their entries."""
    ids, lengths = _sample(3000, 5), np.array([1000, 2000])
    model = _trained(ids, lengths, 50, 1)
    rows = windows(model.kinds.of[ids], lengths, *window_places(lengths))[:40]

    def loss():
        _, _, weights, votes, alone, share = model._attend(rows, own_pairs=1)
        chances = ((weights * votes).sum(2, dtype="f8") + alone * share) / (weights.sum(2, dtype="f8") + alone)
        return -np.log(chances)[rows[:, CONTEXT:] >= 0].mean()

    slopes = model._slopes(rows)
    for name in TRAINED:
        table, slope = getattr(model, name), slopes[name]
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        table[at] += 0.02
        above = loss()
        table[at] -= 0.04
        assert (above - loss()) / 0.04 == pytest.approx(slope[at], rel=0.05)
        table[at] += 0.02


def test_every_window_is_learned_once(monkeypatch):
    ids, lengths, seen = _sample(9000, 6), np.array([4000, 2, 4998]), []
    slopes = AttentionModel._slopes

    def noted(model, rows):
        seen.extend(map(tuple, rows.tolist()))
        return slopes(model, rows)

    monkeypatch.setattr(AttentionModel, "_slopes", noted)
    model = _trained(ids, lengths, 50, ROUNDS)
    assert sorted(seen) == sorted(map(tuple, windows(model.kinds.of[ids], lengths, *window_places(lengths)).tolist()))


def test_windows_lie_side_by_side_in_memory():
    """The work on a batch takes one window after the other, so its cost does not rise with short inner loops."""
    ids, lengths = _sample(3000, 7), np.array([1000, 2, 1998])
    model = _trained(ids, lengths, 50, 0)
    rows = windows(model.kinds.of[ids], lengths, *window_places(lengths))
    assert all(a.strides[0] == a.itemsize for a in model._attend(rows, own_pairs=1))


def test_training_on_spark_equals_one_process(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").selectExpr("doc_id", "left(text, 2000) AS text", "doc_id % 3 > 0 AS training")
    blocks = scoring.blocks_of(docs.coalesce(1), VOCABULARY, 50256).checkpoint()
    row = blocks.first()
    sizes, used = np.frombuffer(row.sizes, "i4"), np.frombuffer(row.used, "?")
    ids, sizes = np.frombuffer(row.ids, "<u2")[np.repeat(used, sizes)], sizes[used]
    found, wanted = scoring.train_attention(blocks, 50257), _trained(ids, sizes, 50257)
    assert (found.votes == wanted.votes).all() and (found.kinds.of == wanted.kinds.of).all()
    for name in TRAINED:  # single precision rounds differently with other numbers of threads
        assert getattr(found, name) == pytest.approx(getattr(wanted, name), abs=5e-3)
    assert found.log10(ids, sizes) == pytest.approx(wanted.log10(ids, sizes), rel=1e-4)


def test_better_than_pairs_of_tokens(spark):
    """On held-out documents the model beats a smoothed bigram model of the same subwords."""
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", (~held_out(F.col("doc_id"), 10)).alias("training"))
    found = score(rows, F.col("training"), VOCABULARY).join(rows.where("NOT training").select("doc_id"), "doc_id")
    mine = found.agg(F.sum("score")).first()[0]
    texts = {True: [], False: []}
    for row in scoring.blocks_of(rows, VOCABULARY, 50256).collect():
        ends = np.cumsum(np.frombuffer(row.sizes, "i4"))[:-1]
        for ids, used in zip(np.split(np.frombuffer(row.ids, "<u2"), ends), np.frombuffer(row.used, "?"), strict=True):
            texts[bool(used)].append(ids.tolist())
    single, pairs = Counter(t for ids in texts[True] for t in ids), Counter()
    for ids in texts[True]:
        pairs.update(zip(ids, ids[1:], strict=False))
    followed = Counter()
    for (a, _), n in pairs.items():
        followed[a] += n
    every, bigram = sum(single.values()), 0.0
    for ids in texts[False]:
        for a, b in zip([None, *ids], ids, strict=False):
            alone = (single[b] + 0.001) / (every + 50)
            bigram += math.log10((pairs[a, b] + 8 * alone) / (followed[a] + 8))
    assert mine > 0.98 * bigram


def test_word_counts(spark, monkeypatch):
    texts = ["The cat the", "a CAT sat\n on É é", None, "", "  ", "dog " * 500, "the end", "the end"]
    rows = [(k % 7, t, k % 3 > 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean").withColumn("score", F.lit("x"))

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]

    counts = Counter(t for _, text, known in rows if known for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    wanted = []
    for doc, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        wanted.append((doc, len(own), sum(counts[t] > 0 for t in own), total, round(base, 6)))
    got = score(docs.repartition(3), F.col("known"), VOCABULARY).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(wanted)
    assert all(r.score < 0 for r in got)
    assert score(docs.limit(0), F.col("known"), VOCABULARY).count() == 0
    assert {r.n_known for r in score(docs, F.lit(False), VOCABULARY).collect()} == {0}


def test_long_words_keep_their_own_count(spark):
    """A repeated word of over 64 bytes, once in the middle of the texts and once as the last new word."""
    middle, last = "m" * 70, "\u6f22" * 30
    texts = [f"a {middle} b {middle} c", f"{middle} a {last} {last}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    counts = Counter(t for text in texts for t in [*text.split(), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score(docs, F.lit(True), VOCABULARY).collect()}
    for key, text in enumerate(texts):
        own = [*text.split(), "\n"]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in own)
        assert (got[key].n_tokens, got[key].n_known) == (len(own), len(own))
        assert got[key].base_score == pytest.approx(base)


def test_attention_learns_from_all_texts(spark):
    """Two texts of which each has many copies: both are common, so both are likely."""
    texts = ["the river runs past the old mill", "green apples fall on wet grass today"]
    docs = spark.createDataFrame([(k, texts[k % 2]) for k in range(1000)], "doc_id long, text string")
    found = score(docs, F.lit(True), VOCABULARY).where("doc_id < 2").collect()
    assert all(r.score / r.n_tokens > -1.5 for r in found)
