"""Token counts against the library, for whole texts and for every prefix."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from stratum.llm.token_counts import PrefixCounts, count_tokens, truncate

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [
    "", " ", "  ", "a ", " a", "a  b", "The cat sat, thanedble!\n\n  on it.", "été où ça İ ß",
    "x▁y ▁ z", "<s> a</s> <unk>", "1234.5 tokenisation <0x0A> \ttab", "日本語のテキスト 漢字 \U0001f600",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaa", "́e a\u0000b", "a b", "=====----  ====", "\r\n",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_every_prefix(library):
    counter = PrefixCounts(MODEL)
    for text in TEXTS:
        wanted = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
        assert counter.every_prefix(text) == wanted, text
        assert counter.total(text) == wanted[-1]
        for budget in (0, 1, 3, 7):
            fits = max(n for n, c in enumerate(wanted) if c <= budget)
            assert counter.fitting(text, budget) == fits


def test_corpus_counts(spark, library):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, "word " * 5000])] + [(0, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, MODEL).collect()}
    counts = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, _ in rows]
    assert got == {(*c, c[2] > 4096) for c in counts}
    short = {r.text for r in truncate(docs.where("doc_id >= 17"), MODEL, 3).collect()}
    assert short == {None, "word word word"} or short == {None, "word word word "}
    assert count_tokens(docs.limit(0), MODEL).count() == 0
