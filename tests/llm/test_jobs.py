"""Every job over a folder of documents, all columns against plain definitions. All contents are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm import jobs
from tests.llm.test_line_dedup import _by_definition as lines_by_definition
from tests.llm.test_private_data import _by_definition as spans_by_definition
from tests.llm.test_repeats import _by_definition as repeats_by_definition
from tests.llm.test_resampling import _by_definition as draw_by_definition

PRIVATE = "Write to jo@mail.example.com or call +49 30 1234567, +1 (212) 555-0147. Server 10.0.0.7."


def _texts():
    rng = random.Random(11)
    words = ["the", "River", "runs", "42", "past", "an", "old", "mill.", "É", "and", "it", "was", "green", "?"]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \n\t", PRIVATE, "½ ²", "word " * 9000, passage, passage, f"New. {passage}\n{PRIVATE}"]
    for _ in range(60):
        texts.append("\n".join(" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(rng.randint(1, 12))))
    return texts


ROWS = [(k if k else 9007199254740993, text) for k, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(doc, text, "en" if doc % 3 else None, "host" if doc % 4 else None) for doc, text in ROWS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [(1, ROWS[6][1]), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _rows(df, *names):
    return sorted(tuple(r[n] for n in names) for r in df.collect())


def _ids(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc, text in ROWS}


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_private_data(spark, folder):
    names = ("email", "ip", "card", "phone")
    wanted = []
    for doc, text in ROWS:
        spans = spans_by_definition(text)
        listed = ",".join(f"{names[kind]}:{start}:{end}" for start, kind, end in spans)
        counts = [sum(kind == k for _, kind, _ in spans) for k in range(4)]
        wanted.append((doc, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    found = jobs.find_private_data(spark, folder)
    assert _rows(found, "doc_id", *(f"n_{n}" for n in names), "base_sha256") == sorted(wanted)
    assert wanted[3][1:5] == (1, 1, 0, 2)


def test_repeated_passages(spark, folder):
    found = jobs.remove_repeats(spark, folder)
    names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert _rows(found, *names) == sorted((doc, *rest) for doc, rest in repeats_by_definition(ROWS, 100).items())


def test_shared_lines(spark, folder):
    found = jobs.remove_shared_lines(spark, folder)
    assert _rows(found, "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(lines_by_definition(ROWS))


def test_likeness_to_benchmark(spark, folder):
    found = jobs.draw_like_benchmark(spark, folder).collect()
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found}
    assert got == draw_by_definition(ROWS, [ROWS[6][1], None])


def test_packing(spark, folder):
    ids, wanted, room = _ids("byte_bpe_50k.json"), [], {}
    found = jobs.pack_documents(spark, folder).collect()
    for doc, own in ids.items():
        cuts = [0, *range(len(own) % 1024 or 1024, len(own) + 1, 1024)]
        wanted += [(doc, n, a, b - a, _crc(own[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(wanted)
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == room.get(r.sequence_id, 0)
        room[r.sequence_id] = r.offset + r.length
    assert max(room.values()) <= 1024


def test_token_files(spark, folder):
    wanted, start = [], 0
    for doc, own in sorted(_ids("word_bpe_49k.json").items()):
        wanted.append((doc, start, len(own), _crc(own)))
        start += len(own)
    assert _rows(jobs.store_tokens(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == wanted


def test_token_counts(spark, folder):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    wanted = [(doc, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for doc, t in ROWS]
    assert _rows(jobs.count_tokens(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(wanted)


def test_languages_of_texts_without_letters(spark, folder):
    found = {r.doc_id: r for r in jobs.identify_languages(spark, folder).collect()}
    for doc, text in ROWS:
        letters = any(map(str.isalpha, text or ""))
        assert found[doc].lang_pred == ("en" if letters else "und")
        assert found[doc].held_out == (zlib.crc32(str(doc).encode()) % 5 == 0)
