"""Token files: exact round trips and random access."""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
from tokenizers import Tokenizer

from stratum.llm import token_files
from stratum.llm.token_files import DirectCodes, read_token_files, token_at, write_token_files
from stratum.llm.tokenize import TextEncoder

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_codes_give_any_number_back():
    rng = np.random.default_rng(5)
    for size in (0, 1, 511, 512, 513, 5000):
        for top in (1, 256, 60_000, 2**32):
            ids = rng.integers(0, top, size).astype("u4")
            codes = DirectCodes.from_bytes(DirectCodes.encode(ids).to_bytes())
            assert (codes.read(0, size) == ids).all() and len(codes) == size
            for _ in range(20 if size else 0):
                a, b = sorted(rng.integers(0, size + 1, 2).tolist())
                assert (codes.read(a, b) == ids[a:b]).all()
                assert codes[min(a, size - 1)] == ids[min(a, size - 1)]


def test_documents_come_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 50)
    texts = ["Some words, here", None, "", "été  İ\n x", "y " * 400, "<|endoftext|> z", "same", "same"]
    rows = [(7 * i % 11, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)
    write_token_files(docs, VOCABULARY, str(tmp_path / "files"))
    files = spark.read.parquet(str(tmp_path / "files"))
    got = sorted(read_token_files(files, with_ids=True).collect(), key=lambda r: r.doc_id)
    library, start = Tokenizer.from_file(VOCABULARY), 0
    for row, (doc, text, _) in zip(got, sorted(rows), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(array("I", ids).tobytes())
        start += len(ids)
    first = files.orderBy("shard", "place").first()
    assert token_at(files, first.shard, first.place, 1) == got[0].ids[1]


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, VOCABULARY, str(tmp_path / "none"))
    assert read_token_files(spark.read.parquet(str(tmp_path / "none"))).count() == 0


def test_marks_after_a_word_are_encoded_apart():
    """So a word is encoded once, whatever marks follow it; the ids stay those of the library."""
    encode, library = TextEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in ("go river,&&& on", "go river$$$ on", "go river... on", "go river.\n on", "été river#*% don't. it's, x'."):
        assert encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()
    assert "river" in encode.words and {",&&&", "$$$", "..."} <= set(encode.marks)
