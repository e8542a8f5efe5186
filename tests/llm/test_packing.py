"""Packing: whole documents, full sequences, close to the least number of them."""

from __future__ import annotations

import os
import random
import zlib
from array import array

from tokenizers import Tokenizer

from stratum.llm.packing import pack, plan_lengths, token_pieces

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _laid_out(placed):
    """Pieces per sequence as (offset, length)."""
    sequences = {}
    for length, _, many, first, offset in placed:
        for k in range(many):
            sequences.setdefault(first + k, []).append((offset, length))
    return sequences


def test_plan_is_gapless_and_tight():
    rng = random.Random(1)
    for top, n in ((1024, 5000), (400, 3000), (1024, 7), (60, 900), (1, 5)):
        counts = {}
        for _ in range(n):
            length = rng.randint(1, top)
            counts[length] = counts.get(length, 0) + 1
        counts[1024] = 3
        placed, total = plan_lengths(counts)
        sequences = _laid_out(placed)
        assert len(sequences) == total
        got = {}
        for pieces in sequences.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
                got[length] = got.get(length, 0) + 1
            assert at <= 1024
        assert got == counts
        least = -(-sum(k * v for k, v in counts.items()) // 1024)
        assert total <= 1.02 * least + 3


def test_pieces_hold_every_id(spark):
    texts = ["a b", None, "", "word, " * 3000, "word, " * 3000, "é" * 50, "\n \n", "x" * 5000]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    library = Tokenizer.from_file(VOCABULARY)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    got = pack(token_pieces(docs, VOCABULARY)).collect()
    for doc, whole in ids.items():
        pieces = sorted((r for r in got if r.doc_id == doc), key=lambda r: r.piece)
        assert [i for p in pieces for i in p.ids] == whole
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p.length == 1024 for p in pieces[1:])
        assert all(p.ids_crc32 == zlib.crc32(array("I", p.ids).tobytes()) for p in pieces)
    for sequence in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, VOCABULARY)).count() == 0


def test_large_ids_beside_null_ones(spark):
    docs = spark.createDataFrame([(9007199254740993, "a"), (None, "b"), (3, "c")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in pack(token_pieces(docs, VOCABULARY)).collect()} == {9007199254740993, None, 3}


def _least_sequences(lengths, capacity):
    """The least number of sequences, by trying every one for every piece."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for at in range(len(rooms)):
            if rooms[at] >= lengths[k] and rooms[at] not in rooms[:at]:
                place(k + 1, [*rooms[:at], rooms[at] - lengths[k], *rooms[at + 1 :]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_close_to_the_least_number():
    rng, extra = random.Random(4), 0
    for _ in range(200):
        lengths = sorted((rng.randint(1, 60) for _ in range(rng.randint(1, 10))), reverse=True)
        counts = {n: lengths.count(n) for n in lengths}
        more = plan_lengths(counts, 60)[1] - _least_sequences(lengths, 60)
        assert more in (0, 1)
        extra += more
    assert extra <= 10
