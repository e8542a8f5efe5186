"""Scores documents by a causal attention model and by word frequencies of the whole corpus.

One pass turns blocks of documents into numbers. The words of a block are listed once, with how often its
training documents use them, and each document becomes a list of places in that list. The lists are cut by
ranges of the words' hashes into shards of bounded size; each shard is summed over the corpus, and the sums
return to their blocks. So what is shuffled is one entry per word and block, packed into arrays, and no
vocabulary has to fit into one task.

A block also keeps the subword ids of its documents. All pairs of them in training documents are counted,
and all windows of these documents teach the attention model how to weigh the pairs. Every block trains
tables of its own, whose mean the next round of training starts from.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from xxhash import xxh64_intdigest

from stratum.llm.attention import DISTANCES, KINDS, ROUNDS, TRAINED, AttentionModel, Kinds, pair_counts, window_places, windows
from stratum.llm.store import stored
from stratum.llm.tokenize import encoder

#: Characters of text in a block, about; only a longer document makes it longer.
BLOCK_SIZE = 6_000_000
#: Entries of word lists in a shard, about.
SHARD_WORDS = 1 << 21
#: Parts of 1 in which trained tables are summed: whole numbers have the same sum in any order.
FINE = 1 << 20
#: Subwords handled at once, and words whose subwords a worker remembers.
SLICE = 500_000
WORDS_KEPT = 1_000_000
#: Entries of a table that are summed together, first over groups of so many tasks.
PART, TASKS = 64 * KINDS, 32


def listed_words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Different words of some texts, between ASCII white space and with A to Z in lower case.

    Then the number of each word of all texts in that list, from 1 on, with a 0 at the end of each text, and
    how many numbers each text has.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    found, owner = split.flatten(), pc.list_parent_indices(split)
    there = pc.not_equal(found, "")  # white space at the edge of a text gives an empty word
    found, owner = found.filter(there).dictionary_encode(), owner.filter(there)
    counts = np.bincount(owner.to_numpy(zero_copy_only=False), minlength=len(texts)).astype("i4")
    numbers = np.insert(found.indices.to_numpy(zero_copy_only=False) + 1, np.cumsum(counts), 0)
    return found.dictionary.cast(pa.large_binary()).to_pylist(), numbers, counts + 1


def _subwords(tokenizer: str, listed: list[bytes]) -> list[bytes]:
    """Packed subword ids of each word."""
    known = encoder(tokenizer, WORDS_KEPT).words
    return list(map(known.__getitem__, b"\n".join(listed).decode().split("\n"))) if listed else []


def blocks_of(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """A row per block of the documents (doc_id, text, training).

    ``names`` are the sorted hashes of its words, ``counts`` their number in training documents; ``places``
    lists the words of all documents, ``lengths`` of them each. ``ids`` are the subwords of all documents,
    ``sizes`` of them each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = (
        f"block long, doc_ids array<{kind}>, used binary, lengths binary, places binary, names binary, "
        "counts binary, sizes binary, ids binary"
    )
    schema = to_arrow_schema(_parse_datatype_string(columns))

    def row(number: int, keys: list, used: list[bool], texts: list[str]) -> pa.RecordBatch:
        listed, flat, lengths = listed_words(texts)
        packed = [end_id.to_bytes(4, "little"), *_subwords(tokenizer, listed)]
        names = np.array([0, *map(xxh64_intdigest, listed)], "u8")
        order = np.argsort(names, kind="stable")
        rank = np.empty(len(order), "i4")
        rank[order] = np.arange(len(order))
        size = np.array([*map(len, packed)], "i4") // 4
        own = size[flat]
        upto = np.cumsum(own, dtype="i4")
        at = np.repeat((np.cumsum(size, dtype="i4") - size)[flat] - upto + own, own)
        at += np.arange(len(at), dtype="i4")
        ids = np.frombuffer(b"".join(packed), "<u4")[at]  # subwords of all words in their order
        counts = np.bincount(flat[np.repeat(used, lengths)], minlength=len(names))
        wide = "<u4" if ids.max() > 0xFFFF else "<u2"
        made = {
            "block": number,
            "doc_ids": keys,
            "used": np.array(used, "?").tobytes(),
            "lengths": lengths.tobytes(),
            "places": rank[flat].tobytes(),
            "names": names[order].tobytes(),
            "counts": counts[order].astype("i4").tobytes(),
            "sizes": np.add.reduceat(own, np.cumsum(lengths) - lengths, dtype="i4").tobytes(),
            "ids": ids.astype(wide).tobytes(),
        }
        return pa.RecordBatch.from_arrays([pa.array([made[f.name]], f.type) for f in schema], schema=schema)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), count()

        keys, used, texts, size = [], [], [], 0
        for batch in batches:
            for key, text, flag in zip(*batch.columns, strict=True):
                keys.append(key.as_py())
                used.append(flag.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_SIZE:
                    yield row(part << 32 | next(made), keys, used, texts)
                    keys, used, texts, size = [], [], [], 0
        if keys:
            yield row(part << 32 | next(made), keys, used, texts)

    return docs.select("doc_id", "text", "training").mapInArrow(numbered, columns)


def _texts(batch: pa.RecordBatch, training: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Joined subwords of some documents of a block at a time, and how many each has.

    ``batch`` holds ids, sizes and used. With ``training``, only training documents are given.
    """
    for ids, sizes, used in zip(*(batch.column(c) for c in ("ids", "sizes", "used")), strict=True):
        sizes, used = np.frombuffer(sizes.as_py(), "i4"), np.frombuffer(used.as_py(), "?")
        ids = np.frombuffer(ids.as_buffer(), "<u2" if len(ids.as_buffer()) == 2 * sizes.sum() else "<u4")
        ends, at = np.cumsum(sizes, dtype="i8"), 0
        while at < len(sizes):
            low = ends[at] - sizes[at]
            to = max(at + 1, int(np.searchsorted(ends, low + SLICE)))
            own, lengths = ids[low : ends[to - 1]], sizes[at:to]
            if training:
                own, lengths = own[np.repeat(used[at:to], lengths)], lengths[used[at:to]]
            yield own, lengths
            at = to


def _kinds(blocks: DataFrame, vocabulary: int) -> Kinds:
    """Kinds by how often the training documents of all blocks use each subword."""

    def counted(batches):
        sums = np.zeros(vocabulary, "i8")
        for batch in batches:
            for ids, _ in _texts(batch, training=True):
                sums += np.bincount(ids, minlength=vocabulary)
        yield pa.RecordBatch.from_pydict({"id": sums.nonzero()[0].astype("i4"), "n": sums[sums > 0]})

    found = blocks.select("ids", "sizes", "used").mapInArrow(counted, "id int, n long")
    counts = np.zeros(vocabulary)
    for r in found.groupBy("id").agg(F.sum("n").alias("n")).collect():  # a row per subword at most
        counts[r.id] = r.n
    return Kinds(counts)


def _packed(group: int, sums: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Parts of a table of whole numbers, a row each, without their zeros."""
    for part, own in sums:
        at = own.nonzero()[0]
        row = {"grp": [group], "part": [part], "at": [at.astype("i4").tobytes()], "n": [own[at].tobytes()]}
        yield pa.RecordBatch.from_pydict(row)


def _table_sum(blocks: DataFrame, table: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """Sum of the tables of ``size`` whole numbers that ``table`` makes of the blocks of each task."""

    def made(batches):
        sums = table(batches)
        yield from _packed(TaskContext.get().partitionId() // TASKS, enumerate(np.split(sums, range(PART, size, PART))))

    def summed(batches):
        sums, groups = defaultdict(lambda: np.zeros(PART, "i8")), {}
        for batch in batches:
            for group, part, at, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[part][np.frombuffer(at, "i4")] += np.frombuffer(n, "i8")
                groups[part] = group
        for part, own in sums.items():
            yield from _packed(groups[part], [(part, own)])

    columns = "grp long, part long, at binary, n binary"
    found = blocks.select("ids", "sizes", "used").mapInArrow(made, columns)
    for keys in (["grp", "part"], ["part"]):
        found = found.repartition(*keys).mapInArrow(summed, columns)
    sums = np.zeros(size, "i8")
    for r in found.toLocalIterator():  # a row per part
        sums[r.part * PART + np.frombuffer(r.at, "i4")] = np.frombuffer(r.n, "i8")
    return sums


def _pairs(blocks: DataFrame, kinds: Kinds) -> np.ndarray:
    """``pair_counts`` over the training documents of all blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast(kinds)

    def counted(batches):
        sums = np.zeros((DISTANCES, KINDS, KINDS), "i8")
        for batch in batches:
            for ids, lengths in _texts(batch, training=True):
                sums += pair_counts(shared.value.of[ids], lengths)
        return sums.ravel()

    return _table_sum(blocks, counted, DISTANCES * KINDS * KINDS).reshape(DISTANCES, KINDS, KINDS)


def _train(blocks: DataFrame, model: AttentionModel, turn: int) -> None:
    """One round: trains the tables of ``model`` on each block and takes their mean, weighted by windows."""
    shared = blocks.sparkSession.sparkContext.broadcast(model)
    size = sum(getattr(model, name).size for name in TRAINED)

    def learned(batches):
        sums, own, kinds = np.zeros(size + 1, "i8"), copy(shared.value), shared.value.kinds.of
        for batch in batches:
            for k in range(batch.num_rows):
                for name in TRAINED:  # every block starts from the same tables
                    setattr(own, name, getattr(shared.value, name))
                texts = _texts(batch.slice(k, 1), training=True)
                rows = np.concatenate([windows(kinds[ids], lengths, *window_places(lengths)) for ids, lengths in texts])
                own.learn(rows, turn)
                values = np.concatenate([getattr(own, name).ravel() for name in TRAINED]).astype("f8")
                sums += np.append(np.rint(values * FINE).astype("i8"), 1) * len(rows)
        return sums

    *sums, total = _table_sum(blocks, learned, size + 1)
    if total:
        values, at = (np.array(sums) / total / FINE).astype("f4"), 0
        for name in TRAINED:
            table = getattr(model, name)
            setattr(model, name, values[at : at + table.size].reshape(table.shape).copy())
            at += table.size


def train_attention(blocks: DataFrame, vocabulary: int) -> AttentionModel:
    """The model with pair counts of all training documents, and attention trained on all their windows."""
    kinds = _kinds(blocks, vocabulary)
    model = AttentionModel(kinds, _pairs(blocks, kinds))
    for turn in range(ROUNDS):
        _train(blocks, model, turn)
    return model


def _word_totals(blocks: DataFrame) -> DataFrame:
    """(block, shard, totals, everything, different): corpus counts of the words of each block, by shard.

    ``everything`` and ``different`` count all words of a shard, in one of its rows.
    """
    entries = blocks.agg(F.sum(F.octet_length("names") / 8)).first()[0] or 0
    shards = 1 + int(entries) // SHARD_WORDS
    edges = np.array([(k << 64) // shards for k in range(1, shards)], "u8")

    def cut(batches):
        for batch in batches:
            for block, names, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names, counts = np.frombuffer(names, "u8"), np.frombuffer(counts, "i4")
                cuts = np.searchsorted(names, edges)
                made = [[x.tobytes() for x in np.split(c, cuts)] for c in (names, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * shards), pa.array(range(shards), pa.int32()), *map(pa.array, made)],
                    ["block", "shard", "names", "counts"],
                )

    def summed(table: pa.Table) -> pa.Table:
        listed, counts = (
            [np.frombuffer(x.as_py(), t) for x in table.column(c)] for c, t in (("names", "u8"), ("counts", "i4"))
        )
        different, where = np.unique(np.concatenate(listed), return_inverse=True)
        totals = np.bincount(where, np.concatenate(counts), len(different)).astype("i8")
        own = np.split(totals[where], np.cumsum(list(map(len, listed)))[:-1])
        once = np.zeros(len(own), "i8")
        once[0] = 1
        return pa.table(
            {
                "block": table.column("block"),
                "shard": table.column("shard"),
                "totals": [t.tobytes() for t in own],
                "everything": once * totals.sum(),
                "different": once * (totals > 0).sum(),
            }
        )

    pieces = blocks.select("block", "names", "counts").mapInArrow(cut, "block long, shard int, names binary, counts binary")
    columns = "block long, shard int, totals binary, everything long, different long"
    return pieces.groupBy("shard").applyInArrow(summed, columns)


def score(docs: DataFrame, training: Column, tokenizer: str, end_id: int = 50256) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words and one end per text. ``base_score`` is the log10 probability by word counts
    c in the rows where ``training`` is true, smoothed as (c + 0.1) / (N + 0.1 * (V + 1)); ``score``
    is the attention model's. A null text is an empty one: just its end. Repeated rows count and are scored
    one by one. With no training row, no word is known and every probability comes from smoothing alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    blocks = stored(blocks_of(docs, tokenizer, end_id), "blocks", "zstd")
    vocabulary = encoder(tokenizer).tokenizer.get_vocab_size()
    model = docs.sparkSession.sparkContext.broadcast(train_attention(blocks, vocabulary))

    def attended(batches):
        for batch in batches:
            for k, block in enumerate(batch.column("block").to_pylist()):
                own = [model.value.log10(ids, sizes) for ids, sizes in _texts(batch.slice(k, 1))]
                yield pa.RecordBatch.from_pydict({"block": [block], "scores": [np.concatenate(own).tobytes()]})

    scores = blocks.select("block", "ids", "sizes", "used").mapInArrow(attended, "block long, scores binary")
    totals = stored(_word_totals(blocks), "words")
    sums = totals.agg(F.sum("everything"), F.sum("different")).first()
    everything, different = sums[0] or 0, sums[1] or 0
    totals = totals.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "totals"))).alias("t"))

    def scored(batches):
        for batch in batches:
            for keys, lengths, places, totals, scores in zip(*batch.columns, strict=True):
                totals = np.frombuffer(b"".join(totals.as_py()), "i8")
                places, lengths = np.frombuffer(places.as_py(), "i4"), np.frombuffer(lengths.as_py(), "i4")
                starts = np.cumsum(lengths) - lengths
                chance = np.log10((totals + 0.1) / (everything + 0.1 * (different + 1)))
                found = [
                    lengths.astype("i8"),
                    np.add.reduceat((totals > 0)[places].astype("i8"), starts),
                    np.full(len(lengths), everything),
                    np.add.reduceat(chance[places], starts),
                    np.frombuffer(scores.as_py()),
                ]
                yield pa.RecordBatch.from_arrays([keys.values, *map(pa.array, found)], NAMES)

    joined = blocks.select("block", "doc_ids", "lengths", "places")
    joined = joined.join(totals.selectExpr("block", "t.totals AS totals"), "block").join(scores, "block").drop("block")
    return joined.mapInArrow(
        scored,
        f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


NAMES = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
