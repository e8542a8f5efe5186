"""Removes lines that several documents share, and keeps each in one of them.

Lines are compared by a key: without white space at both ends, and with A to Z in lower case. The
hashes of all distinct keys are dealt to shards. A shard is an index: a minimal perfect hash gives each
key a place in plain arrays, which hold a fingerprint, the number of documents and the largest doc_id.

No line is joined. Documents are taken in blocks. A block lists each key once, however many of its
documents hold it, asks every shard about its keys at once, and passes the answers on to its
documents. So a line that stands in a third of the corpus costs one entry per block.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string
from xxhash import xxh3_64_intdigest

from stratum.llm.perfect_hash import PerfectHash
from stratum.llm.store import stored

#: Code points that a key needs, and documents that must share it.
LEAST_LENGTH = 20
SHARED_BY = 3
#: Keys of a shard, about.
SHARD_KEYS = 1 << 19


def line_key(line: bytes, least: int = LEAST_LENGTH) -> int | None:
    """Hash of a line's key, or nothing if it is too short to count."""
    key = line.strip().lower()  # of bytes: only ASCII white space and letters
    if len(key) < least or not (key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= least):
        return None
    return xxh3_64_intdigest(key)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


def _batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    return to_arrow_schema(_parse_datatype_string(columns))


def key_blocks(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """A row per block of documents: its distinct keys (``names``), and which of them each document has.

    ``counts`` says how many documents of the block hold a key, ``owners`` the largest of their ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = (
        f"block long, doc_ids array<{kind}>, lengths binary, places binary, names binary, counts binary, "
        f"owners array<{kind}>"
    )
    schema = _arrow(columns)

    def listed(batches):
        part, made = TaskContext.get().partitionId(), count()
        for batch in batches:
            order = pc.sort_indices(batch.column(0), null_placement="at_start")
            ids, texts = batch.column(0).take(order), batch.column(1).take(order)
            own = [{line_key(line, least) for line in _lines(t)} - {None} for t in texts.to_pylist()]
            lengths = np.array([*map(len, own)], "i4")
            flat = np.fromiter((name for keys in own for name in keys), "u8", int(lengths.sum()))
            names, places = np.unique(flat, return_inverse=True)
            last = np.zeros(len(names), "i8")
            last[places] = np.repeat(np.arange(len(own)), lengths)  # the last document with a key stays
            yield _batch(
                schema,
                block=[part << 32 | next(made)],
                doc_ids=[ids.to_pylist()],
                lengths=[lengths.tobytes()],
                places=[places.astype("i4").tobytes()],
                names=[names.tobytes()],
                counts=[np.bincount(places, minlength=len(names)).astype("i4").tobytes()],
                owners=[ids.take(pa.array(last)).to_pylist()],
            )

    return docs.select("doc_id", "text").mapInArrow(listed, columns)


def _by_shard(names: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """Shards of sorted names, which hold ranges of equal width, and the place of their names."""
    own = ((names >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(own.astype("i8"), prepend=-1))
    ends = [*starts[1:].tolist(), len(names)]
    return [(int(own[a]), slice(a, b)) for a, b in zip(starts.tolist(), ends, strict=True)]


def line_index(blocks: DataFrame, shards: int) -> DataFrame:
    """A row per shard: the perfect hash of its keys, and the arrays that it indexes."""
    kind = blocks.schema["owners"].dataType.elementType.simpleString()
    parts = f"shard int, names binary, counts binary, owners array<{kind}>"
    columns = f"shard int, sizes array<long>, words binary, marks binary, counts binary, owners array<{kind}>"
    cut_schema, schema = _arrow(parts), _arrow(columns)

    def cut(batches):
        for batch in batches:
            for names, counts, owners in zip(*batch.columns, strict=True):
                names, counts = np.frombuffer(names.as_py(), "u8"), np.frombuffer(counts.as_py(), "i4")
                found = _by_shard(names, shards)
                yield _batch(
                    cut_schema,
                    shard=[s for s, _ in found],
                    names=[names[at].tobytes() for _, at in found],
                    counts=[counts[at].tobytes() for _, at in found],
                    owners=[owners.values[at].to_pylist() for _, at in found],
                )

    def index(group: pa.Table) -> pa.Table:
        names, counts = (
            np.frombuffer(b"".join(group.column(c).to_pylist()), t) for c, t in (("names", "u8"), ("counts", "i4"))
        )
        owners = pc.list_flatten(group.column("owners")).combine_chunks()
        rows = pa.table({"name": names, "owner": owners})
        order = pc.sort_indices(rows, [("name", "ascending"), ("owner", "ascending")], null_placement="at_start")
        order = order.to_numpy()
        names, counts = names[order], counts[order]
        last = np.append(names[1:] != names[:-1], True)
        totals = np.diff(np.cumsum(counts, dtype="i8")[last], prepend=0)
        names, owners = names[last], owners.take(pa.array(order[last]))
        places = PerfectHash.of(names)
        slot = np.argsort(places(names))
        row = {
            "shard": [group.column("shard")[0].as_py()],
            "sizes": [places.sizes],
            "words": [places.words.tobytes()],
            "marks": [names[slot].astype("u4").tobytes()],
            "counts": [totals[slot].tobytes()],
            "owners": [owners.take(pa.array(slot)).to_pylist()],
        }
        return pa.Table.from_pydict(row, schema)

    pieces = blocks.select("names", "counts", "owners").mapInArrow(cut, parts)
    return pieces.groupBy("shard").applyInArrow(index, columns)


def shared_keys(blocks: DataFrame, index: DataFrame, shards: int, shared_by: int = SHARED_BY) -> DataFrame:
    """(block, names, owners): the keys of each block that at least ``shared_by`` documents hold.

    Each shard's arrays are read once, then all questions of the blocks to that shard.
    """
    kind = blocks.schema["owners"].dataType.elementType.simpleString()
    asked_columns, columns = "shard int, block long, asked binary", f"block long, names binary, owners array<{kind}>"
    asked_schema, schema = _arrow(asked_columns), _arrow(columns)

    def ask(batches):
        for batch in batches:
            for block, names in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names = np.frombuffer(names, "u8")
                found = _by_shard(names, shards)
                yield _batch(
                    asked_schema,
                    shard=[s for s, _ in found],
                    block=[block] * len(found),
                    asked=[names[at].tobytes() for _, at in found],
                )

    def answer(batches):
        places = marks = counts = owners = None
        for batch in batches:
            column = dict(zip(batch.schema.names, batch.columns, strict=True))
            for k in range(batch.num_rows):
                block = column["block"][k].as_py()
                if block is None:  # the arrays of the next shard
                    places = PerfectHash(column["sizes"][k].as_py(), np.frombuffer(column["words"][k].as_py(), "u8"))
                    marks = np.frombuffer(column["marks"][k].as_py(), "u4")
                    counts = np.frombuffer(column["counts"][k].as_py(), "i8")
                    owners = column["owners"][k].values
                    continue
                names = np.frombuffer(column["asked"][k].as_py(), "u8")
                at = places(names)
                shared = (at >= 0) & (marks[at] == names.astype("u4")) & (counts[at] >= shared_by)
                if shared.any():
                    kept = owners.take(pa.array(at[shared])).to_pylist()
                    yield _batch(schema, block=[block], names=[names[shared].tobytes()], owners=[kept])

    asked = blocks.select("block", "names").mapInArrow(ask, asked_columns)
    both = index.unionByName(asked, allowMissingColumns=True)
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = both.repartition(parts, "shard").sortWithinPartitions("shard", F.col("block").asc_nulls_first())
    return ordered.mapInArrow(answer, columns)


def _lost_lines(blocks: DataFrame, shared: DataFrame) -> DataFrame:
    """(key, gone): hashes of the lines that each document loses; none for documents that lose nothing."""
    kind = blocks.schema["owners"].dataType.elementType.simpleString()
    columns = f"key {kind}, gone binary"
    schema = _arrow(columns)

    def told(batches):
        for batch in batches:
            for ids, lengths, places, names, found in zip(*batch.columns, strict=True):
                lengths, places = np.frombuffer(lengths.as_py(), "i4"), np.frombuffer(places.as_py(), "i4")
                names, found, ids = np.frombuffer(names.as_py(), "u8"), found.as_py(), ids.as_py()
                owners = [o for part in found for o in part["owners"]]
                number = np.full(len(names), -1)
                number[np.searchsorted(names, np.frombuffer(b"".join(p["names"] for p in found), "u8"))] = range(len(owners))
                ends = np.cumsum(lengths)
                lost = [
                    [places[e - n + k] for k, o in enumerate(number[places[e - n : e]]) if o >= 0 and owners[o] != key]
                    for key, n, e in zip(ids, lengths, ends, strict=True)
                ]
                some = [k for k, own in enumerate(lost) if own]
                yield _batch(schema, key=[ids[k] for k in some], gone=[names[lost[k]].tobytes() for k in some])

    answers = shared.groupBy("block").agg(F.collect_list(F.struct("names", "owners")).alias("found"))
    joined = blocks.select("block", "doc_ids", "lengths", "places", "names").join(answers, "block").drop("block")
    return joined.mapInArrow(told, columns).groupBy("key").agg(F.collect_set("gone").alias("gone"))


def remove_shared_lines(docs: DataFrame, shared_by: int = SHARED_BY, least: int = LEAST_LENGTH) -> DataFrame:
    """doc_id, n_lines, n_dropped, kept_sha256 and the remaining text, ``kept``, per row.

    A line goes if at least ``shared_by`` documents hold its key and this is not the one with the
    largest doc_id, which keeps all its lines. A null or empty text is one empty line. Every row counts
    as a document; rows that repeat the largest doc_id all keep the line. A null doc_id is the smallest.
    """
    blocks = stored(key_blocks(docs, least), "line-blocks")
    entries = blocks.agg(F.sum(F.octet_length("names") / 8)).first()[0] or 0
    shards = 1 + int(entries) // SHARD_KEYS
    index = stored(line_index(blocks, shards), "line-index")
    gone = _lost_lines(blocks, shared_keys(blocks, index, shards, shared_by))
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_lines long, n_dropped long, kept_sha256 string, kept string"
    schema = _arrow(columns)

    def cut(batches):
        for batch in batches:
            lines = [_lines(text) for text in batch.column(1).to_pylist()]
            kept = []
            for own, lost in zip(lines, batch.column(2).to_pylist(), strict=True):
                lost = set(np.frombuffer(b"".join(lost or ()), "u8").tolist())
                kept.append([line for line in own if line_key(line, least) not in lost] if lost else own)
            texts = [b"\n".join(own) for own in kept]
            yield _batch(
                schema,
                doc_id=batch.column(0),
                n_lines=[*map(len, lines)],
                n_dropped=[len(a) - len(b) for a, b in zip(lines, kept, strict=True)],
                kept_sha256=[hashlib.sha256(t).hexdigest() for t in texts],
                kept=[t.decode("utf-8", "surrogatepass") for t in texts],
            )

    joined = docs.select("doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("key")), "left")
    return joined.drop("key").mapInArrow(cut, columns)
