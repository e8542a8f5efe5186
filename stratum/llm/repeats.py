"""Removes passages that occur earlier in the corpus, exactly and to the byte.

Strings are grouped by minimizers: every string of ``length`` bytes is assigned to the shorter string
inside it with the least hash, its trigger. So copies are cut alike, and equal phrases stand for equal text. Strings that follow each other and share a trigger form a phrase. It has two
names: the hash of its trigger, and the hash of all bytes that its strings cover.

Sorting phrases by these names puts equal ones next to each other, in order of their place in the
corpus, as a suffix array would. A phrase equal to an earlier one repeats altogether. Only where one
trigger has phrases of several kinds, as at the ends of a repeated passage, are single strings sorted
in the same way. So highly repetitive text costs a row per phrase, not per byte.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.batches import map_texts
from stratum.llm.store import stored

#: Bytes of a trigger (shorter ones make longer phrases, so fewer rows), and starts of strings examined at once (which bounds memory for long texts).
TRIGGER = 32
BLOCK = 1 << 19
#: A span of starts is one number: its first place times this, plus one less than its length.
SPAN = 128
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of bytes, and powers of an odd base and of its inverse modulo 2**64."""
    size = BLOCK + 4 * SPAN
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    rows = [np.concatenate([np.ones(1, "u8"), np.full(size, b, "u8")]).cumprod(dtype="u8") for b in (_ODD, inverse)]
    return _mixed(np.arange(1, 257, dtype="u8") * _ODD), *rows


class _Hashes:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def every(self, size: int) -> np.ndarray:
        count = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:count]) * self.inverse[:count])


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    count = len(x) - width + 1
    rows = np.full(-(-len(x) // width) * width, np.iinfo("u8").max, "u8")
    rows[: len(x)] = x
    rows = rows.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def phrases(text: bytes, length: int = 100) -> np.ndarray:
    """Rows of trigger name, phrase name and span of starts, for all strings of ``length`` bytes."""
    found = [np.zeros((3, 0), "u8")]
    for low in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text, "u1")[low : low + BLOCK + length - 1]
        hashes = _Hashes(data)
        triggers = hashes.every(TRIGGER)
        place = np.uint64(BLOCK * 2 - 1)
        ranked = (triggers & ~place) | np.arange(len(triggers), dtype="u8")
        own = (_least(ranked, length - TRIGGER + 1) & place).astype("i8")
        start = np.flatnonzero(np.diff(own, prepend=-1))
        end = np.append(start[1:], len(own))
        shape = ((own[start] - start) * SPAN + end - start).astype("u8")
        name = _mixed(hashes.of(start, end + length - 1) + shape * _ODD)
        span = (start + low) * SPAN + end - start - 1
        found.append(np.stack([triggers[own[start]], name, span.astype("u8")]))
    return np.concatenate(found, axis=1).view("i8")


def _strings(text: bytes, spans: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the strings that start in ``spans``."""
    names, places = [np.zeros(0, "u8")], [np.zeros(0, "i8")]
    for first, more in zip(spans // SPAN, spans % SPAN, strict=True):
        data = np.frombuffer(text, "u1")[first : first + more + length]
        names.append(_Hashes(data).every(length))
        places.append(np.arange(first, first + more + 1))
    return np.concatenate(names).view("i8"), np.concatenate(places)


REPEATS, VARIES = 1, 2
#: The phrase name of rows that are known to repeat before they are sorted.
KNOWN = 0


def _settled(keys: list, rows: np.ndarray) -> np.ndarray:
    """Marks the phrases of a batch that repeat within it, so that many copies don't meet in one task.

    ``rows`` has trigger, phrase name and span, and ``keys`` the document of each row.
    """
    trigger, name, span = rows
    ranks = {k: n for n, k in enumerate(sorted(set(keys), key=lambda k: () if k is None else (k,)))}
    owner = np.array([ranks[k] for k in keys], "i8")
    order = np.lexsort((span, owner, name, trigger))
    equal = np.append(False, (np.diff(trigger[order]) == 0) & (np.diff(name[order]) == 0))
    first = order[np.maximum.accumulate(np.where(equal, -1, np.arange(len(order))))]
    later = order[equal & ((owner[first] != owner[order]) | (span[first] != span[order]))]
    name[later] = KNOWN
    trigger[later] = (owner[later] + span[later]) % 4096  # any small number deals them out
    return rows


def _judged(batches):
    """Reads rows sorted by trigger, name, document and span; gives those that repeat or vary.

    A row repeats if an equal one stands at an earlier place. The first row of a name varies if its
    trigger has other names. Only the last rows seen are kept between batches.
    """
    last = held = None  # last row with the first place of its name; a first row that may still vary
    for batch in batches:
        if not batch.num_rows:
            continue
        trigger, name, span = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1, 3))
        doc = batch.column(2)
        near = np.append(last is not None and trigger[0] == last[0], trigger[1:] == trigger[:-1])
        equal = near & np.append(last is not None and name[0] == last[1], name[1:] == name[:-1])
        new = np.flatnonzero(~equal)
        first = np.maximum.accumulate(np.where(equal, -1, np.arange(len(equal))))
        ids = doc.to_pylist()
        place = [(ids[k], span[k]) for k in new]
        where = dict(zip(new.tolist(), place, strict=True)) | {-1: last and last[2]}
        repeats = np.array([e and where[f] != (d, s) for e, f, d, s in zip(equal, first.tolist(), ids, span, strict=True)])
        repeats |= name == KNOWN
        varies = np.zeros(len(equal), bool)
        if len(new):
            others = near[new]
            varies[new] = others | np.append(others[1:], False)
            if held is not None and others[0]:
                yield held
            tail = int(new[-1])
            held = None if varies[tail] else _verdicts(batch, np.array([tail]), VARIES)
        last = (trigger[-1], name[-1], where[int(first[-1])])
        for rows, verdict in ((repeats, REPEATS), (varies, VARIES)):
            if rows.any():
                yield _verdicts(batch, np.flatnonzero(rows), verdict)


def _verdicts(batch: pa.RecordBatch, rows: np.ndarray, verdict: int) -> pa.RecordBatch:
    kept = batch.take(pa.array(rows))
    return pa.RecordBatch.from_arrays(
        [kept.column(2), kept.column(3), pa.array(np.full(len(rows), verdict, "i4"))], ["doc_id", "span", "verdict"]
    )


def _compared(rows: DataFrame) -> DataFrame:
    """Verdicts on rows of trigger, name, doc_id and span."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(parts, "trigger").sortWithinPartitions("trigger", "name", "doc_id", "span")
    return ordered.mapInArrow(_judged, f"doc_id {kind}, span long, verdict int")


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, span) of all strings of ``length`` bytes that also start at an earlier place.

    Places are ordered by doc_id, then by byte. A null text is an empty one.
    """

    def parse(keys, texts):
        found = [phrases((t or "").encode("utf-8", "surrogatepass"), length) for t in texts]
        rows = np.concatenate([np.zeros((3, 0), "i8"), *found], axis=1)
        own = [k for k, f in zip(keys, found, strict=True) for _ in range(f.shape[1])]
        rows = _settled(own, rows) if own else rows
        return {"doc_id": own} | dict(zip(("trigger", "name", "span"), rows, strict=True))

    parsed = map_texts(docs, parse, "trigger long, name long, span long")
    first = stored(_compared(parsed.select("trigger", "name", "doc_id", "span")), "phrases")
    unclear = first.where(F.col("verdict") == VARIES).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))

    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for key, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names, places = _strings((text or "").encode("utf-8", "surrogatepass"), np.array(spans), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(np.ones(len(names), "i8")), pa.array([key] * len(names), batch.column(0).type), pa.array(places * SPAN)],
                    ["trigger", "name", "doc_id", "span"],
                )

    found = docs.select("doc_id", "text").join(_renamed(unclear), F.col("doc_id").eqNullSafe(F.col("key"))).drop("key")
    strings = found.mapInArrow(cut, f"trigger long, name long, doc_id {kind}, span long")
    second = _compared(strings)
    return first.union(second).where(F.col("verdict") == REPEATS).select("doc_id", "span")


def _renamed(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("doc_id", "key")


def covered(spans: np.ndarray, length: int = 100) -> list[tuple[int, int]]:
    """Maximal stretches of bytes that strings starting in ``spans`` cover, in order."""
    if not len(spans):
        return []
    spans = np.sort(spans)
    starts, ends = spans // SPAN, spans // SPAN + spans % SPAN + length
    reach = np.maximum.accumulate(ends)
    new = np.append(True, starts[1:] > reach[:-1])
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], True)].tolist(), strict=True))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the remaining bytes, ``kept``, per row.

    Every byte goes that lies in a string of ``length`` bytes found earlier in the corpus, so the
    first copy of a passage stays. Rows with the same doc_id count as one place: repeated rows don't
    remove each other. What is left of a text may not be valid UTF-8 and is therefore binary.
    """
    marks = stored(
        repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set("span").alias("spans")), "marks"
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

    def cut(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data = (text or "").encode("utf-8", "surrogatepass")
                gone = covered(np.array(spans or [], "i8"), length)
                edges = [0, *(e for pair in gone for e in pair), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((len(data), len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept))
            made = [pa.array(c) for c in zip(*rows, strict=True)] if rows else []
            if made:
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], NAMES)

    joined = docs.select("doc_id", "text").join(_renamed(marks), F.col("doc_id").eqNullSafe(F.col("key")), "left")
    return joined.drop("key").mapInArrow(cut, columns)


NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
