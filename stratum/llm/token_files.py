"""Token files with random access: directly addressable codes.

An id is cut into chunks of eight bits, least significant first. Level 0 holds the first chunk of
every id; a bitmap marks the ids that go on, and their next chunks follow in order on the next level.
Counts of marked ids before every 512th place (the rank directory) tell where an id continues, so
any token is read with a few look-ups and no block is decoded for it. Common ids, which are small
numbers in a vocabulary ordered by merges, take one byte.

A table of token files is a Parquet folder whose rows are files: some whole documents in ascending
order of their ids, their lengths, and the coded tokens. Rows are numbered by shard and place, in the
order of the corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tokenize import encoder

RANK_EVERY = 512
#: A file is closed once it has this many tokens; only a longer document makes it longer.
FILE_TOKENS = 1 << 20


class DirectCodes:
    """A coded sequence of unsigned 32-bit numbers."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels  # chunks, bitmap of those that go on, rank directory

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, "<u4")
        while True:
            more = rest > 255
            full = np.zeros(-(-len(rest) // RANK_EVERY) * RANK_EVERY, bool)
            full[: len(rest)] = more
            ranks = np.cumsum(full.reshape(-1, RANK_EVERY).sum(1), dtype="<u4")
            ranks = np.concatenate([np.zeros(1, "<u4"), ranks])
            levels.append(((rest & 255).astype("u1"), np.packbits(full), ranks))
            if not more.any():
                return cls(levels)
            rest = rest[more] >> 8

    def to_bytes(self) -> bytes:
        head = np.array([len(self.levels), *(len(chunks) for chunks, _, _ in self.levels)], "<u4")
        return b"".join([head.tobytes(), *(a.tobytes() for level in self.levels for a in level)])

    @classmethod
    def from_bytes(cls, data: bytes) -> DirectCodes:
        n = int(np.frombuffer(data, "<u4", 1)[0])
        at, levels = 4 + 4 * n, []
        for size in np.frombuffer(data, "<u4", n, 4).tolist():
            parts, blocks = [], -(-size // RANK_EVERY)
            for kind, count in (("u1", size), ("u1", blocks * RANK_EVERY // 8), ("<u4", blocks + 1)):
                parts.append(np.frombuffer(data, kind, count, at))
                at += parts[-1].nbytes
            levels.append(tuple(parts))
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, place: int) -> int:
        """Marked chunks of a level before ``place``."""
        _, bitmap, ranks = self.levels[level]
        block, inside = divmod(place, RANK_EVERY)
        part = np.unpackbits(bitmap[block * RANK_EVERY // 8 :][: RANK_EVERY // 8], count=inside)
        return int(ranks[block]) + int(part.sum())

    def __getitem__(self, place: int) -> int:
        return int(self.read(place, place + 1)[0])

    def read(self, start: int, end: int) -> np.ndarray:
        """The numbers from ``start`` up to ``end``."""
        out = np.zeros(max(0, end - start), "<u4")
        where = np.arange(len(out))
        for k, (chunks, bitmap, _) in enumerate(self.levels):
            if start >= end:
                break
            out[where] |= chunks[start:end].astype("<u4") << np.uint32(8 * k)
            bits = np.unpackbits(bitmap[start // 8 : -(-end // 8)])[start % 8 :][: end - start]
            where = where[bits.astype(bool)]
            start = self._rank(k, start)
            end = start + len(where)
        return out


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encodes every text, ends it with ``end_id`` and writes all tokens by ascending doc_id.

    A null text is an empty one. Rows with the same doc_id stand next to each other, each with its
    own tokens; rows without a doc_id come first.
    """
    end = end_id.to_bytes(4, "little")

    def files(frames):
        shard, place, encode = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        keys, sizes, ids, total = [], [], [], 0

        def closed():
            codes = DirectCodes.encode(np.frombuffer(b"".join(ids), "<u4"))
            row = {"shard": shard, "place": place, "doc_ids": keys, "sizes": sizes, "n_tokens": total}
            return pd.DataFrame([row | {"codes": codes.to_bytes()}])

        for frame in frames:
            for key, text in zip(frame.doc_id.array, frame.text, strict=True):
                ids.append(encode(text) + end)
                sizes.append(len(ids[-1]) // 4)
                keys.append(None if pd.isna(key) else key)
                total += sizes[-1]
                if total >= FILE_TOKENS:
                    yield closed()
                    keys, sizes, ids, total, place = [], [], [], 0, place + 1
        if keys:
            yield closed()

    key = docs.schema["doc_id"].dataType.simpleString()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id")
    ordered.sortWithinPartitions("doc_id").mapInPandas(
        files,
        f"shard int, place int, doc_ids array<{key}>, sizes array<long>, n_tokens long, codes binary",
    ).write.parquet(path)


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """Every document of the files: doc_id, start, n_tokens, ids_crc32 and, if wanted, ids.

    ``start`` counts the tokens of all documents before it.
    """
    key = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(frames):
        for frame in frames:
            for file in frame.itertuples():
                at = np.cumsum([0, *file.sizes])
                whole = DirectCodes.from_bytes(file.codes).read(0, int(at[-1]))
                ids = [whole[a:b] for a, b in zip(at, at[1:], strict=False)]
                out = {
                    "shard": file.shard,
                    "place": file.place,
                    "doc_id": pd.Series(list(file.doc_ids), dtype=object),
                    "inside": at[:-1],
                    "n_tokens": file.sizes,
                    "ids_crc32": [zlib.crc32(i) for i in ids],
                }
                yield pd.DataFrame(out | ({"ids": [i.astype("i4") for i in ids]} if with_ids else {}))

    # Totals per shard, then within a shard: neither window holds more than the files of one task.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("lower"))
    inside = Window.partitionBy("shard").orderBy("place")
    starts = files.select(
        "shard", "place", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("inner")
    ).join(shards, "shard")
    starts = starts.select("shard", "place", (F.col("lower") + F.col("inner")).alias("before"))
    columns = f"shard int, place int, doc_id {key}, inside long, n_tokens long, ids_crc32 long"
    read = files.mapInPandas(documents, columns + ", ids array<int>" * with_ids)
    start = (F.col("before") + F.col("inside")).alias("start")
    # The files themselves stay where they are read; only what is known of each document moves.
    return read.join(starts, ["shard", "place"]).select(
        "doc_id", start, "n_tokens", "ids_crc32", *["ids"] * with_ids
    )


def token_at(files: DataFrame, shard: int, place: int, offset: int) -> int:
    """One token, read from its file without decoding others."""
    row = files.where((F.col("shard") == shard) & (F.col("place") == place)).select("codes").first()
    return DirectCodes.from_bytes(bytes(row.codes))[offset]
