"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

A fingerprint has one bit per bit position of 64-bit shingle hashes: set if more than half of the
text's shingles have it. Texts are linked if their fingerprints differ in few bits.

The join walks the trie of all fingerprints from the top, always two nodes together, and gives a pair
of nodes up once their paths differ in more bits than allowed. Two fingerprints that differ in k bits
agree throughout in at least one of k + 1 stretches, so the walk is done once per stretch with the
fingerprint turned to begin there, and starts from nodes that agree so far. A level of the walk is a
join of node pairs with their children, at most 64 each, so no group of fingerprints meets in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratum.llm.batches import map_texts
from stratum.llm.store import stored
from stratum.operators.clusters import linked_components

#: Bits that one level of the walk goes down.
STEP = 6
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words.

    Words are separated by ASCII white space, and only A to Z count as capitals. A text with fewer
    words than a shingle has one shingle: all its words.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = np.array(
        [xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :].tolist(), strict=False)]
        or [xxh64_intdigest(line, 42)],
        ">u8",
    )
    counts = np.zeros(64, "i8")
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view("u1")).reshape(-1, 64)
        counts += bits.sum(0, dtype="i4")
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint of every row."""
    return map_texts(
        docs, lambda _, texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]}, "fingerprint long"
    )


def _turned(bits: Column, by: int) -> Column:
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by % 64 else bits


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b): all pairs of different values of ``fingerprint`` that differ in at most ``max_bits``."""
    width = 64 // (max_bits + 1)
    turns = F.explode(F.array(*(F.lit(width * k) for k in range(max_bits + 1)))).alias("turn")
    values = prints.select("fingerprint").distinct().select("fingerprint", turns)
    path = F.lit(None).cast("long")
    for k in range(max_bits + 1):
        path = F.when(F.col("turn") == width * k, _turned(F.col("fingerprint"), width * k)).otherwise(path)
    paths = values.select("turn", path.alias("path"))

    def above(depth: int) -> Column:
        return F.shiftrightunsigned("path", 64 - depth)

    top = paths.groupBy("turn", above(width).alias("a")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = top.select("turn", F.col("a").alias("node"))
    paths = paths.withColumn("node", above(width)).join(crowded, ["turn", "node"], "left_semi")
    paths = stored(paths.select("turn", "path"), "paths")
    pairs = paths.select("turn", above(width).alias("a")).distinct().withColumn("b", F.col("a"))
    for depth in range(width, 64, STEP):
        deeper = min(64, depth + STEP)
        children = paths.select("turn", above(depth).alias("node"), above(deeper).alias("child")).distinct()
        for side in "ab":
            below = children.select("turn", F.col("node").alias(side), F.col("child").alias(f"{side}2"))
            pairs = pairs.join(below, ["turn", side])
        pairs = pairs.select("turn", F.col("a2").alias("a"), F.col("b2").alias("b"))
        differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        pairs = pairs.where((differing <= max_bits) & (F.col("a") <= F.col("b")))
    back = [F.lit(None).cast("long")] * 2
    for k in range(max_bits + 1):
        back = [
            F.when(F.col("turn") == width * k, _turned(F.col(c), 64 - width * k)).otherwise(b)
            for c, b in zip("ab", back, strict=True)
        ]
    return (
        pairs.where("a <> b")
        .select(F.least(*back).alias("a"), F.greatest(*back).alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    The component holds all documents reachable over links; its id is the smallest doc_id in it.
    Copies share a fingerprint and so a component. Repeated rows stay; rows without a doc_id get the
    component of their text.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    groups = linked_components(near_pairs(prints, max_bits))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    first = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    first = stored(first, "groups")
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = first.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns, without near-duplicates of a document with a smaller doc_id.

    Rows with the same doc_id count as one document; rows without one stay.
    """
    found = near_duplicates(docs, shingle, max_bits).where("doc_id > component_id")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
