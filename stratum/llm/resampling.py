"""Draws documents that resemble a target text collection: importance resampling by hashed n-grams.

Runs of one to three words are hashed into a fixed number of buckets. A bucket's gain is how much more
often the target holds its n-grams than the corpus does, as a logarithm; a document's weight is the sum
of the gains of its n-grams. Adding a random number from a Gumbel distribution to each weight and taking
the highest sums draws documents in proportion to their importance, without replacement.

The text work is done by Arrow kernels on whole batches. Words become numbers in a dictionary, and
pairs of numbers that follow each other stand for n-grams, so each different one is hashed only once.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.store import stored

BUCKETS = 10_000
#: Words in the longest n-gram.
LONGEST = 3
#: ASCII characters between words: all but digits and lower-case letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text handled at once; only a longer text makes it more.
SLICE = 4_000_000


def _encoded(values) -> tuple[np.ndarray, pa.Array]:
    """Each value's number in the list of different ones, and that list."""
    found = pc.dictionary_encode(values)
    return found.indices.to_numpy(zero_copy_only=False).astype("i8"), found.dictionary


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every n-gram, and the number of words of every text."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    there = pc.not_equal(words, "")
    words, owner = words.filter(there), owner.filter(there).to_numpy().astype("i8")
    number, listed = _encoded(words)
    names = listed.cast(pa.binary()).to_pylist()
    sums, following = np.array([*map(crc32, names)], "i8"), [b" " + name for name in names]
    owners, found, gram = [owner], [sums[number]], number
    for n in range(1, LONGEST):
        # An n-gram is the one that starts at the same word and is one word shorter, and the next word.
        gram, different = _encoded(pa.array(gram[:-1] * len(names) + number[n:]))
        first, second = np.divmod(different.to_numpy(), max(1, len(names)))
        longer = [crc32(following[b], a) for a, b in zip(sums[first].tolist(), second.tolist(), strict=True)]
        sums = np.array(longer, "i8")
        inside = owner[: len(gram)] == owner[n:]  # others run from one text into the next
        owners.append(owner[n:][inside])
        found.append(sums[gram[inside]])
    counts = np.bincount(owner, minlength=len(texts))
    return np.concatenate(owners), np.concatenate(found) % BUCKETS, counts


def _slices(texts: pa.Array):
    """Texts in their order, so many at once that they fit into little memory."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype="i8")
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, side="right")))
        yield texts.slice(at, to - at)
        at = to


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def counted(batches):
        sums = np.zeros(BUCKETS, "i8")
        for batch in batches:
            for some in _slices(batch.column(0)):
                sums += np.bincount(buckets(some)[1], minlength=BUCKETS)
        used = sums.nonzero()[0]
        yield pa.RecordBatch.from_pydict({"bucket": used.astype("i4"), "n": sums[used]})

    rows = texts.select(text).mapInArrow(counted, "bucket int, n long")
    counts = np.zeros(BUCKETS, "i8")
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        "i8",
    )


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches):
        for batch in batches:
            words, features, weight = [], [], []
            for some in _slices(batch.column(1)):
                owner, found, n_words = buckets(some)
                order = np.argsort(owner, kind="stable")
                n = np.bincount(owner, minlength=len(some))
                sums = np.concatenate([[0], np.cumsum(shared.value[found[order]])])
                ends = np.cumsum(n)
                words.append(n_words)
                features.append(n)
                weight.append(sums[ends] - sums[ends - n])
            empty = np.zeros(0, "i8")
            made = [np.concatenate([empty, *x]).astype("i8") for x in (words, features, weight)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, made)], ["doc_id", "n_words", "n_features", "weight"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def _luck(key: Column, seed: int) -> Column:
    """1,000 times a number from a Gumbel distribution that depends on seed and key only, rounded down."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), key.cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def draw(docs: DataFrame, target: DataFrame, per_cent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row; the rank is null if it is not drawn.

    ``per_cent`` of the rows with at least ``least_words`` words are drawn, those with the highest
    scores; of equal scores the smaller doc_id comes first. A null text has no words. Repeated rows are
    drawn one by one. An empty target makes rare n-grams the most welcome, by smoothing alone.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = weights(docs, gain).withColumn("score", F.col("weight") + _luck(F.col("doc_id"), seed))
    scored = stored(scored.withColumn("long", F.col("n_words") >= least_words), "scores")
    wanted = per_cent * scored.where("long").count() // 100
    # Sorted across the cluster: a row's number holds its part of the order and its place in that part.
    ordered = scored.orderBy(F.desc("long"), F.desc("score"), "doc_id").withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered, "ranked")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + place + 1
    found = ordered.withColumn("part", part).join(F.broadcast(parts), "part")  # a row per task of the sort
    return found.select("doc_id", "n_features", "weight", "score", F.when(rank <= wanted, rank).alias("rank"))
