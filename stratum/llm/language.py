"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one, two and three characters, hashed into a fixed number of buckets, per
language. The smoothed log probabilities form a matrix of buckets by languages, whose size does not
depend on the corpus; every task gets it. A batch of texts is a sparse matrix in row form (bucket
numbers, and where each text starts), so its scores are sums of matrix rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.batches import keep_texts, map_texts

BUCKETS = 1 << 16
#: Labelled texts of each language that training reads at most, about; a language with fewer gives all.
TRAINING_TEXTS = 20_000
#: Characters scored at once, which bounds a task's memory for texts of any length.
BLOCK = 1 << 18
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    """Bucket numbers of the text's character n-grams, letters in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    codes = codes.astype("u8")
    parts, mixed = [], np.zeros(len(codes), "u8")
    for n in range(1, 4):
        if len(codes) < n:
            break
        mixed = (mixed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
        parts.append((mixed >> np.uint64(48)).astype("i4"))
    return np.concatenate(parts)


def _blocks(text: str):
    """The text in pieces that bound memory; the n-grams across a cut are counted too."""
    for at in range(0, max(1, len(text) - 2), BLOCK):
        yield text[at : at + BLOCK + 2]


def train(
    labelled: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id"
) -> tuple[list[str], np.ndarray]:
    """(languages, log probabilities by bucket and language) from rows with a language and a text.

    With no such row there is no language. Each language's share of all these rows is its prior. Of a
    language with very many, a hash of ``key`` and text chooses some, so copies are drawn one by one.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    rows = rows.select(
        F.col(language).alias("language"), F.col(text).alias("text"), F.xxhash64(key, text).alias("h")
    )
    sizes = {r.language: r.n for r in rows.groupBy("language").agg(F.count("text").alias("n")).collect()}
    limits = {name: int(1e9 * TRAINING_TEXTS / n) for name, n in sizes.items() if n > TRAINING_TEXTS}
    if limits:
        limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("language")]
        rows = rows.where(limit.isNull() | (F.pmod("h", F.lit(1_000_000_000)) < limit))
    rows = rows.select("language", "text")

    def counted(frames):
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, one in zip(frame.language, frame.text, strict=True):
                into = sums.setdefault(name, np.zeros(BUCKETS, "i8"))
                for block in _blocks(one):
                    into += np.bincount(grams(block), minlength=BUCKETS)
        for name, into in sums.items():
            yield pd.DataFrame({"language": name, "bucket": into.nonzero()[0], "n": into[into > 0]})

    counts = rows.mapInPandas(counted, "language string, bucket int, n long")
    found = counts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found.language.unique())
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[found.bucket, found.language.map({c: k for k, c in enumerate(languages)})] = found.n
    grams_seen, texts = table[:BUCKETS] + 0.5, np.array([sizes[name] for name in languages])
    table[:BUCKETS] = np.log(grams_seen / grams_seen.sum(0))
    table[BUCKETS:] = np.log(texts / max(1, texts.sum()))
    return languages, table.astype("f4")


def _guess(model: tuple[list[str], np.ndarray], texts: list) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text."""
    languages, table = model
    if not languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    sums = np.tile(table[BUCKETS].astype("f8"), (len(texts), 1))
    known = [any(map(str.isalpha, t or "")) for t in texts]
    waiting, owners, size = [], [], 0

    def score():
        starts = np.cumsum([0, *map(len, waiting[:-1])])
        np.add.at(sums, owners, np.add.reduceat(table[np.concatenate(waiting)], starts, axis=0))

    for k, one in enumerate(texts):
        for block in _blocks(one) if known[k] else ():
            waiting.append(grams(block))
            owners.append(k)
            size += len(block)
            if size >= BLOCK:
                score()
                waiting, owners, size = [], [], 0
    if waiting:
        score()
    best = sums.argmax(1)
    chance = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
    return [languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], chance * known


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score, the probability of that language, for every row.

    A text that is null or has no letter is ``und`` with score 0, and so is all text when no language
    was learned. Of equally likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(_, texts):
        return dict(zip(("lang_pred", "score"), _guess(shared.value, texts), strict=True))

    return map_texts(docs, each, "lang_pred string, score double", text=text)


def in_known_language(
    docs: DataFrame, model: tuple[list[str], np.ndarray], least: float = 0.5, text: str = "text"
) -> DataFrame:
    """The rows, all columns, whose text has letters and a language of at least this probability.

    The probability is among the learned languages, so text in any other language mostly stays too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide(texts):
        found, chance = _guess(shared.value, texts)
        return [name != UNKNOWN and c >= least for name, c in zip(found, chance, strict=True)]

    return keep_texts(docs, decide, text)


def held_out(key: Column, folds: int) -> Column:
    """True for about one row in ``folds``, by the checksum of its id as text; null for a null id."""
    return F.crc32(key.cast("string").cast("binary")) % folds == 0
