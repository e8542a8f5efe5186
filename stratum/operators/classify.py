"""Multinomial naive Bayes over listing tokens, trained and applied with DataFrame aggregates.

Features are the lower-cased words of the name plus the normalised city, state and country as
tagged tokens. Training is two grouped counts (per class, per class and token); the model is a
table of (token, class, count) plus one row per class. Scoring joins each document's distinct
tokens with that table on the token (only observed pairs, never all tokens times all classes) and
sums per document and class; classes a document shares no token with keep the smoothing term.
The class list is small and fixed, so per-class constants travel as literals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import lower_trim


def listing_tokens(df: DataFrame) -> Column:
    """Distinct feature tokens of a listing row."""
    words = F.filter(F.split(F.lower(F.col("name")), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    tagged = F.array(
        F.concat(F.lit("city:"), lower_trim("city")),
        F.concat(F.lit("state:"), lower_trim("state")),
        F.concat(F.lit("country:"), lower_trim("country")),
    )
    return F.array_distinct(
        F.filter(F.concat(F.coalesce(words, F.array().cast("array<string>")), tagged), lambda t: t.isNotNull())
    )


@dataclass
class NaiveBayes:
    """A trained model: token counts per class, class priors and smoothing constants."""

    token_counts: DataFrame  # token, label, n
    classes: list[str]
    log_prior: dict
    log_unseen: dict  # per class: log(alpha / (tokens_in_class + alpha * vocabulary))
    alpha: float

    @classmethod
    def fit(cls, train: DataFrame, label: str, alpha: float = 1.0) -> "NaiveBayes":
        docs = train.select(F.col(label).alias("label"), listing_tokens(train).alias("tokens"))
        per_class = docs.groupBy("label").agg(
            F.count(F.lit(1)).alias("docs"), F.sum(F.size("tokens")).alias("tokens")
        ).collect()
        token_counts = (
            docs.select("label", F.explode("tokens").alias("token"))
            .groupBy("token", "label")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        vocab = token_counts.select("token").distinct().count()
        n_docs = sum(r["docs"] for r in per_class)
        classes = sorted(r["label"] for r in per_class)
        log_prior = {r["label"]: math.log(r["docs"] / n_docs) for r in per_class}
        log_unseen = {
            r["label"]: math.log(alpha / (r["tokens"] + alpha * vocab)) for r in per_class
        }
        return cls(token_counts, classes, log_prior, log_unseen, alpha)

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """(key, predicted) for every row of ``df``: the class of highest posterior."""
        docs = df.select(F.col(key).alias("_k"), listing_tokens(df).alias("tokens"))
        n_tok = docs.select("_k", F.size("tokens").alias("n_tokens"))
        hits = (
            docs.select("_k", F.explode("tokens").alias("token"))
            .join(self.token_counts, "token")
            .groupBy("_k", "label")
            .agg(F.sum(F.log((F.col("n") + self.alpha) / self.alpha)).alias("gain"))
            .groupBy("_k")
            .agg(F.map_from_entries(F.collect_list(F.struct("label", "gain"))).alias("gains"))
        )
        scored = n_tok.join(hits, "_k", "left")
        options = [
            F.struct(
                (
                    F.lit(self.log_prior[c])
                    + F.col("n_tokens") * F.lit(self.log_unseen[c])
                    + F.coalesce(F.col("gains").getItem(c), F.lit(0.0))
                ).alias("score"),
                F.lit(c).alias("label"),
            )
            for c in self.classes
        ]
        return scored.select(
            F.col("_k").alias(key), F.array_max(F.array(*options)).getField("label").alias("predicted")
        )
