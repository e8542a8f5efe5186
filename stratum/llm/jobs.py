"""One job per corpus operator: a function of (spark, data_dir) over a folder of input tables.

Vocabulary files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    decontaminate,
    language,
    line_dedup,
    line_quality,
    packing,
    private_data,
    repeats,
    resampling,
    scoring,
    simhash,
    token_counts,
    token_files,
)
from stratum.llm.store import documents, new_folder


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: one row per piece."""
    pieces = packing.token_pieces(
        documents(spark, data_dir), vocabulary("byte_bpe_50k.json"), with_ids=False
    )
    return packing.pack(pieces)


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: place, length and digest of each."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(documents(spark, data_dir), vocabulary("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark.read.parquet(folder))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(documents(spark, data_dir), vocabulary("piece_bpe_32k.model"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out fifth."""
    docs = documents(spark, data_dir)
    model = language.train(docs.where(~language.held_out(F.col("doc_id"), 5)))
    found = language.predict(docs, model)
    return found.select("doc_id", language.held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints that differ in two bits at most."""
    found = simhash.near_duplicates(documents(spark, data_dir))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with each item and how many characters differ."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.leaks(documents(spark, data_dir), items)


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return repeats.remove_repeats(documents(spark, data_dir)).drop("kept")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability, learned from the documents outside the held-out tenth."""
    docs = documents(spark, data_dir)
    held_out = language.held_out(F.col("doc_id"), 10)
    found = scoring.score(docs, ~held_out, vocabulary("byte_bpe_50k.json"))
    return found.select("doc_id", held_out.alias("held_out"), *scoring.NAMES[1:])


def judge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether it keeps enough text of its own."""
    found = line_quality.judge(documents(spark, data_dir))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
    )


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all places found."""
    found = private_data.find_spans(documents(spark, data_dir))
    listed = private_data.span_list
    return found.select(
        "doc_id",
        *(private_data.span_count("sure", name).alias(f"n_{name}") for name in private_data.KINDS),
        F.sha2(listed("sure"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that three or more documents share."""
    return line_dedup.remove_shared_lines(documents(spark, data_dir)).drop("kept")


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the place of the twentieth that is drawn."""
    target = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return resampling.draw(documents(spark, data_dir), target)
