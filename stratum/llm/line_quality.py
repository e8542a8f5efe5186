"""Quality rules over words and lines, and removal of lines that many documents of a host share.

All of it is DataFrame expressions. Navigation, notices and other boilerplate show as lines that recur
in many different documents of one host. Such lines go, and so does a document that keeps too little.
Copies of a document count once, so a text that was copied often is not taken for boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.store import stored

#: Different documents of one host that may share a line.
SHARED_BY = 20
#: Words that a document needs, at first and after its shared lines have gone.
LEAST_WORDS = 50
#: Per cent of a document's words that may stand in repeated three-word windows or in shared lines.
MOST_REPEATED = 50

_SPACE = r"[ \t-\r]+"


def _line_name(line: Column) -> Column:
    """Hash of a line without regard to case, numbers and marks between words."""
    letters = F.regexp_replace(F.lower(line), r"[^\p{L}]+", " ")
    return F.xxhash64(F.when(F.trim(letters) == "", F.regexp_replace(line, _SPACE, " ")).otherwise(F.trim(letters)))


def _lines(text: Column) -> Column:
    """Lines with at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def _word_count(text: Column) -> Column:
    return F.size(F.filter(F.split(text, _SPACE), lambda w: w != ""))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, text) measured: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    The last counts words in windows of three that occur twice or more in the text.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = _lines(text)
    measured = docs.select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("digest"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        words.alias("words"),
    )
    # Each step is a column of its own, so that the functions below read it instead of repeating it.
    rest = ["doc_id", "source", "digest", "word_chars", "n_symbols"]
    measured = measured.select(
        *rest,
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "transform(if(size(words) < 3, cast(array() AS array<int>), sequence(0, size(words) - 3)),"
            " i -> xxhash64(words[i], words[i + 1], words[i + 2]))"
        ).alias("windows"),
    )
    rest += ["n_words", "n_dup_lines"]
    measured = measured.select(
        *rest,
        F.expr(
            "if(size(array_distinct(windows)) = size(windows), cast(array() AS array<struct<h:long,i:int>>),"
            " sort_array(transform(windows, (h, i) -> struct(h, i))))"
        ).alias("ranked"),
    )
    measured = measured.select(
        *rest,
        F.expr(
            "sort_array(transform(filter(ranked, (w, k) ->"
            " w.h = get(ranked, k - 1).h OR w.h = get(ranked, k + 1).h), w -> w.i))"
        ).alias("twice"),
    )
    covered = F.expr(
        "aggregate(twice, struct(-3 AS last, 0L AS n),"
        " (s, i) -> struct(i AS last, s.n + least(3, i - s.last) AS n), s -> s.n)"
    )
    return measured.select(*rest, covered.alias("n_repeat_words"))


def shared_lines(docs: DataFrame, shared_by: int = SHARED_BY) -> DataFrame:
    """(doc_id, digest, removed_words, removed_lines) of documents with lines that their host repeats.

    ``removed_lines`` holds the names of those lines.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.transform(
        _lines(text), lambda line: F.struct(_line_name(line).alias("line"), _word_count(line).alias("words"))
    )
    rows = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("digest"), F.monotonically_increasing_id().alias("row"), named.alias("named")
    )
    lines = rows.select("doc_id", "source", "digest", "row", F.inline("named"))
    lines = stored(lines, "lines")
    per_host = lines.select("source", "line", "digest").distinct().groupBy("source", "line")
    common = per_host.agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > shared_by)
    common = common.select(F.col("source").alias("host"), F.col("line").alias("name"))
    gone = lines.join(common, (F.col("line") == F.col("name")) & F.col("source").eqNullSafe(F.col("host")))
    gone = gone.groupBy("doc_id", "digest", "row").agg(
        F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines")
    )
    return gone.drop("row").dropDuplicates(["doc_id", "digest"])  # repeated rows lose the same lines


def judge(docs: DataFrame, shared_by: int = SHARED_BY) -> DataFrame:
    """The measures of every row with removed_words, removed_lines, base_failed and kept.

    ``base_failed``: too few words, or too many in repeated windows. ``kept`` is false for those and for
    documents of which shared lines make up too much or leave too little. A null text is an empty one;
    rows without a host form one host.
    """
    docs = docs.select("doc_id", "source", "text")
    gone = shared_lines(docs, shared_by).select(
        F.col("doc_id").alias("key"), F.col("digest").alias("text_digest"), "removed_words", "removed_lines"
    )
    same = F.col("doc_id").eqNullSafe(F.col("key")) & (F.col("digest") == F.col("text_digest"))
    found = text_measures(docs).join(gone, same, "left").drop("key", "text_digest", "source")
    removed = F.coalesce("removed_words", F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    )
    depleted = (F.col("n_words") - removed < LEAST_WORDS) | (100 * removed > MOST_REPEATED * F.col("n_words"))
    return found.withColumns(
        {"removed_words": removed, "base_failed": failed, "kept": ~failed & ~depleted}
    )


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose names ``removed`` holds; all of it if that is null."""
    kept = F.filter(
        F.split(text, "\n"), lambda line: ~(line.rlike(r"[^ \t-\r]") & F.array_contains(removed, _line_name(line)))
    )
    return F.when(removed.isNull(), text).otherwise(F.array_join(kept, "\n"))
