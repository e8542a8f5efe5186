"""Pairs of rows whose words are nearly the same, found without comparing all rows.

The similarity of two sets of words is the share of their words that both have. So the sizes of two sets
tell how many words they must have in common. Two ways find the sets that do, by that number:

* Up to ``SHORT`` words, every part of a set that is large enough for some partner is listed. Sets with an
  equal part of the right size are similar without a comparison, so work grows with the sets, not with
  their pairs, however common their words are.
* Above that a set has too many parts. Its words are put in one order, those that are common in long sets
  last. Similar sets share three words near the start of that order; sets that do are compared.

Equal sets are compared once, however many rows have them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Two sets are similar if at least this many tenths of their words are common to both.
TENTHS = 7
#: Similar sets that need at most this many common words are found by equal parts.
SHORT = 10


def word_key(fields: Sequence[str]) -> Column:
    """The different words of some text columns in lower case, sorted and joined by spaces."""
    words = F.split(F.lower(F.concat_ws(" ", *fields)), " ")
    return F.array_join(F.array_sort(F.array_distinct(F.array_remove(words, ""))), " ")


def word_sets(keys: DataFrame) -> DataFrame:
    """A row per different ``key`` that has words: set_id (the smallest id with it), the key, its size in
    words, and a number n that is larger for larger sets. It is to be stored, since numbers may change."""
    sets = keys.where(F.col("key") != "").groupBy("key").agg(F.min("id").alias("set_id"))
    sets = sets.withColumn("size", F.size(F.split("key", " "))).orderBy("size", "set_id")
    # Large sets are more work, so they are dealt over all tasks again.
    return sets.withColumn("n", F.monotonically_increasing_id()).repartition("n")


def _common(sizes: Column, tenths: int) -> Column:
    """How many words two similar sets have in common at least, by the sum of their sizes."""
    return F.ceil(sizes * tenths / (10 + tenths)).cast("int")


def _least(size: Column, tenths: int) -> Column:
    """How many words a set has in common with any similar one at least."""
    return F.ceil(size * tenths / 10).cast("int")


def _parts(sets: DataFrame, tenths: int) -> DataFrame:
    """Every part of up to ``SHORT`` words that a set may share with a similar one: n, size, common (the words
    in the part), and two hashes that together stand for the part."""
    longest = SHORT * 10 // tenths
    size, part = F.col("size"), F.col("part")
    # Each part of a set is a number whose bits tell which of its words are in it.
    sizes = sets.sparkSession.range(1, longest + 1).select(F.col("id").cast("int").alias("size"))
    parts = sets.sparkSession.range(1 << longest).select(F.col("id").alias("part"), F.bit_count("id").alias("common"))
    chosen = (part < F.expr("shiftleft(1L, size)")) & F.col("common").between(_least(size, tenths), SHORT)
    parts = parts.join(F.broadcast(sizes), chosen)
    words = F.split("key", " ")
    hashes = {"h": F.transform(words, lambda w: F.xxhash64(w)), "g": F.transform(words, lambda w: F.xxhash64(w, F.lit(1)))}
    short = sets.where(size <= longest).select("n", "size", *(h.alias(name) for name, h in hashes.items()))
    each = [F.coalesce(F.get(name, F.lit(k)), F.lit(0)).alias(f"{name}{k}") for name in hashes for k in range(longest)]
    rows = short.select("n", "size", *each).join(F.broadcast(parts), "size")

    def mixed(name: str) -> Column:
        total = F.lit(0).cast("long")
        for k in range(longest):
            chosen = F.shiftright(F.shiftleft(part, 63 - k), 63)  # all bits set, or none
            total = total.bitwiseXOR(F.col(f"{name}{k}").bitwiseAND(chosen))
        return total.alias(name)

    return rows.select("n", "size", "common", *map(mixed, hashes))


def _shared_parts(sets: DataFrame, tenths: int) -> DataFrame:
    """The parts that similar sets share, as in ``_parts``, with the smallest set that has the part: first, its
    number, and first_size."""
    # Larger sets have larger numbers, so the first by number is the smallest. Nearly every part is in one set
    # only: a join with counts would shuffle all of them twice.
    same = Window.partitionBy("h", "g").orderBy("n")
    parts = _parts(sets, tenths).withColumns(
        {"first": F.first("n").over(same), "first_size": F.first("size").over(same), "next": F.lead("n").over(same)}
    )
    shared = parts.where((F.col("first") < F.col("n")) | F.col("next").isNotNull()).drop("next")
    # If a set is too large to be similar to the smallest one, it is so for all others.
    return shared.where(_common(F.col("size") + F.col("first_size"), tenths) <= F.col("common"))


def _long_pairs(sets: DataFrame, tenths: int) -> DataFrame:
    """Pairs (a, b) of the numbers of similar sets that have more than ``SHORT`` words in common."""
    sets = sets.where(F.col("size") > SHORT).select("n", "size", F.split("key", " ").alias("words"))
    words = sets.select("n", "size", F.explode("words").alias("word"))
    # Larger sets have many more threes of words, so what is common among them counts most.
    weights = words.groupBy("word").agg(F.sum(F.pow("size", F.lit(4)).cast("decimal(28,0)")).alias("weight"))
    ranked = F.array_sort(F.collect_list(F.struct("weight", "word")))
    ordered = words.join(weights, "word").groupBy("n", "size").agg(F.transform(ranked, lambda w: w.word).alias("words"))
    # Of two sets that share `common` words, each has the first three among its first `size - common + 3`.
    size = F.col("size")
    start = F.slice("words", F.lit(1), size - F.greatest(_least(size, tenths), F.lit(SHORT + 1)) + 3)
    rows = ordered.select("*", start.alias("start"))
    rows = rows.select("*", F.posexplode("start").alias("i", "one"))
    rows = rows.select("*", F.posexplode(F.slice("start", F.col("i") + 2, F.size("start"))).alias("j", "two"))
    rows = rows.select("*", F.posexplode(F.slice("start", F.col("i") + F.col("j") + 3, F.size("start"))).alias("k", "three"))
    skipped = F.col("i") + F.col("j") + F.col("k")
    rows = rows.select("n", "size", "words", skipped.alias("skipped"), F.xxhash64("one", "two", "three").alias("three"))
    # The smaller set of a pair skips fewer words, as it has no larger partner that shares less.
    smaller = rows.where(F.col("skipped") <= size - F.greatest(_common(size * 2, tenths), F.lit(SHORT + 1)))
    a = smaller.select("three", *(F.col(c).alias(f"a_{c}") for c in ("n", "size", "words", "skipped")))
    b = rows.select("three", *(F.col(c).alias(f"b_{c}") for c in ("n", "size", "words", "skipped")))
    common = _common(F.col("a_size") + F.col("b_size"), tenths)
    may = (F.col("a_skipped") <= F.col("a_size") - common) & (F.col("b_skipped") <= F.col("b_size") - common)
    pairs = a.join(b, "three").where((F.col("a_n") < F.col("b_n")) & (common > SHORT) & may)
    pairs = pairs.withColumn("both", F.array_intersect("a_words", "b_words"))
    once = F.xxhash64(*(F.get("both", F.lit(k)) for k in range(3))) == F.col("three")
    return pairs.where((F.size("both") >= common) & once).select(F.col("a_n").alias("a"), F.col("b_n").alias("b"))


def _named(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` of numbers (a, b) with some columns of both sets, as a_<column> and b_<column>."""
    for end in "ab":
        pairs = pairs.join(sets.select(F.col("n").alias(end), *(F.col(c).alias(f"{end}_{c}") for c in columns)), end)
    return pairs


def similar_links(sets: DataFrame, tenths: int = TENTHS) -> DataFrame:
    """Links (a, b) between similar ``sets`` (see :func:`word_sets`) that connect all that similar pairs connect.

    Sets that share a part are linked to the smallest of them, so many similar ones need no link for each pair.
    ``tenths`` must be above 5: with less, a set has too many parts.
    """
    shared = _shared_parts(sets, tenths).where(F.col("n") != F.col("first"))
    links = shared.select(F.col("first").alias("a"), F.col("n").alias("b")).unionByName(_long_pairs(sets, tenths))
    return _named(links.distinct(), sets, "set_id").select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"))


def similar_sets(sets: DataFrame, tenths: int = TENTHS) -> DataFrame:
    """All pairs of different ``sets`` (see :func:`word_sets`) that are similar: a, b and their similarity.

    ``tenths`` must be above 5: with less, a set has too many parts.
    """
    shared = _shared_parts(sets, tenths).select("h", "g", "common", "n", "size").checkpoint()
    a, b = (shared.select("h", "g", "common", F.col("n").alias(end), F.col("size").alias(f"{end}_size")) for end in "ab")
    enough = _common(F.col("a_size") + F.col("b_size"), tenths) <= F.col("common")
    pairs = a.join(b, ["h", "g", "common"]).where((F.col("a") < F.col("b")) & enough).select("a", "b")
    pairs = _named(pairs.unionByName(_long_pairs(sets, tenths)).distinct(), sets, "set_id", "key", "size")
    same = F.size(F.array_intersect(F.split("a_key", " "), F.split("b_key", " ")))
    similarity = same / (F.col("a_size") + F.col("b_size") - same)
    return pairs.select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b"), similarity.alias("similarity"))


def similar_rows(keys: DataFrame, tenths: int = TENTHS) -> DataFrame:
    """All pairs of rows (id, key) that are similar: id, the larger other_id, and similarity.

    Rows without words are in no pair. ``keys`` is read several times and should be stored.
    """
    sets = word_sets(keys).checkpoint()
    pairs = similar_sets(sets, tenths).unionByName(sets.select(F.col("set_id").alias("a"), F.col("set_id").alias("b"), F.lit(1.0).alias("similarity")))
    members = keys.join(sets, "key").select("set_id", "id")
    a, b = (members.withColumnsRenamed({"set_id": name, "id": f"{name}_id"}) for name in "ab")
    found = pairs.join(a, "a").join(b, "b").where((F.col("a") != F.col("b")) | (F.col("a_id") < F.col("b_id")))
    return found.select(F.least("a_id", "b_id").alias("id"), F.greatest("a_id", "b_id").alias("other_id"), "similarity")
