"""Finds personal data: e-mail and IP addresses, card and phone numbers.

Matches of a strict pattern count as found. Looser candidates (card numbers whose check digit is wrong,
phone numbers without a country code) are decided by weak supervision. Three labelers vote on every
candidate or abstain: the strict pattern, a list of known prefixes and endings, and words just before
it. Expectation-maximisation estimates from their agreement how reliable each labeler is per kind, and
so how likely each pattern of votes marks personal data. With these likelihoods as labels, a naive
Bayes classifier over a candidate's form and votes is fitted to all candidates, and it decides.

All of it is DataFrame expressions. The driver only sees counts per pattern of votes and per feature
value, whose number does not depend on the corpus.
"""

from __future__ import annotations

import math
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.store import stored

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep the search linear on long runs of letters or digits;
# \G lets a match begin right after the one before.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9]){11,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_LOCAL_PHONE = r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,4}\)?(?:[ .-]\(?[0-9]{2,4}\)?){2,4}(?![0-9A-Za-z])"

#: What the list labeler knows: common endings of domains, issuers of cards, country calling codes.
_LISTED = (
    r"\.(com|org|net|edu|gov|info|io|eu|de|fr|es|uk|it|nl|ch|at|be)$",
    r"^(?!0|10\.|127\.|192\.168\.|255\.)",
    r"^(4|5[1-5]|2[2-7]|3[47]|35|6011|65)",
    r"^\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
)
#: What the context labeler reads just before a candidate, for and against.
_CUES = (
    r"(?i)(mail|contact|write|reply|from|to)\W*$",
    r"(?i)(\bip|host|server|address|client|from)\W*$",
    r"(?i)(card|visa|master|amex|credit|karte|carte|tarjeta)\W*$",
    r"(?i)(tel|phone|call|mobile|fax|telefon|appel|llame)\W*$",
)
_AGAINST = r"(?i)(version|token|key|secret|isbn|order|invoice|serial|\bid|\bno|\bnr)\W*$"


def _matches(text: Column, pattern: str, kind: int, needs: str) -> Column:
    """(start, kind, end, found, before) of each match, places in characters; none without ``needs``."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.transform(
        found, lambda m, k: F.struct(m.alias("m"), F.length(F.get(gaps, k)).alias("gap"), F.right(F.get(gaps, k), F.lit(24)).alias("before"))
    )
    pairs = F.when(text.rlike(needs), pairs)
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() AS {SPANS})").alias("out"))

    def add(state: Column, pair: Column) -> Column:
        first = state.at + pair.gap
        end = first + F.length(pair.m)
        span = F.struct(
            first.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair.m.alias("found"), pair.before.alias("before")
        )
        return F.struct(end.alias("at"), F.concat(state.out, F.array(span)).alias("out"))

    empty = F.expr(f"cast(array() AS {SPANS})")
    return F.coalesce(F.aggregate(pairs, start, add, lambda s: s.out), empty)


SPANS = "array<struct<start:int,kind:int,end:int,found:string,before:string>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Doubles every second digit from the right; the digits of all must sum to a multiple of ten."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, -k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_strict(s: Column) -> Column:
    size = F.length(_digits(s.found))
    parts = F.split(s.found, r"\.")
    return (
        F.when(s.kind == 0, True)
        .when(s.kind == 1, F.forall(parts, lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike(r"^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
        .when(s.kind == 2, size.between(12, 19) & _passes_luhn(_digits(s.found)))
        .otherwise(s.found.startswith("+") & size.between(9, 15))
    )


def _vote(s: Column, patterns: tuple, value: Column) -> Column:
    """1 if the pattern of the span's kind is in ``value``, else 0."""
    hit = F.lit(False)
    for kind, pattern in enumerate(patterns):
        hit = F.when(s.kind == kind, value.rlike(pattern)).otherwise(hit)
    return hit.cast("int")


def _with_votes(s: Column) -> Column:
    strict = _is_strict(s)
    cue = F.when(s.before.rlike(_AGAINST), 0).when(_vote(s, _CUES, s.before) == 1, 1).otherwise(-1)
    listed = _vote(s, _LISTED, F.when(s.kind == 2, _digits(s.found)).otherwise(s.found))
    form = F.concat_ws(
        "", *(F.when(F.contains(s.found, F.lit(mark)), mark) for mark in " -.(+"), F.lit("/"), F.length(_digits(s.found)).cast("string")
    )
    return F.struct(
        s.start.alias("start"),
        s.kind.alias("kind"),
        s.end.alias("end"),
        strict.alias("strict"),
        F.concat_ws(",", s.kind, strict.cast("int"), listed, cue).alias("votes"),
        F.concat_ws(":", s.kind, F.when(s.kind < 2, "").otherwise(F.left(form, F.lit(12)))).alias("form"),
    )


def candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns to keep, as ``row``, and candidate spans with their votes, for every row."""
    text = F.coalesce("text", F.lit(""))
    found = F.concat(
        _matches(text, _EMAIL, 0, "@"),
        _matches(text, _IP, 1, r"[0-9]\.[0-9]"),
        _matches(text, _CARD, 2, "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"),
        _matches(text, _PHONE, 3, r"\+[0-9]"),
        _matches(text, _LOCAL_PHONE, 3, r"[0-9]\)?[ .-]\(?[0-9]"),
    )
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), found.alias("found")).select(
        "row", F.transform("found", _with_votes).alias("found")
    )


def vote_chances(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of personal data for each pattern "kind,vote,vote,vote" (1, 0, or -1 to abstain).

    ``counts`` tells how often each occurs. Expectation-maximisation starts from the share of votes in
    favour. Labelers are taken to err independently, and to be right more often than not at first.
    """
    chances = {}
    for kind in {p.split(",")[0] for p in counts}:
        rows = [(p, list(map(int, p.split(",")[1:])), n) for p, n in counts.items() if p.split(",")[0] == kind]
        sure = {p: (1 + sum(v == 1 for v in votes)) / (2 + sum(v >= 0 for v in votes)) for p, votes, _ in rows}
        for _ in range(rounds):
            total = sum(n for *_, n in rows)
            prior = (1 + sum(n * sure[p] for p, _, n in rows)) / (2 + total)
            odds = dict.fromkeys(sure, math.log(prior / (1 - prior)))
            for j in range(3):
                for value in {votes[j] for _, votes, _ in rows}:
                    yes = sum(n * sure[p] for p, votes, n in rows if votes[j] == value)
                    no = sum(n * (1 - sure[p]) for p, votes, n in rows if votes[j] == value)
                    weight = math.log((yes + 1) / (prior * total + 3)) - math.log((no + 1) / ((1 - prior) * total + 3))
                    for p, votes, _ in rows:
                        odds[p] += weight * (votes[j] == value)
            sure = {p: 1 / (1 + math.exp(-max(-50, min(50, o)))) for p, o in odds.items()}
        chances |= sure
    return chances


def _looked_up(values: dict[str, float], key: Column) -> Column:
    if not values:
        return F.lit(0.0)
    return F.coalesce(F.element_at(F.create_map(*map(F.lit, chain(*values.items()))), key), F.lit(0.0))


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, sure and spans per row: the strict matches, and those with what the classifier adds.

    Both are arrays of (start, kind, end) in order of place, with ``kind`` a number in ``KINDS`` and
    ``end`` exclusive. A null text has none.
    """
    return _judged(docs, ["doc_id"]).select("row.doc_id", "sure", "spans")


def _judged(docs: DataFrame, keep: list[str]) -> DataFrame:
    found = stored(candidates(docs, keep), "candidates")
    each = found.select(F.inline("found")).groupBy("kind", "votes", "form").agg(F.count(F.lit(1)).alias("n"))
    seen = stored(each, "votes")  # one row per kind, votes and form
    counts = {r.votes: r.n for r in seen.groupBy("votes").agg(F.sum("n").alias("n")).collect()}
    chances = vote_chances(counts)
    labelled = seen.withColumn("p", _looked_up(chances, F.col("votes")))
    feature = F.explode(F.array("votes", "form")).alias("feature")
    sums = labelled.select("kind", "n", "p", feature).groupBy("kind", "feature").agg(
        F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no")
    )
    sums = sums.collect()
    total = {k: [sum(r[x] for r in sums if r.kind == k) / 2 + 1 for x in ("yes", "no")] for k in range(4)}
    weights = {
        r.feature: math.log((r.yes + 0.5) / total[r.kind][0]) - math.log((r.no + 0.5) / total[r.kind][1])
        for r in sums
    }
    prior = {str(k): math.log(yes / no) for k, (yes, no) in total.items()}

    def likely(s: Column) -> Column:
        score = _looked_up(prior, s.kind.cast("string"))
        return score + _looked_up(weights, s.votes) + _looked_up(weights, s.form) > 0

    def place(s: Column) -> Column:
        return F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"))

    found = found.select("row", "found", F.filter("found", lambda s: s.strict).alias("strict"))

    def apart(s: Column) -> Column:
        return ~F.exists("strict", lambda b: (b.start < s.end) & (s.start < b.end))

    added = F.filter("found", lambda s: ~s.strict & (s.kind >= 2) & likely(s) & apart(s))
    return found.select(
        "row",
        F.sort_array(F.transform("strict", place)).alias("sure"),
        F.sort_array(F.array_distinct(F.transform(F.concat("strict", added), place))).alias("spans"),
    )


def span_count(spans: str, name: str) -> Column:
    """How many of the spans are of the kind with this name."""
    kind = KINDS.index(name)
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every place found in ``text`` replaced by its kind in brackets.

    Other columns and the number of rows stay. A null text stays null.
    """
    found = _judged(docs, docs.columns)
    pieces = F.expr(
        "transform(spans, (s, k) -> struct(s.start AS start, s.end AS end, s.kind AS kind,"
        " coalesce(array_max(transform(slice(spans, 1, k), b -> b.end)), 0) AS done))"
    )
    text, names = F.col("row.text"), F.array(*map(F.lit, KINDS))

    def label(s: Column) -> Column:
        return F.concat(F.lit("["), F.get(names, s.kind), F.lit("]"))

    parts = F.transform(
        "pieces",
        lambda s: F.when(
            s.end > s.done, F.concat(F.substring(text, s.done + 1, F.greatest(s.start - s.done, F.lit(0))), label(s))
        ).otherwise(""),
    )
    rest = F.substring(text, F.coalesce(F.array_max("pieces.end"), F.lit(0)) + 1, F.length(text))
    clean = F.when(text.isNotNull(), F.concat(F.array_join(parts, ""), rest))
    found = found.select("row", pieces.alias("pieces"))
    return found.select(*(clean.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
