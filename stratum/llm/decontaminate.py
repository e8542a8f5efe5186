"""Finds benchmark items inside documents, also when a few characters differ.

If an item occurs with at most k edits and is cut into k + 1 pieces, one piece occurs unchanged. One
pass over a text finds all exact occurrences of all pieces (Aho-Corasick); around each, Myers' bit
vectors give the least edit distance of the whole item. Both sides are compared in lower case with
runs of white space as one space.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame

from stratum.llm.batches import keep_texts, map_texts

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Characters of items that one pass over the documents searches for; more items take more passes.
PASS_CHARS = 4_000_000


def plain(text: str | None) -> str:
    """Lower case, words separated by one space."""
    return " ".join((text or "").lower().split())


def least_distance(item: str, text: str) -> int:
    """Edits that turn ``item`` into the part of ``text`` closest to it (Myers' bit vectors)."""
    masks: dict[str, int] = defaultdict(int)
    for k, c in enumerate(item):
        masks[c] |= 1 << k
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down = every, 0  # where the distance rises and falls by one from row to row
    now = best = len(item)
    for c in text:
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (every & ~(diagonal | up)), up & diagonal
        now += bool(right & last) - bool(left & last)
        best = min(best, now)
        right, left = right << 1 & every, left << 1 & every
        up, down = left | (every & ~(diagonal | right)), right & diagonal
    return best


class ItemSearch:
    """Searches texts for (key, text) items with up to ``rate`` edits per character."""

    def __init__(self, items: list[tuple], rate: float):
        self.items = [(key, text, int(len(text) * rate)) for key, text in items]
        places = defaultdict(list)
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                places[text[a:b]].append((n, b - 1))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def matches(self, text: str | None) -> dict:
        """Edit distance of the best occurrence of each item that the text holds."""
        text, starts = plain(text), defaultdict(set)
        for end, places in self.pieces.iter(text) if len(self.pieces) else ():
            for n, offset in places:
                starts[n].add(end - offset)
        found = {}
        for n, where in starts.items():
            key, item, budget = self.items[n]
            checked = best = None
            for start in sorted(where):
                if checked is None or start > checked:  # hits close together share a window
                    checked = start + budget
                    window = text[max(0, start - budget) : checked + len(item) + budget]
                    distance = least_distance(item, window)
                    best = distance if best is None else min(best, distance)
            if best <= budget:
                found[key] = best
        return found


def _passes(items: DataFrame, key: str, text: str):
    block, size = [], 0
    for row in items.select(key, text).distinct().toLocalIterator():
        if item := plain(row[1]):
            block.append((row[0], item))
            size += len(item)
            if size >= PASS_CHARS:
                yield block
                block, size = [], 0
    if block or not size:
        yield block


def leaks(
    docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE, item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """doc_id, item_id and edits for every document that holds an item, and each item it holds.

    Null and empty texts and items match nothing. Repeated documents give repeated rows.
    """
    context = docs.sparkSession.sparkContext

    def search(block):
        shared = context.broadcast(block)
        made = []

        def each(_, texts):
            if not made:
                made.append(ItemSearch(shared.value, rate))
            found = [made[0].matches(t) for t in texts]
            return {"items": [list(f) for f in found], "edits": [list(f.values()) for f in found]}

        kind = items.schema[item_key].dataType.simpleString()
        found = map_texts(docs, each, f"items array<{kind}>, edits array<int>")
        return found.selectExpr("doc_id", f"inline(arrays_zip(items, edits)) AS (`{item_key}`, edits)")

    return reduce(DataFrame.union, map(search, _passes(items, item_key, item_text)))


def without_leaks(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no item."""
    for block in _passes(items, "item_id", "text"):
        shared, made = docs.sparkSession.sparkContext.broadcast(block), []

        def decide(texts, shared=shared, made=made):
            if not made:
                made.append(ItemSearch(shared.value, rate))
            return [not made[0].matches(t) for t in texts]

        docs = keep_texts(docs, decide)
    return docs
