"""Exact token counts at every prefix of a text, for budgets and truncation without re-encoding.

The last token of a text's encoding depends only on the last tokens of its prefixes: it is the one
vocabulary piece ending there that stays whole when put after the last token of the prefix before
it. So the count of a prefix is that of the shorter prefix plus one, and one pass over a word gives
all its prefixes. A piece never runs from the end of one word into the next, so a text's counts are
sums over its words, and a worker keeps the counts of words it has seen.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame

from stratum.llm.batches import map_texts
from stratum.llm.tokenize import WordStore

#: The character that stands for a space in the vocabulary, and cuts after other characters.
SPACE = "▁"
_CUT = re.compile(f"(?<=[^ {SPACE}]) ")


class PrefixCounts:
    """Token counts of all prefixes under a byte-pair model of the sentencepiece library."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.vocab_size())
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_byte(i) or self.library.is_unknown(i))]
        self.pieces = {self.library.id_to_piece(i) for i in plain}
        self.longest = max(map(len, self.pieces))
        self.whole = WordStore(self._stays_whole)
        self.words = WordStore(lambda word: self.prefixes(word)[-1])

    def _stays_whole(self, pair: tuple[str, str]) -> bool:
        # A line break is a token of its own, so what follows it is encoded as if inside a word.
        got = self.library.encode("\n" + "".join(pair).replace(SPACE, " "), out_type=str)
        return got[2:] == [p for p in pair if p]

    def prefixes(self, word: str) -> list[int]:
        """Counts after 0, 1, ... characters of the space before ``word`` and the word itself."""
        word = SPACE + word.replace(" ", SPACE)
        counts, last = [0], [""]
        pieces, whole, longest = self.pieces, self.whole, self.longest
        for end in range(1, len(word) + 1):
            for start in range(end - longest if end > longest else 0, end):
                piece = word[start:end]
                if piece in pieces and whole[last[start], piece]:
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # not in the vocabulary: one token for each of its bytes, which join nothing
                counts.append(counts[-1] + len(word[end - 1].encode()))
                last.append("")
        return counts

    def _words(self, text: str) -> list[str]:
        loose = "  " in text or SPACE in text or text[:1] == " "
        return _CUT.split(text) if loose else text.split(" ")

    def total(self, text: str | None) -> int:
        """Tokens of the whole text; a null or empty one has none."""
        return sum(map(self.words.__getitem__, self._words(text))) if text else 0

    def every_prefix(self, text: str | None) -> list[int]:
        """Tokens of ``text[:n]`` for every n from 0 to its length."""
        counts, before = [0], 0
        for n, word in enumerate(self._words(text) if text else []):
            own = self.prefixes(word)
            counts += [before + c for c in own[1 if n else 2 :]]
            before += own[-1]
        return counts

    def fitting(self, text: str | None, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens, ties included."""
        counts = self.every_prefix(text)
        # A longer prefix may need fewer tokens, so look at the least count from each place on.
        least = list(accumulate(reversed(counts), min))[::-1]
        return bisect_right(least, budget) - 1


_MODELS: dict[str, PrefixCounts] = {}


def prefix_counts(path: str) -> PrefixCounts:
    """The worker's counter for a model file, made on first use."""
    if path not in _MODELS:
        _MODELS[path] = PrefixCounts(path)
    return _MODELS[path]


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row; a null text counts as empty."""

    def each(_, texts):
        counts = [prefix_counts(model).total(t) for t in texts]
        return {
            "n_bytes": [len(t.encode()) if t else 0 for t in texts],
            "n_tokens": counts,
            "over_limit": [n > limit for n in counts],
        }

    return map_texts(docs, each, "n_bytes long, n_tokens long, over_limit boolean")


def truncate(docs: DataFrame, model: str, budget: int) -> DataFrame:
    """doc_id and the longest prefix of each text that needs at most ``budget`` tokens."""

    def each(_, texts):
        counter = prefix_counts(model)
        return {"text": [t and t[: counter.fitting(t, budget)] for t in texts]}

    return map_texts(docs, each, "text string")
