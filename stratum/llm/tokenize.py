"""Token ids of whole texts, encoding each distinct word only once per worker.

A byte-pair vocabulary never joins the end of a word with the space after it, so a text may be cut
before every space that follows a visible character without changing its ids. Words repeat, so a
worker keeps the ids of the words it has seen. The store is emptied when it is full, which costs
time but changes no result.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import count
from unicodedata import is_normalized

#: Words a worker remembers before it starts afresh, and the longest one it keeps.
WORDS_KEPT = 1_000_000
LONGEST_KEPT = 64

#: White space before a space or line break: there a cut would fall inside a run of white space.
_RUN = re.compile(r"\s[ \n]")
_CUT = re.compile(r"(?<=\S) ")
#: The letters that byte-level vocabularies write for bytes: printable Latin-1 characters stand for
#: themselves, the others follow from U+0100 on.
_next = count(256)
BYTE_LETTERS = {
    b: b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else next(_next) for b in range(256)
}


#: Marks that end words. An apostrophe is none of them: it may belong to the letters around it.
MARKS = ",.;:!?#$%&*"


class WordStore(dict):
    """A dictionary that computes the value of a word on first use and then remembers it.

    When it is full, words that have not been used since it was last full are forgotten.
    """

    def __init__(self, compute, kept: int = WORDS_KEPT):
        super().__init__()
        self.compute = compute
        self.half = kept // 2
        self.before: dict = {}

    def __missing__(self, word):
        value = self.before.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.half:
                self.before = dict(self)
                self.clear()
            self[word] = value
        return value


class TextEncoder:
    """Ids of a text as packed little-endian unsigned 32-bit numbers.

    ``path`` is a JSON file of the tokenizers library. Strings of special tokens inside a text are
    encoded as the library does by default. A null text is the empty text.
    """

    def __init__(self, path: str, kept: int = WORDS_KEPT):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.mark = splitter.pre_tokenize_str(" a")[0][0][:-1]
        self.words = WordStore(lambda word: self._word(word, " "), kept)
        self.starts = WordStore(lambda word: self._word(word, ""), kept // 8)
        self.marks = WordStore(self._encode)
        letter, lines = self._encode("a"), self._encode("a\na")
        self.line = lines[len(letter) : len(lines) - len(letter)]  # ids of a line break, if it has any

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, space: str) -> bytes:
        """Ids of a word with or without a space before it."""
        if word.isascii() and word.isalpha():  # one piece of letters goes straight to the model
            return self._piece(space, word.lower() if self.folds_case else word)
        letters = word.rstrip(MARKS)
        if letters != word and letters.lower().isalpha():  # letters and marks part for any split pattern in use
            return (self.words if space else self.starts)[letters] + self.marks[word[len(letters) :]]
        if word[:1] == "\n":  # a line break instead of the space is a piece of its own
            return self.line + self.starts[word[1:]]
        if word.isalpha() and is_normalized("NFC", word) and "\u03a3" not in word:
            plain = word.lower() if self.folds_case else word
            if plain.isalpha():
                return self._piece(space, plain.encode().decode("latin-1").translate(BYTE_LETTERS))
        return self._encode(space + word)

    def _piece(self, space: str, letters: str) -> bytes:
        """Ids of letters that no split pattern parts, written as the vocabulary writes them."""
        return array("I", [t.id for t in self.model.tokenize(self.mark + letters if space else letters)]).tobytes()

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _RUN.search(text) or text[0].isspace() or text[-1].isspace():
            first, *rest = _CUT.split(text)
            parts = [self._encode(" " + p) if not p or p[0].isspace() else self.words[p] for p in rest]
            return self._encode(first) + b"".join(parts)
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.starts[first] + b"".join(map(self.words.__getitem__, rest))


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str, kept: int = WORDS_KEPT) -> TextEncoder:
    """The worker's encoder for a vocabulary file, made on first use; it remembers ``kept`` words."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path, kept)
    return _ENCODERS[path]
