"""A minimal perfect hash: gives each of n known keys its own number below n, in a few bits a key.

Keys are spread over a row of bits. A bit that exactly one key hits is that key's place; keys that
collide go on to the next, smaller row. A key's number is how many places come before its own.
"""

from __future__ import annotations

import numpy as np

#: Bits of a row for each key that is still without a place.
ROOM = 1.5


def _spread(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Places below ``size`` for 64-bit keys, different at every level."""
    h = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype("i8")


class PerfectHash:
    """``sizes`` are the lengths of the rows in bits, ``words`` all rows joined as 64-bit numbers."""

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.cumsum(np.append(0, np.bitwise_count(words)), dtype="i8")

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct unsigned 64-bit ``keys``."""
        sizes, rows = [], [np.zeros(0, "u8")]
        while len(keys):
            size = -(-int(len(keys) * ROOM) // 64) * 64 + 64
            at = _spread(keys, len(sizes), size)
            single = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            rows.append(np.packbits(single, bitorder="little").view("<u8"))
            keys = keys[~single[at]]
        return cls(sizes, np.concatenate(rows))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. One that is not in the set gets the number of another, or -1."""
        found, open_, start = np.full(len(keys), -1, "i8"), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = _spread(keys[open_], level, size) + start
            word, bit = self.words[at >> 6], (at & 63).astype("u8")
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[at >> 6] + below)[hit]
            open_, start = open_[~hit], start + size
        return found
