"""A small causal self-attention model over subword ids, trained and applied in numpy.

Every earlier token in the window votes for the next one: its value is the distribution of the tokens that
follow it at that distance in the training text. Attention decides how much each vote counts. A query of the
last token meets the keys of all tokens before the next one, and their distance adds to the score. One more
vote, which needs no context, is the share of every token in the training text. So the model predicts
single subwords, its probabilities sum to one, and no sum over the vocabulary is needed.

A token's kind is its rank by frequency, where all rare tokens share the last one; within that kind, tokens
have their share in the training text.

A text is read in windows that overlap by two thirds. Each token is scored once, in the last third of a
window, where it sees at least CONTEXT tokens before it. A mask hides the tokens from it on.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

#: Tokens that are seen before the scored ones of a window, and how many are scored.
CONTEXT, STRIDE = 8, 4
WINDOW = CONTEXT + STRIDE
KINDS, WIDTH = 1024, 8
#: Distances with a distribution of their own; all longer ones share the last.
DISTANCES = 4
#: Tables that are trained, and the bounds that keep every exponential within single precision.
TRAINED = {"query": 3, "key": 3, "near": 10, "alone": 10}
#: Windows scored at once, and the fewest and most in a step of training, whose steps grow as it goes on.
BATCH, STEP = 8192, 1024
#: Training is cut into rounds. Each takes other windows, and all rounds together take every window once.
ROUNDS = 2

_AT = np.arange(WINDOW - 1)  # places of a window that can be seen; the last one is only scored
_BACK = np.arange(CONTEXT, WINDOW) - _AT[:, None]
_SEEN = _BACK > 0
_CLASS = (np.clip(_BACK, 1, DISTANCES) - 1) * KINDS


def window_places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of texts with these lengths: the text of each, and its number in that text."""
    rows = -(-lengths // STRIDE)
    owner = np.repeat(np.arange(len(lengths)), rows)
    return owner, np.arange(len(owner)) - (np.cumsum(rows) - rows)[owner]


def windows(kinds: np.ndarray, lengths: np.ndarray, owner: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Kinds of the tokens of some windows of texts joined in ``kinds``, -1 before and after a text."""
    room = CONTEXT - (-lengths // STRIDE) * STRIDE
    first = np.cumsum(room) - room
    spaced = np.full(room.sum() + WINDOW, -1, "i2")
    spaced[np.repeat(first + CONTEXT - np.cumsum(lengths) + lengths, lengths) + np.arange(len(kinds))] = kinds
    return sliding_window_view(spaced, WINDOW)[first[owner] + number * STRIDE]


def pair_counts(kinds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often a token of one kind (row) is followed by another (column), for each class of distance."""
    owner, first = np.repeat(np.arange(len(lengths), dtype="i4"), lengths), kinds.astype("i8") * KINDS
    sums = np.zeros((DISTANCES, KINDS * KINDS), "i8")
    for back in range(1, WINDOW):
        pairs, own = first[:-back] + kinds[back:], sums[min(back, DISTANCES) - 1]
        np.add.at(own, pairs, 1)
        # Most pairs lie within one text, so it is cheaper to take the others out again.
        np.subtract.at(own, pairs[owner[back:] != owner[:-back]], 1)
    return sums.reshape(DISTANCES, KINDS, KINDS)


class Kinds:
    """The kind of every token of a vocabulary, from how often each occurs in the training text."""

    def __init__(self, counts: np.ndarray):
        counts = counts + 1e-3
        order = np.argsort(-counts, kind="stable")
        self.of = np.full(len(counts), KINDS - 1, "i2")
        self.of[order[: KINDS - 1]] = np.arange(min(len(counts), KINDS - 1))
        total = np.bincount(self.of, counts, KINDS)
        self.share = (total / total.sum()).astype("f4")
        self.inside = np.log10(counts / total[self.of]).astype("f4")


class AttentionModel:
    """Gives the probability of texts from pair counts of the training text and trained attention."""

    def __init__(self, kinds: Kinds, pairs: np.ndarray, seed: int = 0):
        self.kinds = kinds
        self.seen = pairs.sum(2).astype("f4")
        # A token that nothing follows votes like the one that needs no context.
        self.votes = np.where(self.seen[..., None] > 0, pairs / np.maximum(self.seen, 1)[..., None], kinds.share).astype("f4")
        rng = np.random.default_rng(seed)
        self.query, self.key = (rng.normal(0, 0.1, (KINDS, WIDTH)).astype("f4") for _ in range(2))
        # At first nearer tokens count more.
        self.near = (2.5 - 2 * np.log(np.arange(1, WINDOW, dtype="f4"))).astype("f4")
        self.alone = np.zeros(KINDS, "f4")

    @cached_property
    def _others(self) -> np.ndarray:
        """The votes on training text: each pair is taken out of the counts it is part of."""
        seen = self.seen[..., None]
        return np.maximum(self.votes * seen - 1, 0) / np.maximum(seen - 1, 1)

    def _strength(self) -> np.ndarray:
        """What every pair of last and earlier token weighs, before their distance counts."""
        found = self.query @ np.ascontiguousarray(self.key.T)
        return np.exp(found, out=found)

    def _attend(self, rows: np.ndarray, own_pairs: int = 0, strength: np.ndarray | None = None) -> tuple:
        """For the scored tokens of windows: unscaled weights and votes of the tokens before, then of no context.

        ``own_pairs`` is 1 for training text. ``strength`` is the table of what all pairs of last and earlier token
        weigh, if it is known. First come the places of the pairs in that table. In memory the windows are the
        last axis, which keeps numpy's inner loops long.
        """
        kinds = np.maximum(rows.T, 0).astype("i8", order="C")
        x, goal, last = kinds[:-1, None], kinds[CONTEXT:], kinds[CONTEXT - 1 : -1]
        pairs = last * KINDS + x
        pairs[~_SEEN] = 0
        weights = (self._strength() if strength is None else strength).take(pairs)
        weights *= (np.exp(self.near)[np.maximum(_BACK, 1) - 1] * _SEEN)[..., None]
        edge = np.flatnonzero(rows[:, 0] < 0)  # windows that begin before their text
        weights[..., edge] *= (rows[edge, :-1] >= 0).T[:, None]
        place = (_CLASS[..., None] + x) * KINDS
        place += goal
        place[~_SEEN] = 0
        votes = (self._others if own_pairs else self.votes).take(place)
        return tuple(a.T for a in (pairs, last, weights, votes, np.exp(self.alone)[last], self.kinds.share[goal]))

    def learn(self, rows: np.ndarray, turn: int) -> None:
        """One round of training on windows of text: Adam on the cross entropy of the scored tokens."""
        speed = {n: [np.zeros_like(getattr(self, n)) for _ in range(2)] for n in TRAINED}
        order, step, at = np.random.default_rng(0).permutation(len(rows))[turn::ROUNDS], 0, 0
        while at < len(order):
            size = min(max(STEP, at // 2), BATCH)
            slopes = self._slopes(rows[order[at : at + size]])
            step, at = step + 1, at + size
            for name, bound in TRAINED.items():
                mean, square = speed[name]
                mean += 0.1 * (slopes[name] - mean)
                square += 0.01 * (slopes[name] ** 2 - square)
                rate = 0.1 / (1 + turn) / (1 - 0.9**step)
                change = rate * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
                setattr(self, name, np.clip(getattr(self, name) - change, -bound, bound))

    def _slopes(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        pairs, last, weights, votes, alone, share = self._attend(rows, own_pairs=1)
        total, right = weights.sum(2) + alone, np.einsum("bsw,bsw->bs", weights, votes) + alone * share
        # After the end of a text there is nothing to predict.
        there = np.asfortranarray(rows[:, CONTEXT:] >= 0)
        there = there / np.float32(max(1, np.count_nonzero(there)))
        by_total, by_right = there / total, there / np.maximum(right, 1e-30)
        votes *= -by_right[..., None]
        votes += by_total[..., None]
        votes *= weights
        by_pair = np.zeros((KINDS, KINDS), "f4")
        # The view gives both arrays one dtype object, which those of an unpickled model lack: numpy adds faster then.
        np.add.at(by_pair.ravel(), pairs.T.ravel(), votes.T.ravel().view(by_pair.dtype))
        alone *= by_total - share * by_right
        return {
            "query": by_pair @ self.key,
            "key": by_pair.T @ self.query,
            "near": np.bincount((np.maximum(_BACK, 1) - 1).ravel(), votes.sum(0).T.ravel(), WINDOW - 1).astype("f4"),
            "alone": np.bincount(last.T.ravel(), alone.T.ravel(), KINDS).astype("f4"),
        }

    def log10(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of each of several texts, joined in ``ids``."""
        kinds, (owner, number) = self.kinds.of[ids], window_places(lengths)
        sums, strength, every = np.zeros(len(lengths)), self._strength(), windows(kinds, lengths, owner, number)
        for at in range(0, len(owner), BATCH):
            own, rows = owner[at : at + BATCH], every[at : at + BATCH]
            _, _, weights, votes, alone, share = self._attend(rows, strength=strength)
            right = np.einsum("bsw,bsw->bs", weights, votes) + alone * share
            chances = np.log10(right / (weights.sum(2) + alone))
            chances[rows[:, CONTEXT:] < 0] = 0
            sums += np.bincount(own, chances.sum(1), len(lengths))
        return sums + np.bincount(np.repeat(np.arange(len(lengths)), lengths), self.kinds.inside[ids], len(lengths))
