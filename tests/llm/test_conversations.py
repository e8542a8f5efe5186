"""Conversation repair against a search over the states of the role grammar. All turns are made up."""

from __future__ import annotations

import hashlib
import math
import random

from stratum.llm.conversations import cheapest_repair, repair

_NEXT = {"start": {"s": "led", "u": "open"}, "led": {"u": "open"}, "open": {"a": "done"}, "done": {"u": "open"}}


def _by_search(turns):
    """Cheapest (cost, audit) from every state, the last turn first."""
    best = {state: (0, "") if state in ("start", "done") else (math.inf, "") for state in _NEXT}
    for turn in [None, *reversed(turns)]:
        after, best = best, dict(best) if turn is None else dict.fromkeys(_NEXT, (math.inf, ""))
        if turn:
            initial, must_go, extra = turn
            for state in _NEXT:
                steps = [(2, "D", state)]
                for role, to in _NEXT[state].items():
                    if not must_go and (role != "s" or initial == "s"):
                        steps.append((extra, "K", to) if role == initial else (extra + 1, "R", to))
                best[state] = min((c + after[to][0], e + after[to][1]) for c, e, to in steps)
        for _ in range(4):  # inserted turns, several in a row
            for state in _NEXT:
                added = [(5 + best[to][0], "I" + best[to][1]) for role, to in _NEXT[state].items() if role != "s"]
                best[state] = min([best[state], *added])
    return best["start"]


def test_cheapest_edits():
    rng = random.Random(5)
    for n in range(4000):
        turns = [("ua"[k % 2], False, 0) for k in range(rng.randint(0, 9 if n % 4 else 70))]
        for k in range(len(turns)):
            if rng.random() < (0.5 if n % 4 else 0.05):
                turns[k] = (rng.choice("suat"), rng.random() < 0.2, 5 * (rng.random() < 0.3))
        if rng.random() < 0.3 and turns:
            turns.pop(rng.randrange(len(turns)))
        if rng.random() < 0.3:
            turns.insert(0, ("s", False, 0))
        assert cheapest_repair(turns) == _by_search(turns), turns


def test_long_conversations_are_cut():
    turns = [("ua"[k % 2], False, 0) for k in range(100_001)]
    assert cheapest_repair(turns) == (2, "K" * 100_000 + "D")


def test_whole_table(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 5, "user", "Why?"),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", " \n"), (2, 3, "assistant", "cut off"),
        (3, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "x" * 200_000 + ". "),
        (4, 2, "assistant", "B."), (4, 2, "user", "A."), (4, None, "user", "Zero."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost")
    got = {r.conv_id: r for r in repair(turns.repartition(3)).collect()}
    faults = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert faults == {
        1: (2, 0, 0, 0, 0, 2, "KKKD"),
        2: (0, 1, 1, 1, 2, 8, "DDDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        4: (0, 0, 0, 0, 0, 2, "KKD"),
    }
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    text = "system:Be kind.\nuser:Hi.\nassistant:Hello!"
    assert got[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert repair(turns.limit(0)).count() == 0
