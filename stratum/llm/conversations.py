"""Repairs the order of roles in conversations, at the least cost and with a record of every edit.

A repaired conversation is empty, or user and assistant take turns, from the user to the assistant,
after a system turn if there is one. So for every length there is one target string of roles (one more
with a system turn), and the repair is the cheapest alignment of the turns with any of them:

========  ====  ==========================================================================
K, keep      0  the turn has the role that the target wants
R, rerole    1  the turn gets that role, user or assistant
D, delete    2  the turn goes; blank and duplicate turns always do
I, insert    5  a turn without text is added, of the user or the assistant
========  ====  ==========================================================================

A truncated turn that stays costs 5 more. Of equally cheap audits, the strings of edits, the first in
ASCII order is taken.

All targets end alike, so the alignments of all lengths are parts of one table, filled from the end. The
cost of a repair that is known beforehand limits how far the lengths of turns and target may differ,
which leaves a band of the table. Where many turns in a row are in order, every cheapest repair keeps
the middle ones; there a long conversation is cut, and each stretch is aligned by itself.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

COSTS = {"rerole": 1, "delete": 2, "insert": 5, "truncated": 5}
ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\v\f\r"
#: Turns in order on both sides of a cut. Rejoining the order costs two deletions at most, so no cheapest
#: repair changes that many turns.
CALM = 8
#: A turn to align: initial of its role, whether it must go, and what it costs to let it stay.
Turn = tuple[str, bool, int]


def _wanted(left: int) -> str:
    """The role at the place of a target after which ``left - 1`` more follow."""
    return "a" if left % 2 else "u"


def _match(turn: Turn, role: str) -> float:
    initial, must_go, cost = turn
    return math.inf if must_go else cost + (initial != role) * COSTS["rerole"]


def _known_cost(turns: list[Turn]) -> int:
    """Cost of a simple repair: turns with faults go, the others take the roles in order."""
    stay = [initial for initial, must_go, cost in turns if not must_go and not cost]
    if len(stay) % 2:
        stay = stay[:-1]
    wrong = sum(initial != "ua"[k % 2] for k, initial in enumerate(stay))
    return wrong * COSTS["rerole"] + (len(turns) - len(stay)) * COSTS["delete"]


def align(turns: list[Turn], system: bool = True, empty: bool = True) -> tuple[int, str]:
    """Least cost and audit; ``system`` and ``empty`` say whether the target may have or be that."""
    rerole, delete, insert = COSTS["rerole"], COSTS["delete"], COSTS["insert"]
    if not system and all(t == ("ua"[k % 2], False, 0) for k, t in enumerate(turns)) and len(turns) % 2 == 0:
        return 0, "K" * len(turns)
    count, bound = len(turns), _known_cost(turns)
    # tail[k][r]: cost of turns from k on with the last r places of a target. led[k][r]: with a system turn before.
    tail, led = [{} for _ in range(count + 1)], [{} for _ in range(count + 1)]
    for k in range(count, -1, -1):
        low, high = max(0, count - k - bound // delete), count - k + bound // insert + 1
        own, own_led = tail[k], led[k]
        after, after_led = (tail[k + 1], led[k + 1]) if k < count else ({}, {})
        for r in range(low, high + 1):
            best = 0 if k == count and r == 0 else math.inf
            if k < count:
                best = after.get(r, math.inf) + delete
                if r:
                    best = min(best, after.get(r - 1, math.inf) + _match(turns[k], _wanted(r)))
            if r:
                best = min(best, own.get(r - 1, math.inf) + insert)
            own[r] = best
        if system and k < count:
            kept = math.inf if turns[k][0] != "s" or turns[k][1] else turns[k][2]
            for r in range(max(0, low - 1), high):  # the system turn is one more place
                own_led[r] = min(after_led.get(r, math.inf) + delete, after.get(r, math.inf) + kept)
    lengths = [(tail[0][r], r, False) for r in tail[0] if r % 2 == 0 and (r or empty)]
    lengths += [(led[0][r], r, True) for r in led[0] if r % 2 == 0 and r]
    least = min(cost for cost, *_ in lengths)

    def audit(r: int, leading: bool) -> str:
        """The first of the cheapest audits for one target, read off the table from the start."""
        k, edits = 0, []
        while k < count or r:
            table = led if leading else tail
            left = table[k][r]
            if k < count and left == table[k + 1].get(r, math.inf) + delete:
                k, edit = k + 1, "D"
            elif leading:
                k, leading, edit = k + 1, False, "K"
            elif r and left == tail[k].get(r - 1, math.inf) + insert:
                r, edit = r - 1, "I"
            else:
                edit = "K" if turns[k][0] == _wanted(r) else "R"
                k, r = k + 1, r - 1
            edits.append(edit)
        return "".join(edits)

    return int(least), min(audit(r, leading) for cost, r, leading in lengths if cost == least)


def stretches(turns: list[Turn]) -> list[list[Turn]]:
    """The turns, cut in the middle of long runs in which user and assistant take turns without faults."""
    cuts, run = [0], 0
    for k, turn in enumerate(turns):
        fine = turn[0] in ROLES and not turn[1] and not turn[2]
        run = run + 1 if fine and run and turn[0] != turns[k - 1][0] else int(fine)
        middle = k - CALM + 1  # the cut comes before this turn
        if run >= 2 * CALM and turns[middle][0] == "u":
            cuts.append(middle)
    return [turns[a:b] for a, b in zip(cuts, [*cuts[1:], len(turns)], strict=True)]


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """Least cost of a whole conversation, and the audit."""
    first, *rest = stretches(turns)
    found = [align(first, empty=not rest), *(align(part, system=False) for part in rest)]
    return sum(cost for cost, _ in found), "".join(audit for _, audit in found)


def _repaired(rows: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns (role, text) after the edits of ``audit``."""
    left = len(audit) - audit.count("D")  # turns of the result from here on
    out, waiting = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(waiting)
        if edit == "D":
            continue
        out.append({"role": role if edit == "K" else ROLES[_wanted(left)], "text": text})
        left -= 1
    return out


def repair_one(key, numbers: list[int | None], rows: list[tuple[str, str]]) -> dict:
    """Faults, cost, audit and repaired turns of a conversation, whose turns are given in order."""
    faults, turns, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], set()
    for role, text in rows:
        last = text.rstrip(_SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role[:1], fault in ("blank", "duplicate"), COSTS["truncated"] * (fault == "truncated")))
    cost, audit = cheapest_repair(turns)
    known = {n for n in numbers if n is not None}
    pairs = zip(turns, turns[1:], strict=False)
    return {
        "conv_id": key,
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **faults,
        "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in pairs),
        "cost": cost,
        "audit": audit,
        "repaired": _repaired(rows, audit),
    }


def digest(turns: list[dict]) -> str:
    """SHA-256 of ``role:text`` of all turns, joined by line breaks."""
    return hashlib.sha256("\n".join(f"{t['role']}:{t['text']}" for t in turns).encode("utf-8", "surrogatepass")).hexdigest()


def repair(turns: DataFrame) -> DataFrame:
    """A row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its repaired turns.

    Turns are in order of ``turn``, nulls first, and equal ones in order of role and text. A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text stood before) or ``truncated`` (the last character
    ends no sentence). ``gaps`` counts missing turn numbers, ``illegal`` neighbours out of order. A null role
    or text is an empty one; a null conv_id is a conversation too. A task holds one conversation at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    columns = (
        f"conv_id {kind}, {numbers}, audit string, repaired_sha256 string, "
        "repaired array<struct<role: string, text: string>>"
    )
    schema = to_arrow_schema(_parse_datatype_string(columns))

    def run(batches):
        key, numbers, rows = None, [], []

        def finished() -> list[dict]:
            found = repair_one(key, numbers, rows)
            return [found | {"repaired_sha256": digest(found["repaired"])}]

        for batch in batches:
            done = []
            for conversation, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and conversation != key:
                    done += finished()
                    numbers, rows = [], []
                key = conversation
                numbers.append(turn)
                rows.append((role or "", text or ""))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if rows:
            yield pa.RecordBatch.from_pylist(finished(), schema)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, columns)
