"""Packs documents into as few fixed-length training sequences as it can.

Method: lengths above 0.45 of a sequence are sorted and cut into groups of equal size, and each
length is rounded up to the largest of its group. For these few sizes, a linear program over the
ways to fill one sequence ("configurations") finds how often to use each; its configurations are
added one by one as a knapsack problem proposes them. Real pieces then take the places of the
rounded ones, and the remaining pieces, longest first, go where they leave the least room.

The plan needs only how many pieces have each length, at most one count per possible length, so the
driver's work does not grow with the corpus. It speaks of runs: so many sequences filled alike. The
pieces of one length are numbered across the cluster and find their place by that number.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.batches import map_texts
from stratum.llm.store import stored
from stratum.llm.tokenize import encoder

#: Groups of long pieces; each becomes one size of the linear program.
GROUPS = 256
#: Pieces up to this share of a sequence are small and fill gaps.
SMALL = 0.45


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True
) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length, ids_crc32 and, if wanted, ids.

    ``part`` and ``number`` count the pieces of each length within a task; :func:`pack` needs them.

    A document is its token ids and ``end_id``. One longer than ``capacity`` is cut into pieces of
    that length, the first of which may be shorter. A null text is an empty one: just ``end_id``.
    Repeated rows are packed as often as they occur.
    """
    end = end_id.to_bytes(4, "little")
    names = ("doc_id", *PIECE) if with_ids else ("doc_id", *PIECE[:-1])
    seen = [0] * (capacity + 1)  # every task gets its own copy

    def each(keys, texts):
        out = {name: [] for name in names}
        encode, task = encoder(tokenizer), TaskContext.get().partitionId()
        for key, text in zip(keys, texts, strict=True):
            ids = encode(text) + end
            total = len(ids) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                part = ids[4 * a : 4 * b]
                row = (key, task, seen[b - a], n, a, b - a, zlib.crc32(part), np.frombuffer(part, "<i4"))
                seen[b - a] += 1
                for name, value in zip(names, row, strict=False):
                    out[name].append(value)
        return out

    columns = "part int, number long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_texts(docs, each, columns)


PIECE = ("part", "number", "piece", "start", "length", "ids_crc32", "ids")


def _best_filling(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size fill one sequence with the greatest total worth."""
    best, took = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        value = best[room - sizes[fits]] + worth[fits]
        k = int(value.argmax())
        best[room], took[room] = max((best[room - 1], -1), (value[k], fits[k]))
    filling, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if took[room] < 0:
            room -= 1
        else:
            filling[took[room]] += 1
            room -= sizes[took[room]]
    return filling


def configurations(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(pieces of each size in a sequence, number of such sequences), rounded down from the optimum."""
    columns = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(columns.T, np.ones(len(sizes)))
        new = _best_filling(sizes, worth, capacity)
        if worth @ new <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(columns, np.column_stack([wanted, new])).T
        steps = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(steps.argmin())] = new
    amounts = np.linalg.solve(columns, wanted.astype(float))
    return [(c.astype(int), int(a + 1e-6)) for c, a in zip(columns.T, amounts, strict=True) if a >= 1]


class _Plan:
    """Runs of equally filled sequences, and where the pieces of each length go."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.open: dict[int, list] = defaultdict(list)  # room left -> (first sequence, how many)
        self.placed: list[tuple] = []  # length, first number, count, first sequence, offset
        self.used: dict[int, int] = defaultdict(int)  # length -> pieces placed

    def new(self, many: int) -> tuple[int, int]:
        self.sequences += many
        return self.sequences - many, many

    def put(self, length: int, first: int, many: int, room: int) -> None:
        """One piece of ``length`` into each of ``many`` sequences with ``room`` left."""
        self.placed.append((length, self.used[length], many, first, self.capacity - room))
        self.used[length] += many

    def fill(self, length: int, many: int) -> None:
        """Best fit: always the sequence with the least sufficient room."""
        while many:
            room = next((r for r in range(length, self.capacity) if self.open[r]), self.capacity)
            each = min(room // length, many)
            wanted = many // each
            first, there = self.open[room].pop() if room < self.capacity else self.new(wanted)
            if there > wanted:
                self.open[room].append((first + wanted, there - wanted))
            n = min(there, wanted)
            for k in range(each):
                self.put(length, first, n, room - k * length)
            self.open[room - each * length].append((first, n))
            many -= n * each


def plan_lengths(counts: dict[int, int], capacity: int = 1024) -> tuple[list[tuple], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences used.

    A place is (length, first number, count, first sequence, offset): the pieces of that length
    numbered from the first one on lie at that offset in consecutive sequences.
    """
    plan = _Plan(capacity)
    left = {n: c for n, c in sorted(counts.items(), reverse=True) if c}
    large = {n: c for n, c in left.items() if n > capacity * SMALL and n < capacity}
    if large:
        share = max(1, -(-sum(large.values()) // GROUPS))
        groups, size = [[]], 0  # of [length, count], longest first
        for length, count in large.items():
            while count:
                if size == share:
                    groups.append([])
                    size = 0
                take = min(count, share - size)
                groups[-1].append([length, take])
                size, count = size + take, count - take
        sizes = np.array([g[0][0] for g in groups])
        wanted = np.array([sum(c for _, c in g) for g in groups])
        same = np.unique(sizes)[::-1]  # groups of one length count as one size
        amounts = np.array([wanted[sizes == s].sum() for s in same])
        members = [[x for g, s in zip(groups, sizes, strict=True) if s == v for x in g] for v in same]
        for filling, many in configurations(same, amounts, capacity):
            places = [k for k, n in enumerate(filling) for _ in range(n)]
            while many:
                if not all(members[k] for k in places):
                    break
                need = {k: places.count(k) for k in places}
                n = min(many, *(members[k][0][1] // need[k] for k in need))
                if n:  # the next pieces of each group have one length each: a run of like sequences
                    taken = [members[k][0][0] for k in places]
                    for k in need:
                        members[k][0][1] -= n * need[k]
                else:  # a length runs out inside a sequence: that one takes pieces of several lengths
                    n, taken = 1, []
                    for k in places:
                        if members[k]:
                            taken.append(members[k][0][0])
                            members[k][0][1] -= 1
                            members[k] = [x for x in members[k] if x[1]]
                first, _ = plan.new(n)
                room = capacity
                for length in taken:
                    plan.put(length, first, n, room)
                    room -= length
                plan.open[room].append((first, n))
                members = [[x for x in m if x[1]] for m in members]
                many -= n
    for length, count in left.items():
        plan.fill(length, count - plan.used[length])
    return plan.placed, plan.sequences


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """The rows of :func:`token_pieces` and their sequence_id and offset; sequences have no gaps.

    An empty table gives an empty one.
    """

    kept = stored(pieces, "pieces")
    per_part = kept.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part")  # a row per task and length
    per_part = per_part.withColumn("before", F.sum("n").over(before) - F.col("n"))
    counts = kept.groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    placed, _ = plan_lengths({r.length: r.n for r in counts.collect()}, capacity)
    placed = np.array(sorted(placed) or np.zeros((0, 5)), "int64").reshape(-1, 5)
    columns, step = [c for c in pieces.columns if c not in ("part", "number")], 1 << 40
    starts = placed[:, 0] * step + placed[:, 1]

    def place(batches):
        for batch in batches:
            length, number, before = (batch.column(c).to_numpy() for c in ("length", "number", "before"))
            number = before + number
            at = np.searchsorted(starts, length * step + number, side="right") - 1
            sequence = placed[at, 3] + number - placed[at, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(placed[at, 4])],
                [*columns, "sequence_id", "offset"],
            )

    joined = kept.join(per_part.drop("n"), ["length", "part"])
    return joined.mapInArrow(place, f"{_ddl(pieces.select(columns))}, sequence_id long, offset long")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
