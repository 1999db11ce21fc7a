"""Packing token sequences into as few fixed-size training sequences as possible.

Only the histogram of piece lengths decides a packing, and it has at most
``capacity`` entries whatever the corpus size.  So the plan is made from the
histogram, as runs of equal sequences, and tasks then place each piece by its
rank among the pieces of its length.

The plan follows linear grouping: long pieces, sorted, form groups of equal
cardinality and count as long as their group's longest; a few configurations of
these sizes fill the sequences; actual pieces take the places of the rounded
sizes; short pieces go, best fit first, into the room that is left.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns, free_name, stored
from triagelens.llm.byte_bpe import REMEMBERED_UNITS, unit_encoder
from triagelens.session import join_small

GROUPS = 192
# Pieces up to this part of the capacity count as short.
SHORT = 1 / 8


@dataclass
class Run:
    """``count`` equal sequences: for each place its length and the rank of its first piece."""

    count: int
    places: list[tuple[int, int]]
    free: int


def grouped(histogram: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Lengths, longest first, in groups of equal cardinality as (length, count) runs."""
    share = -(-sum(histogram.values()) // groups) if histogram else 1
    out: list[list[tuple[int, int]]] = []
    room = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not room:
                out.append([])
                room = share
            took = min(left, room)
            out[-1].append((length, took))
            left, room = left - took, room - took
    return out


def best_filling(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """The groups that, with the largest one left, fill a sequence best.

    Dynamic programming over the used room; each group counts at most as often
    as it has pieces, and larger sizes are tried first.
    """
    first = next(g for g, n in enumerate(left) if n)
    room = capacity - sizes[first]
    via: list[tuple[int, int] | None] = [None] * (room + 1)
    reached = [True] + [False] * room
    for g in range(first, len(sizes)):
        size, most = sizes[g], left[g] - (g == first)
        if size > room or most < 1:
            continue
        used = [0] * (room + 1)
        for at in range(size, room + 1):
            if not reached[at] and reached[at - size] and used[at - size] < most:
                reached[at], via[at], used[at] = True, (g, at - size), used[at - size] + 1
        if reached[room]:
            break
    at = max(i for i, r in enumerate(reached) if r)
    chosen = [first]
    while at:
        g, at = via[at]
        chosen.append(g)
    return chosen


def take(group: list[tuple[int, int]], times: int, rank: dict[int, int]) -> list[tuple[int, int, int]]:
    """The next pieces of a group as (length, first rank, count), ranks counting on by length."""
    taken = []
    while times:
        length, count = group.pop(0)
        took = min(count, times)
        taken.append((length, rank[length], took))
        rank[length] += took
        times -= took
        if took < count:
            group.insert(0, (length, count - took))
    return taken


def substituted(places: list[list[tuple[int, int, int]]], capacity: int) -> list[Run]:
    """Equal configurations with actual pieces; a new run starts where a length changes."""
    runs = []
    while places[0]:
        count = min(place[0][2] for place in places)
        held = [place[0][:2] for place in places]
        runs.append(Run(count, held, capacity - sum(length for length, _ in held)))
        for place in places:
            length, first, left = place.pop(0)
            if left > count:
                place.insert(0, (length, first + count, left - count))
    return runs


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Run]:
    """Runs of sequences that hold every piece of the histogram once."""
    short = int(capacity * SHORT)
    members = grouped({n: c for n, c in histogram.items() if n > short}, groups)
    sizes = [m[0][0] for m in members]
    left = [sum(c for _, c in m) for m in members]
    rank: dict[int, int] = defaultdict(int)
    runs: list[Run] = []

    while any(left):
        chosen = best_filling(sizes, left, capacity)
        each = {g: chosen.count(g) for g in chosen}
        times = min(left[g] // n for g, n in each.items())
        for g in chosen:
            left[g] -= times
        runs += substituted([take(members[g], times, rank) for g in chosen], capacity)

    by_free: dict[int, list[Run]] = defaultdict(list)
    for run in runs:
        by_free[run.free].append(run)
    for length in sorted((n for n in histogram if n <= short), reverse=True):
        count = histogram[length]
        while count:
            free = next((f for f in range(length, capacity + 1) if by_free[f]), None)
            if free is None:
                run = Run(-(-count // (capacity // length)), [], capacity)
            else:
                run = by_free[free].pop()
            took = min(count, run.count)
            if took < run.count:
                by_free[run.free].append(
                    Run(run.count - took, [(n, r + took) for n, r in run.places], run.free)
                )
            filled = Run(took, [*run.places, (length, rank[length])], run.free - length)
            by_free[filled.free].append(filled)
            rank[length] += took
            count -= took
    return [run for same in by_free.values() for run in same]


def lookup_rows(runs: list[Run], first_sequence: int) -> np.ndarray:
    """Rows (length and first rank as one key, first sequence, offset), by key."""
    rows, sequence = [], first_sequence
    for run in runs:
        offset = 0
        for length, first in run.places:
            rows.append(((length << 44) + first, sequence, offset))
            offset += length
        sequence += run.count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def document_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int,
    text: str = "text",
    with_ids: bool = True,
    remembered: int = REMEMBERED_UNITS,
) -> DataFrame:
    """The token pieces of each document, each ending in ``end_id``.

    Documents over ``capacity`` are cut; the first piece takes the odd rest, the
    others are full.  Adds ``piece``, ``start``, ``length``, ``ids_crc32`` and, on
    request, ``ids``.  Null and empty texts consist of ``end_id`` alone.
    A worker keeps the ids of up to ``remembered`` words, about 250 bytes each.
    """
    piece = [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ] + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids

    def compute(batch):
        all_ids, ends = unit_encoder(tokenizer, remembered).encode_all(batch.column(text), end_id)
        out = []
        for first, last in zip(ends, ends[1:]):
            ids, total = all_ids[first:last], int(last - first)
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            pieces = []
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                row = {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                if with_ids:
                    row["ids"] = ids[a:b].astype(np.int32)
                pieces.append(row)
            out.append(pieces)
        return [out]

    field = T.StructField("pieces", T.ArrayType(T.StructType(piece)))
    new = {f.name for f in piece} | {"pieces", text}
    kept = [c for c in docs.columns if c.lower() not in new]
    return add_columns(docs, [field], compute, keep=kept).select(*kept, F.inline("pieces"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is 1 to ``capacity``.

    Repeated rows are packed as often as they occur.  Ranks come from counts by
    task and length, so no task sees all pieces of a common length.
    """
    part_name, nth_name, before_name = (free_name(name, pieces.columns) for name in ("part", "nth", "before"))
    ranked = T.StructType(
        pieces.schema.fields + [T.StructField(part_name, T.IntegerType()), T.StructField(nth_name, T.LongType())]
    )

    def rank_in_part(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            nth = np.empty(len(lengths), np.int64)
            nth[order] = seen[ordered] + np.arange(len(lengths)) - np.searchsorted(ordered, ordered)
            seen += np.bincount(lengths, minlength=capacity + 1)
            parts = pa.array(np.full(len(lengths), part, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, parts, pa.array(nth)], names=ranked.names)

    rows = stored(pieces.mapInArrow(rank_in_part, ranked), "packing")
    counts = rows.groupBy(part_name, "length").agg(F.count(F.lit(1)).alias("count"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    # Full pieces need no partner; each is a sequence of its own.
    full = histogram.pop(capacity, 0)
    lookup = lookup_rows(plan_packing(histogram, capacity), full)

    earlier = Window.partitionBy("length").orderBy(part_name).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(part_name, "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before_name))

    def place(batch):
        rank = batch.column(nth_name).to_numpy() + batch.column(before_name).to_numpy()
        length = batch.column("length").to_numpy()
        sequence, offset = rank.copy(), np.zeros_like(rank)
        rest = length < capacity
        if rest.any():
            key = (length[rest] << 44) + rank[rest]
            at = np.searchsorted(lookup[:, 0], key, side="right") - 1
            sequence[rest] = lookup[at, 1] + key - lookup[at, 0]
            offset[rest] = lookup[at, 2]
        return [pa.array(sequence), pa.array(offset)]

    return add_columns(
        join_small(rows, before, [part_name, "length"], max_rows=200_000),
        [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())],
        place,
        keep=pieces.columns,
    )
