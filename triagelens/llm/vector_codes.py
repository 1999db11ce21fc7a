"""Vectors as short codes: one byte for each of their parts.

Components become whole numbers first, so codes are the same on every machine.
Each part position has a codebook of at most 64 entries, and a part's code is
the number of its nearest entry.

The nearest entry is found exactly, without measuring all of them.  For every
dimension the entries' coordinates are sorted, and bit masks tell which entries
come before each place.  A radius around a part thus gives one range, and one
mask, per dimension; the entries in all masks are the only ones that can lie
within the radius.  If none does, the radius grows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns, column

SCALE = 256
# Larger components would overflow the sums; only broken vectors hold them.
LARGEST_COMPONENT = 2.0**19
MOST_ENTRIES = 64


@dataclass(frozen=True)
class Codebook:
    """The entries of one part position, with their sorted coordinates and masks."""

    entries: np.ndarray
    coordinates: np.ndarray
    masks: np.ndarray
    radius: int

    @staticmethod
    def of(entries: np.ndarray) -> Codebook:
        order = np.argsort(entries, axis=0, kind="stable")
        bits = np.uint64(1) << order.astype(np.uint64)
        masks = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        apart = gaps[gaps > 0]
        return Codebook(
            entries=entries,
            coordinates=np.take_along_axis(entries, order, axis=0),
            masks=masks,
            radius=int(np.sqrt(np.median(apart))) // 2 + 1 if len(apart) else 1,
        )

    def _within(self, parts: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and entry numbers of all entries within ``radius`` in every dimension."""
        candidates = np.full(len(parts), np.iinfo(np.uint64).max, np.uint64)
        for d, (sorted_d, masks_d) in enumerate(zip(self.coordinates.T, self.masks.T)):
            first = np.searchsorted(sorted_d, parts[:, d] - radius, side="left")
            last = np.searchsorted(sorted_d, parts[:, d] + radius, side="right")
            candidates &= masks_d[last] ^ masks_d[first]
        bits = np.unpackbits(candidates.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return np.nonzero(bits)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the lower number if two are as near, and the squared distance."""
        number = np.zeros(len(parts), np.int64)
        distance = np.full(len(parts), -1, np.int64)
        rows, radius = np.arange(len(parts)), np.full(len(parts), self.radius, np.int64)
        while len(rows):
            at, entry = self._within(parts[rows], radius)
            apart = ((parts[rows[at]] - self.entries[entry]) ** 2).sum(1)
            order = np.lexsort((entry, apart, at))
            found, first = np.unique(at[order], return_index=True)
            best = order[first]
            number[rows[found]], distance[rows[found]] = entry[best], apart[best]
            # An entry outside the box may be nearer than one that lies in a corner of it.
            so_far = distance[rows]
            unsure = (so_far < 0) | (so_far > radius**2)
            radius = np.where(so_far < 0, 2 * radius, np.sqrt(np.abs(so_far)).astype(np.int64) + 1)[unsure]
            rows = rows[unsure]
        return number, distance


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` components, all of them finite numbers."""
    c = column(vector)
    finite = F.forall(c, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST_COMPONENT), F.lit(False)))
    return F.coalesce((F.size(c) == dimensions) & finite, F.lit(False))


def _whole_numbers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, dimensions)


def _dimensions(vectors: DataFrame, vector: str) -> int:
    sizes = vectors.where(column(vector).isNotNull()).groupBy(F.size(column(vector)).alias("size")).count()
    commonest = sizes.where("size > 0").orderBy(F.desc("count"), "size").first()
    return commonest["size"] if commonest else 0


def fit_codebooks(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16, rounds: int = 2
) -> list[Codebook]:
    """One codebook for each of ``parts`` equal, consecutive parts of a vector.

    Codebooks start as the parts of the 64 vectors with the smallest ids.  In
    each round all vectors' parts go to their nearest entries, and an entry
    becomes the mean of its parts, rounded down; one without parts stays.

    Vectors are of the commonest length, which ``parts`` must divide; others
    count as unusable, as do those with null, non-finite or huge components.
    Without a usable vector there are no codebooks.
    """
    dimensions = _dimensions(vectors, vector)
    if dimensions % parts:
        raise ValueError(f"vectors of {dimensions} components have no {parts} equal parts")
    kept = vectors.where(usable(vector, dimensions)).select(
        column(vec_id).alias("id"), column(vector).cast("array<double>").alias("vector")
    )
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(MOST_ENTRIES).toArrow()
    if not first.num_rows:
        return []
    start = _whole_numbers(first.column("vector").combine_chunks(), dimensions)
    width = dimensions // parts
    books = [Codebook.of(entries) for entries in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        sums = _entry_sums(kept.select("vector"), books).groupBy("part", "entry", "place").agg(
            F.sum("total").alias("total"), F.sum("rows").alias("rows")
        )
        entries = np.stack([b.entries for b in books])
        # One row for each component of each entry, however many vectors there are.
        for row in sums.collect():
            entries[row["part"], row["entry"], row["place"]] = row["total"] // row["rows"]
        books = [Codebook.of(e) for e in entries.reshape(parts, -1, width)]
    return books


def _entry_sums(vectors: DataFrame, books: list[Codebook]) -> DataFrame:
    """Per task the sum and number of the parts nearest to each entry, by component."""
    shape = (len(books), *books[0].entries.shape)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            whole = _whole_numbers(batch.column("vector"), shape[0] * shape[2])
            for part, (book, values) in enumerate(zip(books, np.split(whole, shape[0], axis=1))):
                nearest = book.nearest(values)[0]
                np.add.at(totals[part], nearest, values)
                np.add.at(rows[part], nearest, 1)
        part, entry, place = np.nonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.astype(np.int64)) for a in (part, entry, place, totals[rows > 0], rows[rows > 0])],
            names=["part", "entry", "place", "total", "rows"],
        )

    return vectors.mapInArrow(run, "part long, entry long, place long, total long, rows long")


def with_codes(vectors: DataFrame, books: list[Codebook], vector: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with their ``code`` and its ``error``.

    The code has one byte for each part.  The error is the squared distance
    between the vector and the entries that its code names, in units of 1/256.
    Without codebooks no row is usable.
    """
    fields = [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    dimensions = sum(b.entries.shape[1] for b in books)

    def compute(batch: pa.RecordBatch) -> list:
        whole = _whole_numbers(batch.column(vector), dimensions)
        found = [b.nearest(values) for b, values in zip(books, np.split(whole, len(books), axis=1))]
        codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
        return [[c.tobytes() for c in codes], sum(distance for _, distance in found)]

    known = vectors.where(usable(vector, dimensions)) if books else vectors.where(F.lit(False))
    return add_columns(known, fields, compute)


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all entries' components, by part, entry and place, as comma-joined numbers."""
    numbers = ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
    return hashlib.sha256(numbers.encode()).hexdigest()
