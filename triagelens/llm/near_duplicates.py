"""Near-duplicate documents by MinHash over word shingles.

Each document's shingle set gives one-permutation MinHash values: the hash
range is cut into bins, each bin keeps its smallest value, and an empty bin
takes that of a bin found by its own fixed random probes (optimal
densification).  Bands of values make buckets.  In each bucket every document
forms a pair with the bucket's smallest id only, so a bucket of n gives n - 1
candidates, and connected candidates form groups.

Within a group, links are confirmed on whole shingle sets.  Documents with
equal sets are one member.  A group too large for one task is split into cells:
all cells share some members, which connects most of the group, and whoever is
not yet connected then meets all the others, again in cells.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns, column, stored
from triagelens.llm.components import connected_components

BANDS, ROWS = 36, 7
PROBES = 96
CELL = 256
SHARED = 12

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BAND = _RANDOM.integers(0, 2**64, (BANDS, ROWS), np.uint64) | np.uint64(1)
_PROBE = _RANDOM.integers(0, BANDS * ROWS, (BANDS * ROWS, PROBES))
_EDGES = (np.arange(BANDS * ROWS, dtype=np.float64) * (2.0**64 / (BANDS * ROWS))).astype(np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's entropy over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, A-Z lower-cased."""
    codes = np.frombuffer(text.translate(_FOLD), np.uint8)
    if not len(codes):
        return np.zeros(0, np.uint64)
    space = _IS_SPACE[codes]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(12, int(len(codes) - 1).bit_length()))
    values = np.where(space, np.uint64(0), _BYTE[codes] * up[: len(codes)])
    return mixed(np.add.reduceat(values, starts) * down[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct ``size``-word shingles; a shorter text is one."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = mixed(total * _BASE + words[i : i + count])
    return np.unique(total)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty set, one a band."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(np.append(first, len(shingles))) > 0
    source = np.arange(len(filled))
    empty = np.flatnonzero(~filled)
    if len(empty):
        hits = filled[_PROBE[empty]]
        nearest = np.searchsorted(np.flatnonzero(filled), empty) % filled.sum()
        source[empty] = np.where(
            hits.any(1), _PROBE[empty, hits.argmax(1)], np.flatnonzero(filled)[nearest]
        )
    values = shingles[first[source]].reshape(BANDS, ROWS)
    return mixed((mixed(values) * _BAND).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def links_within(sets: list[np.ndarray], percent: int, known: tuple[np.ndarray, np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which links of at least ``percent`` similarity connect.

    Walks from set to set, comparing each with those not reached yet.  With
    ``asked``, compares each set that it marks with all others instead.
    """
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(flat, return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, bool)

    def similar(one: int, codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        own = codes_of[one]
        marked[own] = True
        shared = np.bincount(owner[marked[codes]], minlength=len(sets))
        marked[own] = False
        return np.flatnonzero(100 * shared >= percent * (sizes + sizes[one] - shared))

    codes_of = [codes[a:b] for a, b in zip(starts, starts[1:])]
    links = []
    if known is not None:
        labels, asking = known
        for one in np.flatnonzero(asking):
            others = similar(one, codes, owner)
            for label, first in zip(*np.unique(labels[others], return_index=True)):
                if label != labels[one]:
                    links.append((int(one), int(others[first])))
        return links
    waiting = np.ones(len(sets), bool)
    while waiting.any():
        reached = [int(np.flatnonzero(waiting)[0])]
        waiting[reached[0]] = False
        while reached and waiting.any():
            one = reached.pop()
            left = waiting[owner]
            codes, owner = codes[left], owner[left]
            for other in similar(one, codes, owner):
                if waiting[other]:
                    waiting[other] = False
                    links.append((one, int(other)))
                    reached.append(int(other))
    return links


def _links_of_cells(cells: DataFrame, texts: DataFrame, shingle: int, percent: int, asking: bool) -> DataFrame:
    """Links (``a``, ``b``) inside each cell; ``cells`` has ``cell``, ``node``, ``label`` and ``asks``."""
    # Merged, not broadcast: the members' ids grow with the corpus and stay off the driver.
    texts = cells.hint("merge").join(texts, "node")

    def compare(table: pa.Table) -> pa.Table:
        nodes, labels, asks, sets = [], [], [], []
        seen = set()
        for node, label, ask, text in zip(*(table.column(c).to_pylist() for c in ("node", "label", "asks", "text"))):
            own = shingle_set(text, shingle)
            if len(own) and (node, ask, own[0], len(own)) not in seen:
                seen.add((node, ask, own[0], len(own)))
                nodes.append(node)
                labels.append(label)
                asks.append(ask)
                sets.append(own)
        known = (np.array(labels), np.array(asks)) if asking else None
        links = links_within(sets, percent, known) if len(sets) > 1 else []
        return pa.table(
            {"a": pa.array([nodes[i] for i, _ in links], pa.int64()), "b": pa.array([nodes[i] for _, i in links], pa.int64())}
        )

    return texts.select("cell", "node", "label", "asks", "text").groupBy("cell").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents link if ``percent`` of their joint shingles are common to both;
    ``component_id`` is the smallest id reachable over links, and that document is
    kept.  Texts without words have 0 shingles and link with nothing.  Rows that
    repeat an id are versions of one document.  A row without an id is kept and
    has no component.

    A pair at exactly 80 % shares no bucket once in 5,000 times, one at 85 % once in
    a million; in a larger group others still connect it.
    """
    docs = docs.select(column("doc_id").cast("long").alias("doc_id"), column(text).cast("string").alias("text"))
    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]

    def describe(batch):
        sizes, ids, bands = [], [], []
        for value in batch.column("text"):
            own = shingle_set(value.as_py(), shingle)
            sizes.append(len(own))
            if len(own):
                sums = [mixed(own).sum(dtype=np.uint64), mixed(own ^ _BASE).sum(dtype=np.uint64)]
                ids.append(np.array(sums, np.uint64).tobytes())
                bands.append(band_keys(own).view(np.int64))
            else:
                ids.append(None)
                bands.append(None)
        return [sizes, ids, bands]

    sets = stored(add_columns(docs, fields, describe, keep=["doc_id"]), "near_duplicates")
    named = sets.where("set_id is not null and doc_id is not null")
    # Copies have the same set and so the same bands.
    members = stored(
        named.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "near_duplicates"
    )
    rows = members.select("node", F.explode("bands").alias("bucket"))
    centres = rows.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    candidates = rows.join(centres, "bucket").where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    grouped = connected_components(candidates)
    groups = stored(grouped.union(grouped.select("component", "component").distinct()), "near_duplicates")

    # Only members' texts are compared, so the corpus is shuffled once, whatever the groups' sizes.
    # The ids are hashed, being small beside the texts that meet them, and the texts need no sorting.
    texts = stored(
        docs.select(F.col("doc_id").alias("node"), "text").join(groups.select("node").hint("shuffle_hash"), "node", "left_semi"),
        "near_duplicates",
    )

    # One cell for a group of up to CELL; more cells, sharing some members, for a larger one.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("int").alias("cells"))
    sized = stored(groups.join(sizes, "component"), "near_duplicates")
    draw = F.pmod(F.xxhash64("node"), F.col("cells"))
    is_shared = (F.col("cells") > 1) & (F.pmod(F.xxhash64("node", F.lit("shared")), F.col("cells") * CELL) < SHARED)
    everywhere = F.when(is_shared | (F.col("node") == F.col("component")), F.sequence(F.lit(0), F.col("cells") - 1))
    cells = sized.select(
        "node", "component", F.explode(F.coalesce(everywhere, F.array(draw.cast("int")))).alias("part")
    ).select(F.struct("component", "part").alias("cell"), "node", F.col("node").alias("label"), F.lit(False).alias("asks"))
    links = stored(_links_of_cells(cells, texts, shingle, percent, asking=False), "near_duplicates")

    large = sized.where("cells > 1")
    if not large.isEmpty():
        found = connected_components(links)
        labelled = large.join(found.withColumnRenamed("component", "found"), "node", "left").withColumn(
            "found", F.coalesce("found", "node")
        )
        most = labelled.groupBy("component", "found").count().groupBy("component").agg(
            F.max_by("found", F.struct("count", "found")).alias("main")
        )
        marked = stored(
            labelled.join(most, "component").withColumn("asks", F.col("found") != F.col("main")), "near_duplicates"
        )
        askers = marked.where("asks").groupBy("component").agg(F.ceil(F.count("*") / CELL).cast("int").alias("askers"))
        # Cell (i, j) brings the i-th part of the group and the j-th part of those who ask together.
        both = (
            marked.join(askers, "component")
            .withColumn("i", F.pmod(F.xxhash64("node"), F.col("cells")).cast("int"))
            .withColumn("j", F.pmod(F.xxhash64("node", F.lit("asks")), F.col("askers")).cast("int"))
        )
        answering = both.withColumn("asks", F.lit(False)).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("askers") - 1)))
        asking = both.where("asks").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        pairs = answering.unionByName(asking).select(
            F.struct("component", "i", "j").alias("cell"), "node", F.col("found").alias("label"), "asks"
        )
        links = links.union(_links_of_cells(pairs, texts, shingle, percent, asking=True))

    components = connected_components(links)
    of_set = members.select("set_id", "node").join(components, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sets.join(of_set, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
