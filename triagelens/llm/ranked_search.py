"""The best documents for many search items at once, ranked by shared terms.

Items share many of their terms, so what a document scores for a shared set of
terms is added up once and used by every item that holds the set:

1. terms found in exactly the same items form one leaf;
2. pairs of neighbouring leaves that several items have in common become a
   node, pairs of such nodes become further nodes, and so on;
3. for each document the leaves are filled from its term counts, then the nodes
   from their two parts, and an item's score is the sum of the few nodes left.

All scores are whole numbers, so they do not depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagelens.llm.batches import stored

# Items handled in one pass over the documents, by their texts' characters.
BLOCK_CHARACTERS = 2_000_000
# Accumulators that a task holds at a time: nodes times documents.
CELLS_AT_ONCE = 4_000_000
# How strongly a document's length lowers its scores, in percent.
LENGTH_SHARE = 25
NO_ID = np.iinfo(np.int64).max

# Every byte that ends a term becomes a space, and A-Z becomes a-z.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other script's characters, only A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


@dataclass(frozen=True)
class SharedTerms:
    """How the items' scores are put together from shared sets of terms.

    ``leaves`` lists, for each term number, the leaves that its score goes to:
    one for each time that some item repeats it.  ``levels`` holds the nodes made
    in each pass, as two arrays with the numbers of their parts.  An item's
    score is the sum of the nodes in its row of ``items``.
    """

    vocabulary: dict[bytes, int]
    leaves: list[list[int]]
    n_leaves: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    items: list[list[int]]

    @staticmethod
    def of(items: list[list[bytes]]) -> SharedTerms:
        holders = defaultdict(list)
        for item, words in enumerate(items):
            seen = Counter()
            for word in words:
                seen[word] += 1
                holders[word, seen[word]].append(item)
        vocabulary, leaves, leaf_of = {}, [], {}
        for (word, _), holding in holders.items():
            leaf = leaf_of.setdefault(tuple(holding), len(leaf_of))
            if word not in vocabulary:
                vocabulary[word] = len(vocabulary)
                leaves.append([])
            leaves[vocabulary[word]].append(leaf)
        rows = [[] for _ in items]
        # Widely shared leaves come first in every item, so that common sets stand side by side.
        for holding, leaf in sorted(leaf_of.items(), key=lambda kv: (-len(kv[0]), kv[1])):
            for item in holding:
                rows[item].append(leaf)
        n_nodes, levels = len(leaf_of), []
        while True:
            pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
            made = {}
            for at, row in enumerate(rows):
                left, rows[at] = 0, []
                while left < len(row):
                    pair = tuple(row[left : left + 2])
                    common = pairs[pair] > 1
                    rows[at].append(made.setdefault(pair, n_nodes + len(made)) if common else row[left])
                    left += 2 if common else 1
            if not made:
                break
            first, second = zip(*made)
            levels.append((np.array(first), np.array(second)))
            n_nodes += len(made)
        return SharedTerms(vocabulary, leaves, len(leaf_of), levels, rows)

    @property
    def n_nodes(self) -> int:
        return self.n_leaves + sum(len(first) for first, _ in self.levels)

    def scores(self, doc: np.ndarray, term: np.ndarray, score: np.ndarray, n_docs: int) -> np.ndarray:
        """Every item's score for each of ``n_docs`` documents, from scores of single terms."""
        sizes = np.array([len(x) for x in self.leaves])
        starts = np.cumsum(sizes) - sizes
        flat = np.array([leaf for x in self.leaves for leaf in x])
        times = sizes[term]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        nodes = np.zeros((self.n_nodes, n_docs), np.int64)
        np.add.at(nodes, (flat[np.repeat(starts[term], times) + nth], np.repeat(doc, times)), np.repeat(score, times))
        at = self.n_leaves
        for first, second in self.levels:
            np.add(nodes[first], nodes[second], out=nodes[at : at + len(first)])
            at += len(first)
        return np.stack([nodes[row].sum(0) for row in self.items])


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and how often it holds each term of ``vocabulary``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms(text.as_py() or b"")
                known = [(vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary]
                lengths.append(len(words))
                found.extend(t for t, _ in known)
                counts.extend(n for _, n in known)
                ends.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts, pa.int32())),
                ],
                names=["doc_id", "n_terms", "terms", "counts"],
            )

    return docs.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class _Best:
    """The ``most`` best documents of each item among those seen so far."""

    def __init__(self, most: int, n_items: int):
        self.most = most
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(n_items, np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        item, doc = np.nonzero(scores >= self.least[:, None])
        joined = [
            np.concatenate(pair)
            for pair in ((self.item, item), (self.doc, doc_ids[doc]), (self.score, scores[item, doc]))
        ]
        order = np.lexsort((joined[1], -joined[2], joined[0]))
        item, doc, score = (a[order] for a in joined)
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.most - 1
        self.least[item[last]] = score[last]
        self.item, self.doc, self.score = (a[place < self.most] for a in (item, doc, score))


def _best_per_task(counted: DataFrame, shared: SharedTerms, weights: np.ndarray, n: int, total: int, most: int):
    """Each task's best documents of each item, as ``item, doc_id, score``."""
    at_once = max(1, CELLS_AT_ONCE // max(1, shared.n_nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(most, len(shared.items))
        for batch in (b.slice(at, at_once) for b in batches for at in range(0, b.num_rows, at_once)):
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            sizes = batch.column("terms").value_lengths().to_numpy()
            term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            # Python's whole numbers, as these products can exceed 64 bits on large corpora.
            lengths = [100 - LENGTH_SHARE + LENGTH_SHARE * x * n // total for x in batch.column("n_terms").to_pylist()]
            doc = np.repeat(np.arange(len(ids)), sizes)
            score = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * np.array(lengths, np.int64)[doc]))
            best.add(shared.scores(doc, term, score, len(ids)), ids)
        doc_ids = pa.array(best.doc, mask=best.doc == NO_ID)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.item), doc_ids, pa.array(best.score)], names=["item", "doc_id", "score"]
        )

    return counted.where("size(terms) > 0").mapInArrow(run, "item long, doc_id long, score long")


def _search_block(docs: DataFrame, items: pa.Table, most: int) -> DataFrame:
    spark = docs.sparkSession
    texts = items.column("texts").to_pylist()
    shared = SharedTerms.of([terms(" ".join(t for t in several if t).encode()) for several in texts])
    counted = stored(_term_counts(docs, shared.vocabulary), "term_counts")
    corpus = counted.agg(F.count_if(F.col("n_terms") > 0).alias("n"), F.sum("n_terms").alias("total")).first()
    n, total = corpus["n"], corpus["total"] or 1
    # At most one row for each term of the block.
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(shared.vocabulary), np.int64)
    for term, df in zip(*(holding.column(c).to_pylist() for c in ("term", "count"))):
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    found = _best_per_task(counted, shared, weights, n, total, most)
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # First within shares of the documents, so that no task ranks what all others found.
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["item"]):
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        found = ranked.where(F.col("rank") <= most)
    names = spark.createDataFrame(
        pa.table({"item": pa.array(range(items.num_rows), pa.int64()), "item_id": items.column("item_id")})
    )
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id, rank, doc_id, score``.

    A term's weight falls with the number of documents that hold it, and its
    score grows with its count in a document, less so in long ones.  Only scores
    above 0 are ranked, equal ones by ``doc_id``; documents without an id come
    last among equals.  Repeated documents are ranked each.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``, ``items`` needs
    ``item_id`` and ``text``; other columns are ignored.  A null text is empty.
    Equal item rows count once, and different texts of one id form one item.
    Many items are searched in blocks, each with its own pass over the documents.
    """
    rows = items.select("item_id", "text").distinct()
    characters = rows.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    n_blocks = characters // BLOCK_CHARACTERS + 1
    whole = rows.groupBy("item_id").agg(F.array_sort(F.collect_list("text")).alias("texts"))
    corpus = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(n_blocks):
        part = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).orderBy("item_id").toArrow()
        if part.num_rows:
            best = _search_block(corpus, part, most)
            found = found.unionByName(stored(best, "ranked_documents") if n_blocks > 1 else best)
    return found
