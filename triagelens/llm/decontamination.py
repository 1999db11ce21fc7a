"""Finding benchmark passages in documents by multi-pattern word search.

The search is Wu and Manber's, over words instead of characters.  A text is
read through windows as long as the patterns.  The block of words at a window's
end says how far the window may move before any pattern could end there; where
it may not move, the block selects the patterns that end so, and each is
compared word by word.
"""

from __future__ import annotations

import string
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns

# ASCII letters, lower-cased, and digits form words, as does every byte of other characters.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_FOLD = bytes(b + 32 * (65 <= b <= 90) if b in _WORD_BYTES else 32 for b in range(256))

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WindowSearch:
    """Shift tables for patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.default), length - end)
            self.ending[words[-self.block :]].append((words, items))

    def occurrences(self, words: list[bytes]):
        """(start, items) of each window of ``words`` that is a pattern."""
        shift, default, length, block = self.shift.get, self.default, self.length, self.block
        end, n = length, len(words)
        while end <= n:
            last = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            step = shift(last, default)
            if not step:
                window = tuple(words[end - length : end])
                for pattern, items in self.ending[last]:
                    if pattern == window:
                        yield end - length, items
                step = 1
            end += step


def searches(items: list[tuple[str, str | None]], window: int) -> list[WindowSearch]:
    """One search per pattern length; an item shorter than a window is one pattern."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length:
            for start in range(len(words) - length + 1):
                patterns[length][tuple(words[start : start + length])].add(item)
    return [WindowSearch(found, length) for length, found in patterns.items()]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans, in order, that cover the same words."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", block_bytes: int = 1 << 20
) -> DataFrame:
    """``docs`` with ``n_words``, the word spans ``hits`` and the sorted ``item_ids`` found.

    ``items`` has ``item_id`` and ``text``.  They are searched in blocks of about
    ``block_bytes`` of text, one after the other over the same rows, so tables in
    memory stay small however many items there are.  Rows without words have no
    hits; items without words occur nowhere; an item without an id counts as "".
    Repeated rows are searched and returned as often as they occur.
    """
    named = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("t")
    ).where("t is not null")
    size = named.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(SPAN)),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
    ]
    spark = docs.sparkSession
    out = docs
    for number in range(max(blocks, 1)):
        rows = [tuple(r) for r in named.where(F.pmod(F.xxhash64("item", "t"), F.lit(max(blocks, 1))) == number).collect()]
        shared = spark.sparkContext.broadcast(rows)
        tables: list[list[WindowSearch]] = []

        def compute(batch, shared=shared, tables=tables, number=number):
            if not tables:
                tables.append(searches(shared.value, window))
            earlier = zip(*(batch.column(c).to_pylist() for c in ("hits", "item_ids"))) if number else None
            counts, hits, found = [], [], []
            for value in batch.column(text):
                words = words_of(value.as_py())
                old_spans, old_items = next(earlier) if earlier else ([], [])
                spans, ids = [(s["start"], s["end"]) for s in old_spans], set(old_items)
                for search in tables[0]:
                    for start, named_items in search.occurrences(words):
                        spans.append((start, start + search.length))
                        ids |= named_items
                counts.append(len(words))
                hits.append([{"start": s, "end": e} for s, e in merged(spans)])
                found.append(sorted(ids))
            return [counts, hits, found]

        out = add_columns(out, fields, compute)
    return out
