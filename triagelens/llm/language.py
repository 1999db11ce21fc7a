"""Language identification by known words, backing off to character n-grams.

A word seen in training scores by its log frequency in each language.  An
unseen word scores by its longest character n-grams that training has seen,
then by shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.llm.batches import ROWS_AT_ONCE, add_columns, release_memory, start_operator, stored
from triagelens.session import join_small

UNDETERMINED = "und"
LONGEST_NGRAM = 4
REMEMBERED_WORDS = 100_000

# ASCII but letters separates words; other characters are kept and do no harm.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_LETTER_LIKE = re.compile(r"[^\W\d_]")


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTER_LIKE.finditer(text or ""))


def words_of(text: str | None) -> list[str]:
    folded = (text or "").lower().encode("utf-8", "replace").translate(_FOLD)
    return folded.decode().split()


def ngrams_of(word: str, n: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies, by language, of words (``" word"``) and of n-grams."""

    def __init__(self, languages: list[str], counts: dict[str, list[int]]):
        self.languages = languages
        entries = np.array(list(counts.values()), float).reshape(len(counts), max(len(languages), 1))
        kinds = np.array([0 if gram[0] == " " else len(gram) for gram in counts])
        logs = np.zeros_like(entries)
        for kind in set(kinds.tolist()):
            same = kinds == kind
            total = entries[same].sum(0) + 0.5 * same.sum()
            logs[same] = np.log((entries[same] + 0.5) / total)
        # Only differences between languages count.
        self.scores = (logs - logs.mean(1, keepdims=True)).astype(np.float32)
        self.place = {gram: i for i, gram in enumerate(counts)}
        self.remembered: dict[str, int] = {}
        self.remembered_scores = np.zeros((0, len(languages)), np.float32)

    def word_score(self, word: str) -> np.ndarray:
        known = self.place.get(" " + word)
        if known is not None:
            return self.scores[known]
        for n in range(LONGEST_NGRAM, 0, -1):
            seen = [self.place[g] for g in ngrams_of(word, n) if g in self.place]
            if seen:
                return self.scores[seen].mean(0)
        return np.zeros(len(self.languages), np.float32)

    def total_score(self, words: list[str]) -> np.ndarray:
        """The words' scores together; those of new words are remembered while there is room."""
        new = [w for w in set(words) if w not in self.remembered]
        total = np.zeros(len(self.languages))
        if new:
            room = max(0, REMEMBERED_WORDS - len(self.remembered))
            new.sort(key=len)
            if len(self.remembered_scores) < min(REMEMBERED_WORDS, len(self.remembered) + len(new)):
                grown = np.zeros((min(REMEMBERED_WORDS, 2 * len(self.remembered) + len(new)), len(self.languages)), np.float32)
                grown[: len(self.remembered_scores)] = self.remembered_scores
                self.remembered_scores = grown
            for word in new[:room]:
                self.remembered_scores[len(self.remembered)] = self.word_score(word)
                self.remembered[word] = len(self.remembered)
            if new[room:]:
                times = Counter(words)
                for word in new[room:]:
                    total += times[word] * self.word_score(word)
        places = [self.remembered[w] for w in words if w in self.remembered]
        return total + self.remembered_scores[places].sum(0, dtype=float) if places else total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share; ties go to the first in order."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        total = self.total_score(words_of(text))
        share = np.exp(total - total.max())
        share /= share.sum()
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def train(docs: DataFrame, max_documents: int = 8_000, max_entries: int = 100_000, min_count: int = 3) -> LanguageModel:
    """Count words and n-grams by language over at most about ``max_documents`` documents of each.

    Documents are drawn by a hash of id and text.  The model keeps about the
    ``max_entries`` commonest entries of each language among those found
    ``min_count`` times or more in all, so a rare language is learnt as well as a
    common one.  Rows without a language or text teach nothing.
    """
    labelled = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), "doc_id", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    drawn = join_small(labelled, sizes, "lang", "inner").where(draw * F.col("documents") < 1_000_000 * max_documents)
    schema = "lang string, gram string, n long"

    def count(batches):
        import pyarrow as pa

        start_operator("language counts")
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            by_language: dict[str, Counter] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_language.setdefault(lang, Counter()).update(words_of(text))
            for lang, words in by_language.items():
                grams = Counter()
                for word, n in words.items():
                    grams[" " + word] += n
                    if len(word) < 64:
                        for size in range(1, LONGEST_NGRAM + 1):
                            for gram in ngrams_of(word, size):
                                grams[gram] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(list(grams)), pa.array(list(grams.values()), pa.int64())],
                    names=["lang", "gram", "n"],
                )
        release_memory()

    counts = drawn.select("lang", "text").mapInArrow(count, schema).groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    by_gram = counts.groupBy("gram").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")
    )
    found = stored(by_gram.where(F.col("total") >= min_count), "language")

    # Per language, the count from which entries are kept, and the share kept of those with just that count.
    levels = found.select(F.explode("by").alias("lang", "n")).groupBy("lang", "n").agg(F.count("*").alias("entries"))
    kept: dict[str, int] = {}
    least: dict[str, tuple[int, float]] = {}
    for row in levels.orderBy("lang", F.desc("n")).toLocalIterator():
        room = max_entries - kept.get(row["lang"], 0)
        if room > 0:
            least[row["lang"]] = row["n"], min(1.0, room / row["entries"])
            kept[row["lang"]] = kept.get(row["lang"], 0) + row["entries"]
    languages = sorted(least)
    if not languages:
        return LanguageModel([], {})
    limits = docs.sparkSession.createDataFrame([(least,)], "least map<string, struct<n: long, share: double>>")

    def is_common(lang, n):
        limit = F.col("least")[lang]
        drawn_gram = F.pmod(F.xxhash64("gram"), F.lit(1_000_000)) < 1_000_000 * limit["share"]
        return (n > limit["n"]) | ((n == limit["n"]) & drawn_gram)

    common = found.crossJoin(F.broadcast(limits)).where(F.size(F.map_filter("by", is_common)) > 0)
    entries = common.select("gram", "by").toLocalIterator()
    return LanguageModel(languages, {r["gram"]: [r["by"].get(lang, 0) for lang in languages] for r in entries})


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``lang_score``, 0 to 1.

    Null texts and texts without a letter get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]

    def compute(batch):
        own = shared.value
        return [list(x) for x in zip(*[own.predict(value.as_py()) for value in batch.column(text)])]

    return add_columns(docs, fields, compute)
