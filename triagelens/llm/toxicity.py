"""Toxicity of documents, learnt from document labels and located in sentences.

Multiple-instance learning: only documents carry labels, but each is a bag of
sentences and is toxic if one of them is.  A sentence's chance comes from the
character n-grams of its words by logistic regression; noisy-or combines the
chances, ``1 - prod(1 - p)``, and the document's label trains both together.
"""

from __future__ import annotations

import math
from array import array

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns

REMEMBERED_WORDS = 100_000
# This share of the sentences of clean documents counts as surely clean, and no chance above the other figure does.
CLEAN_SHARE = 0.9999
MOST_CLEAN = 0.1

# Sentence ends become line breaks, other ASCII but letters becomes spaces; lengths stay.
_SENTENCES = bytes(
    10 if b in b".!?\n\r" else b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def sentences_of(text: str | None) -> tuple[bytes, list[bytes]]:
    """The text's bytes and, with the same lengths, its folded sentences."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return raw, raw.translate(_SENTENCES).split(b"\n")


def ngrams_of(word: bytes, size: int = 5) -> list[str]:
    """Stretches of a word with marked ends; a short word is one."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    return [marked[i : i + size] for i in range(max(1, len(marked) - size + 1))]


class SentenceModel:
    """N-gram weights and a bias for one sentence's chance of being toxic.

    Chances up to ``clean_below`` count as 0, as those of a long text's many
    clean sentences would add up otherwise.
    """

    def __init__(self, weights: dict[str, float], bias: float, clean_below: float = 0.0):
        self.weights = weights
        self.bias = bias
        self.clean_below = clean_below
        self.remembered: dict[bytes, float] = {}

    def word_weight(self, word: bytes) -> float:
        found = self.remembered.get(word)
        if found is None:
            found = sum([self.weights.get(gram, 0.0) for gram in ngrams_of(word)])
            if len(self.remembered) < REMEMBERED_WORDS and len(word) < 64:
                self.remembered[word] = found
        return found

    def chances(self, sentences: list[bytes]) -> list[float]:
        out = []
        for sentence in sentences:
            words = set(sentence.split())
            score = self.bias + sum(map(self.word_weight, words))
            chance = 1 / (1 + math.exp(-min(30.0, max(-30.0, score)))) if words else 0.0
            out.append(chance if chance > self.clean_below else 0.0)
        return out


def noisy_or(chances: list[float]) -> float:
    return 1.0 - math.prod([1.0 - p for p in chances])


def fit(
    texts: list[str], toxic: list[int], min_documents: int = 4, rounds: int = 150, rate: float = 0.2, decay: float = 2e-4
) -> SentenceModel:
    """Maximise the documents' likelihood by gradient steps over all of them.

    Only n-grams found in ``min_documents`` toxic documents or more, and there
    significantly more often than elsewhere, get a weight.  Without documents,
    or with one label only, every sentence gets that label.
    """
    number: dict[bytes, int] = {}
    words, sentence_ends, document_ends, labels = array("i"), [0], [0], []
    for text, label in zip(texts, toxic):
        for sentence in sentences_of(text)[1]:
            found = set(sentence.split())
            if found:
                words.extend([number.setdefault(w, len(number)) for w in found])
                sentence_ends.append(len(words))
        if len(sentence_ends) - 1 > document_ends[-1]:
            document_ends.append(len(sentence_ends) - 1)
            labels.append(float(label))
    labels = np.array(labels)
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return SentenceModel({}, -30.0 if not share else 30.0)
    words = np.frombuffer(words, np.int32)
    sentence_of = np.repeat(np.arange(len(sentence_ends) - 1), np.diff(sentence_ends))
    document_of = np.repeat(np.arange(len(labels)), np.diff(document_ends))

    grams: dict[str, int] = {}
    gram_of = [[grams.setdefault(g, len(grams)) for g in ngrams_of(w)] for w in number]
    gram_ends = np.cumsum([0] + [len(g) for g in gram_of])
    gram_of = np.array([g for gs in gram_of for g in gs], np.int32)
    # In how many documents of each kind a word, and through its words an n-gram, stands.
    pairs = np.unique(document_of[sentence_of].astype(np.int64) * len(number) + words)
    of_toxic = labels[pairs // len(number)] > 0
    word_of_gram = np.repeat(np.arange(len(number)), np.diff(gram_ends))
    counts = [
        np.bincount(gram_of, np.bincount(pairs[kind] % len(number), minlength=len(number))[word_of_gram], len(grams))
        for kind in (of_toxic, ~of_toxic)
    ]
    n_toxic, n_clean = labels.sum(), len(labels) - labels.sum()
    expected = (counts[0] + counts[1]) * n_toxic / len(labels)
    telling = (counts[0] >= min_documents) & (
        counts[0] - expected > 4 * np.sqrt(np.maximum(expected * n_clean / len(labels), 0.25))
    )
    names = [g for g, kept in zip(grams, telling) if kept]
    place = np.cumsum(telling) - 1

    # Each sentence's telling n-grams, once for every distinct word that has them.
    of_word = np.bincount(word_of_gram[telling[gram_of]], minlength=len(number))
    gram_of = place[gram_of[telling[gram_of]]]
    lengths = of_word[words]
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    feature = gram_of[np.repeat((np.cumsum(of_word) - of_word)[words], lengths) + within]
    sentence = np.repeat(sentence_of, lengths)

    weights, bias = np.zeros(len(names)), math.log(share / (1 - share)) - 3.0
    m, v = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, rounds + 1):
        score = bias + np.bincount(sentence, weights[feature], len(sentence_ends) - 1)
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        none = np.add.reduceat(np.log1p(-np.minimum(p, 1 - 1e-12)), document_ends[:-1])
        some = np.maximum(-np.expm1(none), 1e-9)
        # Slope of the log-likelihood by sentence score: p (label / P(toxic) - 1).
        slope = p * (labels / some - 1)[document_of] / len(labels)
        gradient = np.append(np.bincount(feature, slope[sentence], len(names)), slope.sum())
        gradient[:-1] -= decay * weights
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    score = bias + np.bincount(sentence, weights[feature], len(sentence_ends) - 1)
    of_clean = 1 / (1 + np.exp(-np.clip(score, -30, 30)))[labels[document_of] == 0]
    return SentenceModel(
        dict(zip(names, weights.tolist())), float(bias), min(MOST_CLEAN, float(np.quantile(of_clean, CLEAN_SHARE)))
    )


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 6_000, max_chars: int = 48_000_000) -> SentenceModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; a document with differing labels
    counts as toxic.  ``max_chars`` bounds the text brought together: longer
    texts beyond that total are passed over.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    room = max(1, max_chars // max_documents)
    rows = texts.where(F.length("text") <= 4 * room).select("text", "toxic").orderBy(F.xxhash64("text")).collect()
    return fit([r["text"] for r in rows], [int(r["toxic"]) for r in rows])


def with_toxicity(docs: DataFrame, model: SentenceModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` and, where it reaches ``threshold``, the ``toxic_sentences``.

    Each sentence reported has at least half the chance of the likeliest one.
    Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias, model.clean_below))
    fields = [
        T.StructField("toxicity", T.DoubleType()),
        T.StructField("toxic_sentences", T.ArrayType(T.StringType())),
    ]

    models: list[SentenceModel] = []

    def compute(batch):
        if not models:
            models.append(SentenceModel(*shared.value))
        own = models[0]
        scores, located = [], []
        for value in batch.column(text):
            raw, sentences = sentences_of(value.as_py())
            chances = own.chances(sentences)
            score = noisy_or(chances)
            scores.append(score)
            found = []
            if score >= threshold:
                at, least = 0, max(chances) / 2
                for sentence, chance in zip(sentences, chances):
                    if chance >= least:
                        found.append(raw[at : at + len(sentence)].decode("utf-8", "replace").strip())
                    at += len(sentence) + 1
            located.append(found)
        return [scores, located]

    return add_columns(docs, fields, compute)
