"""Text features and phrase scores over many phrases, terms and long texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from triagelens.functions import severity as S
from triagelens.operators import features as FE
from triagelens.operators import labeling as L

REST = {"Issue_Category": "string", "Priority_Level": "string", "Resolution_Time_Hours": "double"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def tickets(spark):
    rows = [("Login failed", "down down up " * 40), ("", None), (None, "up down a bc"), ("Ünï cödé", "x")]
    return spark.createDataFrame(rows, "Ticket_Subject string, Ticket_Description string").withColumn("Ticket_ID", F.lit("T"))


def test_phrases_are_looped_over_not_written_out(spark):
    terms = [(f"word{i:04}", 1.0) for i in range(3000)]
    text = spark.createDataFrame([("word0001 word0002 word2999 other",)], "text string")
    scored = text.select(
        S.keyword_score(F.col("text"), terms).alias("score"),
        S.matched_phrases(F.col("text"), [t for t, _ in terms], 2).alias("found"),
    )
    assert plan_of(scored).lower().count("contains(") <= 2
    assert tuple(scored.first()) == (3.0, ["word0001", "word0002"])


def test_phrases_are_found_in_whole_batches_of_texts(tickets):
    labelled = L.pseudo_labels(tickets.withColumns({c: F.lit(None).cast(t) for c, t in REST.items()}))
    assert "lambda" not in plan_of(labelled).lower()
    phrases = ["", "a", "é", "aba", "bé b", "ab", "zz"]
    for texts in (["xab", "a", "é", "ababa b\u00e9 b", None, "", "aba"], [None], [""], []):
        # The first text is cut off again, and "ab" over two texts is no match.
        rows = pa.array(["ab", *texts], pa.string())[1:]
        found = [list(rows) for rows in S.rows_with_phrases(rows, phrases)]
        assert found == [[i for i, text in enumerate(texts) if p in (text or "")] for p in phrases]


@pytest.mark.parametrize("counted", [1, 50, 200_000])
def test_ngrams_are_counted_before_the_shuffle(tickets, monkeypatch, counted):
    monkeypatch.setattr(FE, "COUNTED_TOKENS", counted)
    documents, times = Counter(), Counter()
    for row in tickets.collect():
        for word in (row["Ticket_Description"] or "").split():
            padded = f" {word} "
            times.update(padded[i : i + n] for n in (3, 4, 5) for i in range(len(padded) - n + 1))
        documents.update({f" {w} "[i : i + n] for w in (row["Ticket_Description"] or "").split()
                          for n in (3, 4, 5) for i in range(len(w) + 3 - n)})
    grams = FE.char_ngrams(tickets)
    assert "Generate" not in plan_of(grams) and "Generate" not in plan_of(FE.word_ngrams(tickets))
    found = {r["term"]: (r["doc_count"], r["term_count"]) for r in grams.where("field = 'description'").collect()}
    assert found == {t: (documents[t], times[t]) for t in times}


def test_vectors_cost_no_pass_over_the_vocabulary_in_the_plan(tickets):
    vocabulary = {"subject": (("login", 2.0),), "description": (("down", 1.0), ("down up", 1.5), ("up", 1.0))}
    vectors = FE.with_feature_array(tickets, F.array(F.lit(7.0)), vocabulary)
    assert "lambda" not in plan_of(vectors)
    first, empty, *_ = [r["features"] for r in vectors.collect()]
    assert first[:2] == [7.0, 1.0] and sum(v * v for v in first[2:]) == pytest.approx(1.0)
    assert empty == [7.0, 0.0, 0.0, 0.0, 0.0]


def test_both_vocabularies_come_from_one_count(tickets):
    terms = FE.tfidf_vocabulary(FE.word_ngrams(tickets), 4)
    assert plan_of(terms).count("MapInArrow") == 1


def test_words_are_runs_of_letters_digits_and_underscores(tickets, monkeypatch):
    monkeypatch.setattr(FE, "PARTED_CHARACTERS", 9)
    texts = ["", "ab", "a b_1 cd", "ünï-cödé 𝒳𝒴z", "x", "ab", "", "٣٤ 漢字! e", " "]
    for shortest in (1, 2):
        words = [re.findall(rf"\w{{{shortest},}}", text) for text in texts]
        assert FE.word_lists(pa.array(["cut", *texts])[1:], shortest).to_pylist() == words
    assert FE.word_lists(pa.array([], pa.string())).to_pylist() == []
    assert "regexp" not in plan_of(FE.word_ngrams(tickets))


def test_one_search_gives_all_signals_of_a_ticket(spark):
    rows = [("Crash", "crashes"), ("data", "loss, not working"), ("", ""), ("ÜBER down", "how to\nescalate: down"), (None, "500 demo")]
    texts = spark.createDataFrame([*rows, ("request", None)], "Ticket_Subject string, Ticket_Description string")
    apart = L.with_keyword_scores(texts).withColumns(L.phrase_columns())
    together = L.with_text_signals(texts)
    names = ["kw_sub", "kw_desc", "kw_total", "text_sev", "matched_urgency", "matched_esc"]
    assert together.select(names).collect() == apart.select(names).collect()
    assert plan_of(together.select(names)).count("lower(") == 2


def test_words_of_one_field_are_counted_alone(tickets):
    alone = FE.word_ngrams(tickets, FE.TEXT_FIELDS[:1])
    assert sorted(alone.collect()) == sorted(FE.word_ngrams(tickets).where("field = 'subject'").collect())
    assert "coalesce(Ticket_Description" not in plan_of(alone)
