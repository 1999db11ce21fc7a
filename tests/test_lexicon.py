"""Phrase impact against relabelling without the phrase, and word borders against a plain search."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
import regex
from conftest import data_root
from pyspark.sql import functions as F

from triagelens.operators import labeling as L
from triagelens.operators.lexicon import phrase_impact
from triagelens.plans import jobs
from triagelens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(spark):
    source = os.path.join(data_root(), "odd")
    labelled, medians, cfg = jobs.labelled_history(spark, source)
    labelled = labelled.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    baselines = medians.select("Issue_Category", F.col("median_hours").alias("baseline_hours"))
    impact = {r["phrase"]: r for r in jobs.lexicon_phrase_impact(spark, source).collect()}
    return labelled, baselines, cfg, impact


def test_laws_hold_for_every_phrase(spark, odd):
    impact = odd[3]
    assert len(impact) == read_table(spark, os.path.join(data_root(), "odd"), "severity_lexicon").count()
    for row in impact.values():
        assert row["label_changes"] <= row["severity_changes"] <= row["tickets"] >= row["inside_word_only"]
        assert row["kind"] != "escalation" or row["severity_changes"] == 0
    assert sum(r["label_changes"] for r in impact.values()) > 0


@pytest.mark.parametrize("phrase", ("crash", "outage", "how to"))
def test_changes_equal_labelling_without_the_phrase(odd, phrase):
    labelled, baselines, cfg, impact = odd
    lists = {kind: tuple(p for p in getattr(cfg.lexicon, kind) if p != phrase) for kind in ("urgency", "trivial")}
    tickets = labelled.drop(*L.LABEL_COLUMNS)
    again = L.pseudo_labels(tickets, replace(cfg, lexicon=replace(cfg.lexicon, **lists)), baselines)
    pairs = labelled.alias("a").join(again.alias("b"), "row")
    changes = pairs.agg(*[F.count_if(F.col(f"a.{c}") != F.col(f"b.{c}")) for c in ("text_sev", "mismatch_label")]).first()
    assert (impact[phrase]["severity_changes"], impact[phrase]["label_changes"]) == tuple(changes)


def test_hits_and_word_borders_equal_a_plain_search(odd):
    labelled, _, _, impact = odd
    texts = [
        [(t or "").lower() for t in row] for row in labelled.select("Ticket_Subject", "Ticket_Description").collect()
    ]
    for phrase, row in impact.items():
        hit = [pair for pair in texts if any(phrase in t for t in pair)]
        alone = regex.compile(rf"(?<![\p{{L}}\p{{Nd}}_]){regex.escape(phrase)}(?![\p{{L}}\p{{Nd}}_])")
        inside = [pair for pair in hit if not any(alone.search(t) for t in pair)]
        assert (row["tickets"], row["inside_word_only"]) == (len(hit), len(inside)), phrase


def test_borders_of_any_script_and_odd_phrases(spark, odd):
    cfg = odd[2]
    # Made-up tickets and phrases.
    texts = ["Download", "éDOWN", "down_", "9down", "down", "update down", "a.b", "axb", r"c\Ed", None]
    tickets = spark.createDataFrame(
        [(f"T{i}", t, None, "Low", "x", 1.0) for i, t in enumerate(texts)],
        "Ticket_ID string, Ticket_Subject string, Ticket_Description string, Priority_Level string,"
        " Issue_Category string, Resolution_Time_Hours double",
    )
    lexicon = spark.createDataFrame(
        [(1, "escalation", "down", 0.0), (2, "escalation", "a.b", 0.0), (3, "escalation", r"c\ed", 0.0), (4, "escalation", "none", 0.0)],
        "term_id int, kind string, phrase string, weight double",
    )
    found = phrase_impact(L.pseudo_labels(tickets, cfg), lexicon, cfg).orderBy("term_id").collect()
    assert [(r["tickets"], r["inside_word_only"]) for r in found] == [(6, 4), (1, 0), (1, 0), (0, 0)]
