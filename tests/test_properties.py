"""Properties of jobs whose exact output is open: checked against brute force
on small rows the tests build, odd rows included."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from conftest import data_root
from pyspark.sql import functions as F
from pyspark.sql import types as T
from triagelens.functions.text import with_term_frequencies, with_word_terms
from triagelens.plans import jobs
from triagelens.sources import exports as X
from triagelens.sources.tables import read_table
from triagelens.streaming import arrivals as ST

STRINGS = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("text", T.StringType())])


def test_csv_round_trip_keeps_every_string(spark, tmp_path):
    # Made-up awkward values: null, empty, spaces, quotes, separators, line breaks.
    rows = [
        (1, None),
        (2, ""),
        (3, "  padded  "),
        (4, 'say "hi", then leave'),
        (5, "line one\nline two"),
        (6, "comma, semicolon; tab\tend"),
        (7, '""'),
        (8, "ünïcödé ✓"),
    ]
    df = spark.createDataFrame(rows, STRINGS).repartition(3)
    path = str(tmp_path / "export")
    X.write_csv(df, path)
    back = X.read_csv(spark, path, STRINGS)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_term_frequencies_match_brute_force(spark):
    texts = [
        (1, "Server down, server DOWN again"),
        (2, None),
        (3, ""),
        (4, "a b c"),
        (5, "crash crash crash"),
        (6, "login_failed 500 500"),
    ]
    df = spark.createDataFrame(texts, STRINGS)
    df = with_word_terms(df, "text", "terms")
    df = with_term_frequencies(df, "terms", "tfs")
    got = {r["id"]: {x["term"]: x["tf"] for x in r["tfs"]} for r in df.collect()}
    import re

    for i, text in texts:
        tokens = re.findall(r"[^\W]{2,}", (text or "").lower())
        terms = tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
        assert got[i] == dict(Counter(terms)), i


def _split_rows(spark, partitions):
    # A hot group: 300 identical copies, plus 97 distinct rows, two classes.
    rows = [("HOT", 1, "same text")] * 300 + [(f"T{i}", i % 2, f"text {i}") for i in range(97)]
    schema = "Ticket_ID string, mismatch_label int, Ticket_Subject string"
    return spark.createDataFrame(rows, schema).repartition(partitions)


def _vectors(spark):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(40, 3)).round(3).tolist()
    pts += [pts[0]] * 3  # copies of one vector
    rows = [(f"V{i:03d}", "c", [float(x) for x in p]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "Ticket_ID string, cell string, vec array<double>"), pts


def test_ticket_csv_scan_types_and_rejects(spark, tmp_path):
    # Made-up tickets: one clean, one with missing markers, one unreadable score.
    path = tmp_path / "tickets.csv"
    header = "Ticket_ID,Ticket_Subject,Ticket_Description,Issue_Category,Priority_Level,Ticket_Channel," \
             "Resolution_Time_Hours,Satisfaction_Score,Customer_Email,Customer_Name,Submission_Date,Assigned_Agent"
    path.write_text(
        header + "\n"
        ' TKT-1 ,"Down, again","line one\nline two",Billing,High,Email,1.5e1,4.0,a@example.com,Ann,03/07/2025,A-1\n'
        "TKT-2,N/A,,null,Low,Chat,  NA ,,b@example.com,Bo,2025-1-2,A-2\n"
        "TKT-3,x,y,Billing,Low,Chat,3,five,c@example.com,Cy,2025-01-02,A-3\n",
        encoding="utf-8",
    )
    from triagelens.operators.uploads import read_ticket_csv

    rows = {r["Ticket_ID"]: r for r in read_ticket_csv(spark, str(path)).collect()}
    one, two, three = rows["TKT-1"], rows["TKT-2"], rows["TKT-3"]
    assert one["reject_reason"] is None and one["Resolution_Time_Hours"] == 15.0 and one["Satisfaction_Score"] == 4
    assert one["Ticket_Description"] == "line one\nline two" and str(one["Submission_Date"]) == "2025-03-07"
    assert two["reject_reason"] is None and two["Ticket_Subject"] is None and two["Issue_Category"] is None
    assert two["Resolution_Time_Hours"] is None and str(two["Submission_Date"]) == "2025-01-02"
    assert three["reject_reason"] == "unreadable Satisfaction_Score"


def test_ticket_store_keeps_latest_version_and_is_idempotent(spark):
    import os

    from conftest import data_root

    from triagelens.operators import uploads as U
    from triagelens.plans import jobs
    from triagelens.sources.tables import read_table

    source = os.path.join(data_root(), "odd")
    first = jobs.labelled_ticket_upsert(spark, source)
    got = sorted((r["Ticket_ID"], r["upload_id"], r["line_no"]) for r in first.collect())
    rerun = jobs.labelled_ticket_upsert(spark, source)
    again = sorted((r["Ticket_ID"], r["upload_id"], r["line_no"]) for r in rerun.collect())
    assert got == again
    latest: dict = {}
    for r in U.accepted(U.conform(read_table(spark, source, "ticket_uploads"))).collect():
        version = (r["uploaded_at"], r["upload_id"], r["line_no"])
        if r["Ticket_ID"] not in latest or version > latest[r["Ticket_ID"]]:
            latest[r["Ticket_ID"]] = version
    assert got == sorted((k, v[1], v[2]) for k, v in latest.items())


def test_streamed_hourly_flags_equal_batch(spark):
    import os

    from conftest import data_root

    from triagelens.operators import labeling as L
    from triagelens.plans import jobs
    from triagelens.sources.tables import load_config, read_table
    from triagelens.streaming import arrivals as ST

    source = os.path.join(data_root(), "odd")
    streamed = sorted(map(tuple, jobs.arrival_hourly_flags(spark, source).collect()))
    cfg = load_config(spark, source)
    kept = ST.first_received(read_table(spark, source, "ticket_arrivals"))
    batch = ST.hourly_counts(L.pseudo_labels(kept, cfg, jobs.history_baselines(spark, source, cfg)))
    want = batch.select("window_start", "submissions", "flagged", "hidden_crises", "false_alarms").collect()
    assert streamed == sorted(map(tuple, want))


def test_ticket_csv_finds_fields_by_header(spark, tmp_path):
    # Made-up tickets: columns in another order, a missing, a repeated and an unknown one, an empty file.
    (tmp_path / "7.csv").write_text('Assigned_Agent,Ticket_ID,Ticket_Subject\r\nA-1,TKT-1," a ""b"", c"\r\n', "utf-8")
    (tmp_path / "8.csv").write_text("\ufeffTicket_Subject,Extra,Ticket_ID,Ticket_ID\nx,e,TKT-2,no\ny,e,,no\n", "utf-8")
    (tmp_path / "9.csv").write_text("", "utf-8")
    from triagelens.operators.uploads import read_ticket_csv

    found = read_ticket_csv(spark, str(tmp_path))
    got = {tuple(r) for r in found.select("upload_id", "Ticket_ID", "Ticket_Subject", "Assigned_Agent", "reject_reason").collect()}
    assert got == {
        (7, "TKT-1", ' a "b", c', "A-1", None), (8, "TKT-2", "x", None, None), (8, None, "y", None, "missing Ticket_ID"),
    }


@pytest.mark.parametrize("stop_after_write", (False, True))
def test_stream_goes_on_after_a_stop(spark, tmp_path, monkeypatch, stop_after_write):
    arrivals = read_table(spark, os.path.join(data_root(), "odd"), "ticket_arrivals")
    folder, root = str(tmp_path / "arrivals"), str(tmp_path / "stream")
    # Copies of a ticket end up in different files, later receipts often first.
    arrivals.repartitionByRange(5, F.desc("received_at")).write.parquet(folder)
    write, calls = X.write_table, []

    def stopped(df, path):
        calls.append(path)
        if len(calls) != 3:
            return write(df, path)
        if stop_after_write:
            write(df, path)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(X, "write_table", stopped)
    with pytest.raises(Exception, match="stopped on purpose"):
        ST.keep_first_received(spark, folder, root, files_per_trigger=1)
    kept = ST.keep_first_received(spark, folder, root, files_per_trigger=1)
    assert len(calls) == 6
    want = Counter(map(str, ST.first_received(arrivals).collect()))
    assert Counter(map(str, kept.collect())) == want
    assert Counter(map(str, ST.keep_first_received(spark, folder, root).collect())) == want


def test_agents_hours_add_up_to_all_hours(spark):
    source = os.path.join(data_root(), "odd")
    load = jobs.hourly_agent_load(spark, source)
    by_hour = load.groupBy("window_start").agg(F.sum("submissions"), F.sum("flagged"))
    hours = jobs.arrival_hourly_flags(spark, source).select("window_start", "submissions", "flagged")
    assert sorted(map(tuple, by_hour.collect())) == sorted(map(tuple, hours.collect()))
    assert load.where("Assigned_Agent is null").count() > 0


def test_hours_are_utc_in_any_time_zone(spark):
    moment = spark.sql("SELECT timestamp'2025-03-01 10:45:00Z' AS t")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert moment.select(F.unix_seconds(ST.utc_hour(F.col("t")))).first()[0] % 3600 == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_small_arrival_files_share_a_batch(spark, tmp_path):
    fields = ST.ARRIVAL_SCHEMA.fields
    rows = spark.range(20).select(*[(F.col("id") if f.name == "submission_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    rows.withColumn("Ticket_ID", F.concat(F.lit("T"), "submission_id")).repartition(20).write.parquet(f"{tmp_path}/arrivals")
    kept = ST.keep_first_received(spark, f"{tmp_path}/arrivals", f"{tmp_path}/kept")
    assert kept.count() == 20
    assert [d for d in os.listdir(f"{tmp_path}/kept/changes") if d.startswith("batch=")] == ["batch=0"]
