"""Chat formatting, vector codes and ranked search against plain versions, odd rows included."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from conftest import assert_same_rows, data_root

from triagelens.llm import queries
from triagelens.llm.chat_format import chat_text, format_conversations, learned_text, read_turns
from triagelens.llm.ranked_search import SharedTerms, search, terms
from triagelens.llm.ranked_search_sql import BEST_DOCUMENTS_SQL
from triagelens.llm.vector_codes import Codebook, fit_codebooks, with_codes

TURNS = "conv_id long, turn long, role string, text string, segments string"


def _formatted(spark, rows):
    df = spark.createDataFrame(rows, TURNS)
    return {
        r["conv_id"]: r
        for r in format_conversations(df)
        .select("conv_id", chat_text("segments").alias("chat"), learned_text("segments").alias("learned"))
        .select("*", read_turns("chat").alias("turns"))
        .collect()
    }


def test_adjacent_turns_of_one_role_share_a_message(spark):
    # Made-up chat turns, out of order.
    rows = [(1, 2, "assistant", "b", None), (1, 0, "user", "q", None), (1, 1, "assistant", "a", "x")]
    found = _formatted(spark, rows)[1]
    assert found["chat"] == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na<|im_next|>b<|im_end|>\n"
    assert found["learned"] == "ab"


def test_turns_come_back_whatever_they_hold(spark):
    # Made-up texts that imitate the control marks.
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_next|>", "<|", "<\\\\|x", "", " \n ", "$1 <|im_next|>"]
    rows = [(7, i, f"role{i % 2}\n<|newline|>" if i else None, t, None) for i, t in enumerate(odd)]
    rows += [(7, 6, "role0\n<|newline|>", odd[6], None), (7, None, "user", None, None), (None, 0, None, None, None)]
    found = _formatted(spark, rows)
    want = [(r[2] or "", r[3] or "") for r in rows[:-1]]
    assert [tuple(t) for t in found[7]["turns"]] == want
    assert [tuple(t) for t in found[None]["turns"]] == [("", "")]
    assert _formatted(spark, []) == {}


def test_one_very_long_conversation(spark):
    turns = spark.range(60_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 3 = 0, 'user', 'assistant') AS role",
                                           "'<| ' || id AS text")
    found = queries.conversation_digests(turns).first()
    assert found["n_turns"] == 60_000
    assert found["loss_chars"] == sum(3 + len(str(i)) for i in range(60_000) if i % 3)


def test_nearest_entry_equals_measuring_all(spark):
    draw = np.random.default_rng(3)
    for spread in (2, 40, 5000):
        entries = draw.integers(-spread, spread, (int(draw.integers(1, 65)), 4))
        parts = draw.integers(-3 * spread, 3 * spread, (3000, 4))
        apart = ((parts[:, None] - entries[None]) ** 2).sum(2)
        number, distance = Codebook.of(entries).nearest(parts)
        assert (number == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_codebooks_equal_a_plain_version(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(0, 0.2, (400, 32)).round(3)
    x[10] = x[11]
    rows = [(i, v.tolist(), "z") for i, v in enumerate(x)]
    unusable = [None, [], [0.5] * 31, [None] + [0.5] * 31, [float("nan")] * 32, [float("inf")] * 32, [1e30] * 32]
    rows += [(-1 - i, v, None) for i, v in enumerate(unusable)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").repartition(5)
    books = fit_codebooks(vectors, parts=4)

    whole = np.floor(x * 256).astype(int).reshape(400, 4, 8)
    entries = whole[:64].transpose(1, 0, 2).copy()
    for _ in range(2):
        nearest = ((whole[:, :, None] - entries[None]) ** 2).sum(3).argmin(2)
        for part in range(4):
            for entry in set(nearest[:, part]):
                entries[part, entry] = whole[nearest[:, part] == entry, part].sum(0) // (nearest[:, part] == entry).sum()
    assert all((b.entries == e).all() for b, e in zip(books, entries))
    apart = ((whole[:, :, None] - entries[None]) ** 2).sum(3)
    coded = {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in with_codes(vectors, books).collect()}
    assert coded == {i: (bytes(a.argmin(1).astype(np.uint8)), a.min(1).sum()) for i, a in enumerate(apart)}


def test_no_vectors_give_no_codes(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert fit_codebooks(none) == [] and with_codes(none, []).count() == 0
    with pytest.raises(ValueError):
        fit_codebooks(spark.createDataFrame([(1, [1.0] * 5)], "vec_id long, embedding array<float>"))


def test_shared_sets_add_up_to_every_items_terms():
    draw = np.random.default_rng(7)
    words = [f"w{i}".encode() for i in range(30)]
    items = [[words[i] for i in draw.integers(0, 30, draw.integers(0, 25))] for _ in range(40)]
    shared = SharedTerms.of(items)
    score = draw.integers(1, 1000, (6, len(shared.vocabulary)))
    doc, term = np.nonzero(score)
    want = [[sum(score[d, shared.vocabulary[w]] for w in item) for d in range(6)] for item in items]
    assert (shared.scores(doc, term, score[doc, term], 6) == want).all()
    assert shared.levels


def test_terms_lower_only_latin_capitals():
    assert terms("Ab-C9_É x y".encode()) == ["ab".encode(), b"c9", "É".encode(), "x y".encode()]


def _duck(**tables):
    con = duckdb.connect()
    for name, (columns, rows) in tables.items():
        con.execute(f"CREATE TABLE {name} ({columns})")
        if rows:
            con.executemany(f"INSERT INTO {name} VALUES ({','.join('?' * len(rows[0]))})", rows)
    return con


def test_search_over_odd_rows_equals_sql(spark):
    docs = [(i, f"alpha beta{i % 7} " * (i % 5 + 1) + "gamma", "s") for i in range(90)]
    docs += [(90, None, None), (91, "", "s"), (92, "--- !", "s"), (93, "Alpha " * 30_000, "s")]
    items = [(1, "alpha beta3 beta3 GAMMA"), (2, None), (3, "unknown"), (4, "beta1 alpha"), (5, "")]
    found = search(
        spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4),
        spark.createDataFrame(items + items[:1], "item_id long, text string"),
    )
    con = _duck(documents=("doc_id BIGINT, text VARCHAR, score VARCHAR", docs),
                benchmark=("item_id BIGINT, text VARCHAR", items))
    assert_same_rows(found, con, BEST_DOCUMENTS_SQL)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (2, "c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert [(r["rank"], r["doc_id"]) for r in search(docs, items).orderBy("rank").collect()] == [(1, 1), (2, None)]
    assert search(docs.limit(0), items).count() == 0 == search(docs, items.limit(0)).count()


@pytest.mark.parametrize("table_set", ("sf0.001", "odd"))
def test_search_job_equals_sql(spark, table_set):
    source = os.path.join(data_root(), table_set)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    assert_same_rows(queries.benchmark_search(spark, source), con, BEST_DOCUMENTS_SQL)


def test_label_errors_add_up(spark):
    rows = queries.embedding_codes(spark, os.path.join(data_root(), "odd")).toPandas()
    vectors = spark.read.parquet(os.path.join(data_root(), "odd", "embeddings.parquet")).toPandas()
    labels = rows.merge(vectors[["vec_id", "label"]], on="vec_id")
    assert (labels.groupby("label", dropna=False)["error"].transform("sum") == labels["label_error"]).all()
    assert rows["code"].str.fullmatch("([0-3][0-9a-f]){16}").all() and rows["codebooks_sha256"].nunique() == 1
