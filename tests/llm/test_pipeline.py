"""The document pipeline from its tables to packed sequences.

All texts, toxic ones included, are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline

CLASHING = "item_ids string, n_words int, toxicity string, toxic_sentences int, lang_pred string, lang_score int, hits string, row_key string, carried int"
MINE = ("mine", 7, "mine", 7, "mine", 7, "mine", "mine", 7)


def test_pipeline_drops_what_its_stages_reject_and_keeps_the_rest(spark, tmp_path):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in ("river", "stone", "mill", "cloud", "field") for b in ("side", "work", "bank", "way", "land", "top")]

    def text(n: int = 60) -> str:
        return " ".join(draw.choice(words) for _ in range(n)) + "."

    texts = {i: text() + (" You vile grubwort." if i % 5 == 0 else "") for i in range(200)}
    toxic = {i for i in texts if i % 5 == 0}
    passage = text(20)
    texts |= {301: texts[1], 302: texts[1], 303: f"{text()} {passage} {text()}", 304: None, 305: "", 306: "12 !", 307: text(3000)}
    rows = [(i, t, "aa", *MINE) for i, t in texts.items()]
    tables = {
        "documents": (rows, f"doc_id long, text string, lang string, {CLASHING}"),
        "labels": ([(i, int(i in toxic)) for i in range(200)], "doc_id long, toxic int"),
        "benchmark": ([("b1", passage), ("b2", None)], "item_id string, text string"),
    }
    for name, (table, schema) in tables.items():
        spark.createDataFrame(table, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
    clean = set(range(200)) - toxic | {307}
    assert sorted(r["doc_id"] for r in docs.collect()) == sorted(clean)
    assert all(tuple(r)[1:] == (texts[r["doc_id"]], "aa", *MINE) for r in docs.collect())

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == clean
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for (sequence, offset, length), (following, start, _) in zip(places, places[1:]):
        assert start == (offset + length if following == sequence else 0)
