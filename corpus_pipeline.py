"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)``; its result is written as Parquet
and read again as the next one's ``docs``.  All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelens.llm import decontamination, language, toxicity
from triagelens.llm.batches import column, stored
from triagelens.llm.byte_bpe import tokenizer_path
from triagelens.llm.near_duplicates import near_duplicates
from triagelens.llm.packing import document_pieces, pack
from triagelens.llm.queries import SEQUENCE_TOKENS, TOKENIZER, TOXIC_FROM
from triagelens.sources.tables import table_path

# Fewer than when packing runs alone, as its workers share memory with what earlier stages left.
REMEMBERED_WORDS = 150_000


def _carried(docs: DataFrame) -> DataFrame:
    """The id and text of ``docs``, and all columns but the text as one, out of reach of what a stage computes."""
    return docs.select("doc_id", "text", F.struct(*[column(c) for c in docs.columns if c != "text"]).alias("carried"))


def _as_before(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``kept``, which come from :func:`_carried`, with the columns of ``docs``."""
    return kept.select(*[F.col("text") if c == "text" else F.col("carried").getField(c).alias(c) for c in docs.columns])


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents with a toxic sentence; without text there is none."""
    model = toxicity.train(docs, spark.read.parquet(table_path(source_dir, "labels")))
    return _as_before(toxicity.with_toxicity(_carried(docs), model, TOXIC_FROM).where(F.col("toxicity") < TOXIC_FROM), docs)


def in_a_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without text or without a letter in it; any other stays, whatever its language.

    If no document names its language there is nothing to learn, and the same ones are dropped.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _as_before(language.with_language(_carried(docs), model).where(F.col("lang_pred") != language.UNDETERMINED), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id, and every row without an id.

    Rows are told apart by id and text, so different texts under one id are judged each by itself.
    """
    keyed = _carried(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))
    named = keyed.where("doc_id is not null")
    found = near_duplicates(named.select(F.col("row_key").alias("doc_id"), "text"))
    copies = stored(
        found.where(~F.col("kept")).select(F.col("doc_id").alias("copy_key"), "component_id").distinct(), "copies"
    )
    members = copies.union(copies.select("component_id", "component_id").distinct())
    known = members.join(named.select("row_key", "doc_id"), F.col("copy_key") == F.col("row_key"))
    first = known.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("first_key"))
    dropped = members.join(first, "component_id").where("copy_key <> first_key").select("copy_key")
    kept = named.join(dropped, F.col("row_key") == F.col("copy_key"), "left_anti").dropDuplicates(["doc_id", "row_key"])
    return _as_before(kept.unionByName(keyed.where("doc_id is null")), docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = decontamination.find_passages(_carried(docs), spark.read.parquet(table_path(source_dir, "benchmark")))
    return _as_before(found.where(F.size("hits") == 0), docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' token ids and their places in training sequences."""
    pieces = document_pieces(
        docs.select("doc_id", "text"), tokenizer_path(TOKENIZER), 2, SEQUENCE_TOKENS, remembered=REMEMBERED_WORDS
    )
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_a_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline_{name}")
    return docs
