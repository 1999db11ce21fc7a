"""Corpus jobs over a folder of tables: each takes ``(spark, source_dir)``.

They apply the operators of this package with production settings and return
one row per document or page, with digests in place of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelens.llm import decontamination, host_quality, language, toxicity, url_reputation, vector_codes
from triagelens.llm.batches import held_out, stored
from triagelens.llm.byte_bpe import tokenizer_path
from triagelens.llm.chat_format import chat_text, format_conversations, learned_text, read_turns
from triagelens.llm.labelled_pages import compose, sentences_from
from triagelens.llm.near_duplicates import near_duplicates
from triagelens.llm.packing import document_pieces, pack
from triagelens.llm.page_text import fit, with_main_text
from triagelens.llm.ranked_search import search
from triagelens.llm.token_counts import with_token_counts
from triagelens.llm.token_files import read_token_files, with_crc32, write_token_files
from triagelens.llm.url_reputation import UrlRule, judge_urls
from triagelens.session import join_small, new_run_dir
from triagelens.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
TOXIC_FROM = 0.3

URL_RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies: three-word shingles, 85 % in common."""
    return near_duplicates(_table(spark, source_dir, "documents"), shingle=3, percent=85)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, by ten-word windows."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, source_dir, "labels").where(~held_out()))
    return toxicity.with_toxicity(docs, model, TOXIC_FROM).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_path(TOKENIZER), prefixes=False)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def _with_article(pages: DataFrame) -> DataFrame:
    """``pages`` with their article as ``text``, in place of ``html``."""
    return with_main_text(pages, fit(compose(sentences_from(pages), count=500)))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    return _with_article(pages).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens; id 2 ends a document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    pieces = document_pieces(docs, tokenizer_path(TOKENIZER), 2, SEQUENCE_TOKENS, with_ids=False)
    return pack(pieces, SEQUENCE_TOKENS)


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids, each closed by id 0, and read them back."""
    path = f"{new_run_dir(spark, 'token_files')}/ids"
    write_token_files(_table(spark, source_dir, "documents"), path, tokenizer_path(TOKENIZER), 0)
    return with_crc32(read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, source_dir, "documents")
    model = language.train(docs.where(~held_out()))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text rules for every document, and the verdict on its source."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return host_quality.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``host`` and ``bad`` of pages whose article is a labelled document.

    Page and document meet by a hash of their letters and digits, with or without
    the article's first line, as its heading may not be part of the document.
    Texts without letters or digits meet nothing.  A document is bad if its
    quality label is 0 or its toxicity label is 1.
    """

    def digest(text: Column) -> Column:
        bare = F.regexp_replace(text, "[^\\p{L}\\p{N}]+", "")
        return F.when(bare != "", F.xxhash64(bare))

    hosts = url_reputation.with_host_and_path(pages).where("host <> ''").select("host", "html")
    below_heading = F.regexp_extract("text", "(?s)^[^\n]*\n(.*)$", 1)
    on_page = _with_article(hosts).select("host", digest(F.col("text")).alias("whole"), digest(below_heading).alias("body"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = labels.where(bad.isNotNull()).groupBy("doc_id").agg(F.max(bad).alias("bad"))
    known = stored(
        docs.select("doc_id", digest(F.col("text")).alias("article")).where("article is not null").join(labelled, "doc_id")
        .groupBy("article").agg(F.max("bad").alias("bad")),
        "labelled_articles",
    )
    for part in ("whole", "body"):
        found = known.select(F.col("article").alias(part), F.col("bad").alias(f"{part}_bad"))
        on_page = on_page.join(found, part, "left")
    return on_page.select("host", F.coalesce("whole_bad", "body_bad").alias("bad")).where("bad is not null")


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page, by written rules and by its host's reputation."""
    pages = _table(spark, source_dir, "pages")
    outcomes = page_outcomes(pages, _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return judge_urls(pages.select("page_id", "url"), outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Training text of every conversation, read back: its turns, and what a model learns to write."""
    formatted = format_conversations(conversations).select(
        "conv_id", chat_text("segments").alias("chat"), learned_text("segments").alias("learned")
    )
    turns = formatted.select("conv_id", "chat", "learned", read_turns("chat").alias("turns"))
    line_pairs = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line_pairs, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"),
    )


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, with what the code loses of it and of all vectors with its label."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.fit_codebooks(vectors)
    coded = stored(vector_codes.with_codes(vectors, books).drop("embedding"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    same_label = F.col("label").eqNullSafe(F.col("of_label"))
    return join_small(coded, by_label, same_label).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"),
    )


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item, by the terms they share."""
    return search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), most=20)
