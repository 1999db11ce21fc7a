"""Model features: categorical codes, word n-grams, capped TF-IDF vocabularies,
the twelve structured features and their standardisation.

Fitting is distributed (n-gram counts are one partially aggregated shuffle
keyed by term); only bounded results reach the driver: at most
``subject_vocabulary + description_vocabulary`` terms, the distinct category
and channel strings, and twelve moments.  Fitted codes and moments are applied
by built-in expressions, vocabularies to whole Arrow batches of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache, partial
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagelens.config import DEFAULT_CONFIG, AuditConfig
from triagelens.functions import severity as S

TEXT_FIELDS: tuple[tuple[str, str], ...] = (("subject", "Ticket_Subject"), ("description", "Ticket_Description"))
CODED_COLUMNS: tuple[str, ...] = ("Issue_Category", "Ticket_Channel")

STRUCTURED_FEATURES: tuple[str, ...] = (
    "Resolution_Time_Hours",
    "Satisfaction_Score",
    "assigned_severity",
    "category_code",
    "channel_code",
    "category_baseline",
    "channel_weight",
    "kw_sub",
    "kw_desc",
    "kw_total",
    "text_sev",
    "rt_sev",
)

MAX_FITTED_VALUES = 100_000


@dataclass(frozen=True)
class FittedFeatures:
    """Everything fitted once and reused unchanged when scoring."""

    codes: dict[str, tuple[str, ...]]
    vocabulary: dict[str, tuple[tuple[str, float], ...]]
    moments: tuple[tuple[str, float, float], ...] = field(default=())

    def width(self) -> int:
        return len(STRUCTURED_FEATURES) + sum(len(v) for v in self.vocabulary.values())


# --- categorical codes --------------------------------------------------------


def categorical_codes(tickets: DataFrame) -> DataFrame:
    """``column, value, code``: distinct values (null as 'Unknown') in code-point order."""
    values = tickets.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit("Unknown")).alias("value"))
                    for c in CODED_COLUMNS
                ]
            )
        )
    ).distinct()
    # One small partition per coded column: only distinct values are ranked.
    order = Window.partitionBy("column").orderBy("value")
    return values.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def collect_codes(codes: DataFrame) -> dict[str, tuple[str, ...]]:
    rows = codes.limit(MAX_FITTED_VALUES + 1).collect()
    if len(rows) > MAX_FITTED_VALUES:
        raise ValueError("too many distinct categorical values to encode")
    out: dict[str, list[tuple[int, str]]] = {c: [] for c in CODED_COLUMNS}
    for r in rows:
        out[r["column"]].append((r["code"], r["value"]))
    return {c: tuple(v for _, v in sorted(vals)) for c, vals in out.items()}


def code_of(c: Column, values: tuple[str, ...]) -> Column:
    """Fitted code of a value; an unseen value gets the number of fitted values."""
    found = F.try_element_at(S.literal_map([(v, i) for i, v in enumerate(values)]), F.coalesce(c, F.lit("Unknown")))
    return F.coalesce(found, F.lit(len(values))).cast("int")


# --- n-grams and vocabularies --------------------------------------------------


# About how many tokens are counted at a time, which bounds the memory that long texts take.
COUNTED_TOKENS = 200_000
# About how many characters are parted into tokens at a time.
PARTED_CHARACTERS = 250_000


@cache
def _word_characters() -> np.ndarray:
    """For each code point whether it is a letter or digit of any script, or the underscore."""
    return np.array([c == "_" or category(c)[0] in "LN" for c in map(chr, range(0x110000))])


def _part(texts: pa.Array, shortest: int) -> pa.ListArray:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), " ")[0].as_py()
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    code = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    edges = np.flatnonzero(np.diff(_word_characters()[code], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    kept = end - start >= shortest
    start, end = start[kept], end[kept]
    # Only the characters of tokens are kept, so each token begins where the one before it ends.
    inside = np.zeros(len(code) + 1, np.int8)
    inside[start], inside[end] = 1, -1
    letters = code[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    bytes_more = sum((letters > most).view(np.uint8) for most in (0x7F, 0x7FF, 0xFFFF))
    width = np.append(0, np.cumsum(1 + bytes_more, dtype=np.int64))
    ends = width[np.append(0, np.cumsum(end - start))].astype(np.int32)
    content = letters.tobytes().decode("utf-32-le").encode()
    tokens = pa.StringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(content))
    return pa.ListArray.from_arrays(np.searchsorted(start, np.append(0, np.cumsum(lengths + 1))).astype(np.int32), tokens)


def word_lists(texts: pa.Array, shortest: int = 2) -> pa.Array:
    """Each text's words: its longest runs of word characters, of ``shortest`` or more."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    cuts = [0, *np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, PARTED_CHARACTERS)[1:])), len(texts)]
    return pa.concat_arrays([_part(texts[a:b], shortest) for a, b in zip(cuts, cuts[1:])])


def _word_terms(tokens: pa.Array, row: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every token and every pair of neighbours in a row, each with its row.

    Tokens are numbered first, so only different pairs are written out.
    """
    words, together = tokens.dictionary_encode(), row[:-1] == row[1:]
    word, size = words.indices.to_numpy().astype(np.int64), len(words.dictionary)
    pairs = pa.array((word[:-1] * size + word[1:])[together]).dictionary_encode()
    ends = [words.dictionary.take(pa.array(nth)) for nth in np.divmod(pairs.dictionary.to_numpy(), max(size, 1))]
    terms = pa.concat_arrays([words.dictionary, pc.binary_join_element_wise(*ends, " ")])
    each = np.concatenate([word, size + pairs.indices.to_numpy()]).astype(np.int32)
    return pa.DictionaryArray.from_arrays(pa.array(each), terms), np.append(row, row[:-1][together])


def _char_terms(tokens: pa.Array, row: np.ndarray, n_min: int, n_max: int) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every substring of ``n_min`` to ``n_max`` characters of each space-padded token, each with its row."""
    words = tokens.dictionary_encode()
    grams = [
        [w[i : i + n] for n in range(n_min, n_max + 1) for i in range(len(w) - n + 1)]
        for w in (f" {word} " for word in words.dictionary.to_pylist())
    ]
    sizes, word = np.array([len(g) for g in grams], np.int64), words.indices.to_numpy()
    each, ends = sizes[word], np.cumsum(sizes[word])
    at = np.arange(each.sum()) + np.repeat((np.cumsum(sizes) - sizes)[word] - ends + each, each)
    listed = pa.array([g for own in grams for g in own], pa.string()).dictionary_encode()
    return pa.DictionaryArray.from_arrays(listed.indices.take(pa.array(at)), listed.dictionary), np.repeat(row, each)


def _term_counts(
    tickets: DataFrame,
    shortest: int,
    terms_of: Callable[[pa.Array, np.ndarray], tuple],
    fields: tuple[tuple[str, str], ...] = TEXT_FIELDS,
) -> DataFrame:
    """``field, term, doc_count, term_count``: tasks count batch by batch, so the shuffle holds each batch's terms once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, _ in fields:
                lists = word_lists(batch.column(name), shortest)
                before = np.cumsum(np.append(0, pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
                cuts = np.searchsorted(before, np.arange(0, before[-1], COUNTED_TOKENS))
                for first, end in zip(cuts, np.append(cuts[1:], len(lists))):
                    part = lists[first:end]
                    row = np.repeat(np.arange(len(part)), np.diff(before[first : end + 1]))
                    if not len(row):
                        continue
                    terms, row = terms_of(part.flatten(), row)
                    term, size = terms.indices.to_numpy(), len(terms.dictionary)
                    # Sorted by row and term, a term's first place in each row counts as a document.
                    once = np.sort(row * size + term)
                    documents = np.bincount(once[np.append(True, once[1:] != once[:-1])] % size, minlength=size)
                    columns = [pa.array([name] * size), terms.dictionary, documents, np.bincount(term, minlength=size)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["field", "term", "docs", "times"])

    texts = tickets.select(*[S.text_or_empty(text).alias(name) for name, text in fields])
    counted = texts.mapInArrow(count, "field string, term string, docs long, times long")
    return counted.groupBy("field", "term").agg(F.sum("docs").alias("doc_count"), F.sum("times").alias("term_count"))


def word_ngrams(tickets: DataFrame, fields: tuple[tuple[str, str], ...] = TEXT_FIELDS) -> DataFrame:
    """Documents containing and total occurrences of every unigram and bigram per field of ``fields``."""
    return _term_counts(tickets, 2, _word_terms, fields)


def char_ngrams(tickets: DataFrame, n_min: int = 3, n_max: int = 5) -> DataFrame:
    """Character n-gram statistics per field, the typo-resistant alternative to word terms."""
    return _term_counts(tickets, 1, partial(_char_terms, n_min=n_min, n_max=n_max))


def tfidf_vocabulary(ngrams: DataFrame, documents: int, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Capped vocabulary per field with smoothed idf.

    Each field's cut is a top-k by (term_count desc, term asc), so every task
    keeps at most k candidates; indices follow term order among kept terms.
    Both cuts are made in one pass, as texts are counted anew for each.
    """
    caps = {"subject": cfg.subject_vocabulary, "description": cfg.description_vocabulary}
    cap = F.when(F.col("field") == "subject", caps["subject"]).otherwise(caps["description"])
    place = F.row_number().over(Window.partitionBy("field").orderBy(F.desc("term_count"), F.asc("term")))
    kept = (
        ngrams.where(F.col("field").isin(*caps) & (F.col("doc_count") >= cfg.min_doc_count))
        .withColumn("place", place)
        .where((F.col("place") <= max(caps.values())) & (F.col("place") <= cap))
    )
    # At most the two capped vocabularies reach this window.
    index = F.row_number().over(Window.partitionBy("field").orderBy("term")) - 1
    idf = F.log((F.lit(1.0) + F.lit(float(documents))) / (F.lit(1.0) + F.col("doc_count"))) + F.lit(1.0)
    return kept.select(
        "field", "term", index.cast("int").alias("term_index"), "doc_count", "term_count", idf.alias("idf")
    )


def collect_vocabulary(vocab: DataFrame) -> dict[str, tuple[tuple[str, float], ...]]:
    """Kept terms per field in index order, with their idf."""
    rows = vocab.limit(MAX_FITTED_VALUES + 1).collect()
    if len(rows) > MAX_FITTED_VALUES:
        raise ValueError("vocabulary exceeds its bound")
    out: dict[str, list[tuple[int, str, float]]] = {name: [] for name, _ in TEXT_FIELDS}
    for r in rows:
        out[r["field"]].append((r["term_index"], r["term"], r["idf"]))
    return {f: tuple((t, idf) for _, t, idf in sorted(v)) for f, v in out.items()}


def _term_weights(
    tokens: pa.Array, terms: pa.Array, idf: np.ndarray, sublinear: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, vocabulary index and L2-normalised tf-idf of each term found, in the order of row and index."""
    row = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
    found, at = _word_terms(tokens.flatten(), row)
    nth = pc.fill_null(pc.index_in(found.dictionary, value_set=terms), -1).to_numpy(zero_copy_only=False)
    index = nth[found.indices.to_numpy()].astype(np.int64)
    key, tf = np.unique((at * len(terms) + index)[index >= 0], return_counts=True)
    row, index = np.divmod(key, max(len(terms), 1))
    weight = ((1.0 + np.log(tf)) if sublinear else tf) * idf[index]
    norm = np.sqrt(np.bincount(row, weight * weight, len(tokens)))
    return row, index, weight / norm[row]


def _fitted_terms(vocabulary: dict[str, tuple[tuple[str, float], ...]], name: str) -> tuple[pa.Array, np.ndarray, bool]:
    """The field's terms, their idf, and whether its counts are dampened, as those of descriptions are."""
    terms = vocabulary.get(name, ())
    return pa.array([t for t, _ in terms], pa.string()), np.array([w for _, w in terms], float), name == "description"


def tfidf_entries(lowered: Column, vocabulary: dict[str, tuple[tuple[str, float], ...]], name: str) -> Column:
    """``struct<indices, values>``: L2-normalised tf-idf of the vocabulary terms found in a field's ``lowered`` text."""
    fitted = _fitted_terms(vocabulary, name)

    @F.arrow_udf("struct<indices: array<int>, values: array<double>>")
    def entries(texts: pa.Array) -> pa.Array:
        row, index, value = _term_weights(word_lists(texts), *fitted)
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (index.astype(np.int32), value)]
        return pa.StructArray.from_arrays(lists, ["indices", "values"])

    return entries(lowered)


def with_tfidf(tickets: DataFrame, vocabulary: dict[str, tuple[tuple[str, float], ...]]) -> DataFrame:
    """Append ``subject_tfidf`` (raw tf) and ``description_tfidf`` (sublinear tf)."""
    return tickets.withColumns(
        {f"{name}_tfidf": tfidf_entries(S.text_or_empty(text), vocabulary, name) for name, text in TEXT_FIELDS}
    )


# --- structured features -------------------------------------------------------


def structured_columns(codes: dict[str, tuple[str, ...]], cfg: AuditConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The twelve structured features of a labelled row, as doubles; missing stays missing."""
    return {
        "Resolution_Time_Hours": F.col("Resolution_Time_Hours").cast("double"),
        "Satisfaction_Score": F.col("Satisfaction_Score").cast("double"),
        "assigned_severity": F.col("assigned_severity").cast("double"),
        "category_code": code_of(F.col("Issue_Category"), codes["Issue_Category"]).cast("double"),
        "channel_code": code_of(F.col("Ticket_Channel"), codes["Ticket_Channel"]).cast("double"),
        "category_baseline": S.lookup(
            F.col("Issue_Category"), list(cfg.category_baseline), cfg.default_category_baseline
        ).cast("double"),
        "channel_weight": S.lookup(
            F.col("Ticket_Channel"), list(cfg.channel_weight), float(cfg.default_channel_weight)
        ).cast("double"),
        "kw_sub": F.col("kw_sub").cast("double"),
        "kw_desc": F.col("kw_desc").cast("double"),
        "kw_total": F.col("kw_total").cast("double"),
        "text_sev": F.col("text_sev").cast("double"),
        "rt_sev": F.col("rt_sev").cast("double"),
    }


def metadata_weights(tickets: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Category baseline severity and channel weight of each ticket."""
    return tickets.select(
        "Ticket_ID",
        "Issue_Category",
        "Ticket_Channel",
        S.lookup(F.col("Issue_Category"), list(cfg.category_baseline), cfg.default_category_baseline)
        .cast("double")
        .alias("category_baseline"),
        S.lookup(F.col("Ticket_Channel"), list(cfg.channel_weight), float(cfg.default_channel_weight))
        .cast("double")
        .alias("channel_weight"),
    )


def structured_features(labelled: DataFrame, codes, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    cols = structured_columns(codes, cfg)
    return labelled.select("Ticket_ID", *[cols[c].alias(c) for c in STRUCTURED_FEATURES])


def standard_scale(structured: DataFrame) -> DataFrame:
    """Per-feature count, mean and population deviation of usable values (1.0 for a constant)."""
    aggs = []
    for c in STRUCTURED_FEATURES:
        v = F.when(S.usable_hours(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    wide = structured.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(i + 1).alias("position"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__std").isNull() | (F.col(f"{c}__std") == 0), F.lit(1.0))
                .otherwise(F.col(f"{c}__std"))
                .alias("scale"),
            )
            for i, c in enumerate(STRUCTURED_FEATURES)
        ]
    )
    return wide.select(F.inline(rows))


def collect_moments(moments: DataFrame) -> tuple[tuple[str, float, float], ...]:
    rows = sorted(moments.collect(), key=lambda r: r["position"])
    return tuple((r["feature"], r["mean"] if r["mean"] is not None else 0.0, r["scale"]) for r in rows)


def scaled_structured(
    codes, moments: tuple[tuple[str, float, float], ...], cfg: AuditConfig = DEFAULT_CONFIG, fill_missing: bool = True
) -> Column:
    """The twelve features standardised with fitted moments, as ``array<double>``.

    With ``fill_missing`` a missing value becomes 0, the training mean, so the
    trees and the neighbour search see a number; otherwise it stays NaN.
    """
    cols = structured_columns(codes, cfg)
    out = []
    for name, mean, scale in moments:
        x = cols[name]
        z = (x - F.lit(float(mean))) / F.lit(float(scale))
        out.append(F.when(S.usable_hours(x), z).otherwise(F.lit(0.0 if fill_missing else float("nan"))))
    return F.array(*out)


def raw_structured(codes, cfg: AuditConfig = DEFAULT_CONFIG) -> Column:
    """The twelve features unscaled, missing as NaN."""
    cols = structured_columns(codes, cfg)
    return F.array(*[F.coalesce(cols[c], F.lit(float("nan"))) for c in STRUCTURED_FEATURES])


def with_feature_array(
    df: DataFrame, structured: Column, vocabulary: dict[str, tuple[tuple[str, float], ...]], out: str = "features"
) -> DataFrame:
    """Append ``out``: structured features, then dense subject and description tf-idf weights."""
    fitted = [_fitted_terms(vocabulary, name) for name, _ in TEXT_FIELDS]

    @F.arrow_udf("array<double>")
    def assembled(structured: pa.Array, subject: pa.Array, description: pa.Array) -> pa.Array:
        first = structured.flatten().to_numpy().reshape(len(structured), -1) if len(structured) else np.zeros((0, 0))
        start = first.shape[1]
        rows = np.zeros((len(first), start + sum(len(terms) for terms, *_ in fitted)))
        rows[:, :start] = first
        for texts, field_terms in zip((subject, description), fitted):
            row, index, value = _term_weights(word_lists(texts), *field_terms)
            rows[row, start + index] = value
            start += len(field_terms[0])
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    return df.withColumn(out, assembled(structured, *[S.text_or_empty(text) for _, text in TEXT_FIELDS]))


def fit_features(labelled: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> FittedFeatures:
    """Fit codes and vocabularies on ``labelled`` (moments are fitted on training rows later)."""
    codes = collect_codes(categorical_codes(labelled))
    documents = labelled.count()
    vocabulary = collect_vocabulary(tfidf_vocabulary(word_ngrams(labelled), documents, cfg))
    return FittedFeatures(codes=codes, vocabulary=vocabulary)


def feature_vectors(labelled: DataFrame, fitted: FittedFeatures, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """``Ticket_ID, features``: the full dense input vector, missing structured values as NaN."""
    return with_feature_array(labelled, raw_structured(fitted.codes, cfg), fitted.vocabulary).select("Ticket_ID", "features")


# --- persistence of the fitted state ---------------------------------------------


def save_fitted(spark: SparkSession, fitted: FittedFeatures, folder: str) -> None:
    """Write codes, vocabularies and moments as small Parquet tables."""
    codes = [(c, v, i) for c, vals in fitted.codes.items() for i, v in enumerate(vals)]
    spark.createDataFrame(codes, "column string, value string, code int").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{folder}/codes")
    vocab = [(f, t, i, float(w)) for f, terms in fitted.vocabulary.items() for i, (t, w) in enumerate(terms)]
    spark.createDataFrame(vocab, "field string, term string, term_index int, idf double").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{folder}/vocabulary")
    moments = [(n, i + 1, float(m), float(s)) for i, (n, m, s) in enumerate(fitted.moments)]
    spark.createDataFrame(moments, "feature string, position int, mean double, scale double").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{folder}/moments")


def load_fitted(spark: SparkSession, folder: str) -> FittedFeatures:
    codes = collect_codes(spark.read.parquet(f"{folder}/codes"))
    vocabulary = collect_vocabulary(spark.read.parquet(f"{folder}/vocabulary"))
    moments = collect_moments(spark.read.parquet(f"{folder}/moments"))
    return FittedFeatures(codes=codes, vocabulary=vocabulary, moments=moments)
