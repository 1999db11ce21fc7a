"""Tokenising and term-frequency steps, all built-in (no Python per row).

Higher-order functions re-evaluate any outer expression they reference once
per array element, so intermediate arrays are first projected as columns and
the lambdas only reference those columns; Catalyst keeps such projections
apart because each intermediate is used more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of two or more letters, digits (any script) or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def word_tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased word tokens of ``text``; null reads as empty."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def bigrams(tokens: Column) -> Column:
    """Consecutive token pairs joined by one space; empty for fewer than two tokens.

    ``tokens`` should be a column reference, not a computed expression.
    """
    n = F.size(tokens)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(tokens, 1, n - 1), F.slice(tokens, 2, n - 1), lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))


def with_word_terms(df: DataFrame, text: str, out: str) -> DataFrame:
    """Append ``out``: unigrams followed by bigrams of column ``text``."""
    tok = f"{out}__tok"
    return (
        df.withColumn(tok, word_tokens(F.col(text)))
        .withColumn(out, F.concat(F.col(tok), bigrams(F.col(tok))))
        .drop(tok)
    )


def with_term_frequencies(df: DataFrame, terms: str, out: str, element_type: str = "string") -> DataFrame:
    """Append ``out``: distinct terms of array column ``terms`` with counts, sorted.

    ``array<struct<term, tf>>``.  Sorting makes each count a run-length over
    equal neighbours, so long descriptions cost ``n log n``, not ``n^2``.
    """
    srt, starts = f"{out}__sorted", f"{out}__starts"
    s = F.col(srt)
    n = F.size(s)
    start_expr = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == 1) | (F.try_element_at(s, i) != F.try_element_at(s, i - 1)),
    )
    st = F.col(starts)
    m = F.size(st)
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
        lambda j: F.struct(
            F.try_element_at(s, F.try_element_at(st, j)).alias("term"),
            (F.when(j < m, F.try_element_at(st, j + 1)).otherwise(n + 1) - F.try_element_at(st, j))
            .cast("int")
            .alias("tf"),
        ),
    )
    empty = F.array().cast(f"array<struct<term:{element_type},tf:int>>")
    return (
        df.withColumn(srt, F.sort_array(F.col(terms)))
        .withColumn(starts, F.when(n > 0, start_expr))
        .withColumn(out, F.when(n > 0, runs).otherwise(empty))
        .drop(srt, starts)
    )
