"""Rule-based text quality, judged per document and per host.

Rules look at each text alone.  Their failures are then counted by host, and
each host's failure rate is shrunk towards the other hosts' by a beta prior
fitted to all of them, so a host with few documents is not condemned by one.
Documents of a host whose shrunk rate is too high go as well.  Everything runs
in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelens.llm.batches import column, stored
from triagelens.session import join_small

# White space is a space and the characters from tab to carriage return.
WORD = "[^\\x20\\x09-\\x0D]+"
NOT_A_SYMBOL = "[^#*$%&|<>]+"

# How many words lie in three-word windows that occur twice or more: windows
# sorted by hash stand beside their equals, and each start adds the words that
# the start before it does not cover.
_REPEATED = """
aggregate(
  sort_array(transform(
    filter(by_hash, (w, k) -> w.h = get(by_hash, k - 1).h or w.h = get(by_hash, k + 1).h),
    w -> w.i)),
  named_struct('n', 0L, 'last', -3),
  (a, i) -> named_struct('n', a.n + least(3, i - a.last), 'last', i),
  a -> a.n)
"""


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the measures that the rules use.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words``.  A null text has none of
    anything.  Columns of the same names give way.
    """
    made = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"}
    kept = [c for c in docs.columns if c != text and c.lower() not in made]
    body = F.coalesce(column(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    first = docs.select(
        F.struct(*[column(c) for c in kept]).alias("row"),
        F.regexp_extract_all(body, F.lit(f"({WORD})")).alias("words"),
        F.length(F.regexp_replace(body, NOT_A_SYMBOL, "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    hashed = first.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "if(size(words) < 3, array(), transform(slice(words, 1, size(words) - 2),"
            " (w, i) -> xxhash64(w, words[i + 1], words[i + 2])))"
        )
        .cast("array<long>")
        .alias("windows"),
    )
    some_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn(
        "by_hash",
        F.when(some_repeat, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(F.expr(_REPEATED), F.lit(0).cast("long"))).select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )


def base_failed():
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_failed():
    """Any rule: the base ones, many symbols, many repeated lines, or odd word lengths."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return (
        base_failed()
        | (10 * F.col("n_symbols") > F.col("n_words"))
        | (F.col("n_dup_lines") >= 10)
        | ~(F.col("word_chars") / words).between(2, 15)
    )


def judge_hosts(measured: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Each host with its counts, ``shrunk_rate`` and ``host_kept``.

    The beta prior has the mean of the hosts' rates and as much weight as their
    spread beyond chance leaves (method of moments); with one host, or no spread,
    it is worth ``n`` of an average host.  Rows without a host are left out.
    """
    hosts = (
        measured.where(column(host).isNotNull())
        .groupBy(column(host).alias("host"))
        .agg(F.count("*").alias("n"), F.sum(rule_failed().cast("long")).alias("failed"))
    )
    rate = F.col("failed") / F.col("n")
    m = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("chance"),
        F.avg("n").alias("n"),
    ).first()
    mean = m["mean"] or 0.0
    beyond = (m["spread"] or 0.0) - mean * (1 - mean) * (m["chance"] or 0.0)
    weight = mean * (1 - mean) / beyond - 1 if beyond > 0 else (m["n"] or 1.0)
    weight = max(weight, 1.0)
    shrunk = (F.col("failed") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight))
    return hosts.withColumn("shrunk_rate", shrunk).withColumn("host_kept", shrunk <= max_rate)


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", max_rate: float = 0.5) -> DataFrame:
    """``docs`` without text, with measures, ``base_failed`` and ``kept``.

    A document stays if it passes the base rules and its host is kept; without a
    host it is judged alone.  Measures are stored once and read for both steps.
    """
    measured = stored(with_text_measures(docs, text), "host_quality")
    rejected = judge_hosts(measured, host, max_rate).where(~F.col("host_kept")).select(
        F.col("host").alias("rejected_host")
    )
    judged = join_small(
        measured.withColumn("base_failed", base_failed()),
        rejected,
        F.col("rejected_host").eqNullSafe(column(host)),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_host").isNull()).drop("rejected_host")
