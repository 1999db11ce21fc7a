"""What each phrase of the lexicon does to the labels, and which phrases it lacks, to keep the lists in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelens.config import DEFAULT_CONFIG, AuditConfig
from triagelens.functions import severity as S
from triagelens.functions.text import with_word_terms
from triagelens.session import bounded_broadcast

MAX_PHRASES = 10_000
# Letters and digits of any script, and the underscore.
WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
# Assigned priorities that count as urgent, by their place on the scale.
URGENT_ORDINALS = (2, 3)


def _stands_alone(text: Column, phrase: Column) -> Column:
    """Whether some occurrence of ``phrase`` touches no letter, digit or underscore."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(phrase, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.rlike(text, F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), quoted, F.lit(f"(?!{WORD_CHARACTER})")))


def phrase_impact(labelled: DataFrame, lexicon: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per lexicon row with the number of ``labelled`` tickets that depend on its phrase.

    ``tickets`` hold the phrase; in those of ``inside_word_only`` it only ever
    touches other letters, as "down" does in "download".  ``severity_changes``
    and ``label_changes`` count the tickets whose text severity or mismatch flag
    would differ without it: its weight is taken off the ticket's score, so no
    ticket is labelled again.  Only tickets that hold a phrase meet its row, and
    tasks count them by phrase before anything is shuffled.
    """
    phrases, small = bounded_broadcast(lexicon.select("term_id", "kind", "phrase", "weight"), MAX_PHRASES)
    if not small:
        raise ValueError(f"the lexicon has more than {MAX_PHRASES} phrases")
    texts = {"subject": S.text_or_empty("Ticket_Subject"), "description": S.text_or_empty("Ticket_Description")}
    needed = ("kw_sub", "kw_desc", "text_sev", "rt_sev", "assigned_severity", "mismatch_label")
    in_subject, in_description = (F.col(t).contains(F.col("phrase")) for t in texts)
    hits = labelled.select(*needed, *[text.alias(name) for name, text in texts.items()]).join(
        phrases, in_subject | in_description
    )

    def without(score: str, found: Column) -> Column:
        return F.col(score) - F.when(found, F.col("weight")).otherwise(0.0)

    score = S.weighted_text_score(without("kw_sub", in_subject), without("kw_desc", in_description), cfg)
    text_sev = S.text_severity(score, cfg)
    delta = S.fused_severity(F.col("new_text_sev"), F.col("rt_sev"), cfg.text_signal_weight) - F.col("assigned_severity")
    label = S.mismatch_label(delta, F.col("new_text_sev") == F.col("rt_sev"))
    alone = _stands_alone(F.col("subject"), F.col("phrase")) | _stands_alone(F.col("description"), F.col("phrase"))
    counts = (
        hits.withColumn("new_text_sev", text_sev)
        .groupBy(F.col("term_id").alias("hit_id"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(~alone).alias("inside_word_only"),
            F.count_if(F.col("new_text_sev") != F.col("text_sev")).alias("severity_changes"),
            F.count_if(label != F.col("mismatch_label")).alias("label_changes"),
        )
    )
    measures = [c for c in counts.columns if c != "hit_id"]
    return lexicon.join(counts, F.col("term_id") == F.col("hit_id"), "left").select(
        "term_id", "kind", "phrase", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in measures]
    )


def lexicon_gaps(tickets: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG, min_tickets: int = 2) -> DataFrame:
    """Words and word pairs that mark urgent or routine tickets in which no phrase of the lexicon occurs.

    Only tickets with a priority of the scale count.  ``strength`` is the log odds
    ratio of a term and an urgent priority over its standard error, half a
    ticket added to each count: candidates for urgency phrases are positive,
    those for trivial phrases negative.
    """
    texts = ("Ticket_Subject", "Ticket_Description")
    quoted = [r"\Q" + phrase.replace(r"\E", r"\E\\E\Q") + r"\E" for phrase, _ in cfg.lexicon.scoring_terms()]
    silent = tickets.where(F.col("Priority_Level").isin([name for name, _ in cfg.priority_scale]))
    for text in texts if quoted else ():
        silent = silent.where(~S.text_or_empty(text).rlike("|".join(quoted)))
    urgent = F.col("Priority_Level").isin([name for name, ordinal in cfg.priority_scale if ordinal in URGENT_ORDINALS])
    rows = silent.select(urgent.alias("urgent"), *texts)
    for text in texts:
        rows = with_word_terms(rows, text, f"{text}_terms")
    terms = F.array_distinct(F.concat(*[F.col(f"{text}_terms") for text in texts]))
    counts = (
        rows.select("urgent", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if("urgent").alias("urgent_tickets"))
        .where(F.col("tickets") >= min_tickets)
    )
    total = silent.agg(F.count(F.lit(1)).alias("tickets"), F.count_if(urgent).alias("urgent")).first()
    others = F.col("tickets") - F.col("urgent_tickets")
    a, b = F.col("urgent_tickets") + 0.5, others + 0.5
    c, d = F.lit(total["urgent"] + 1.0) - a, F.lit(total["tickets"] - total["urgent"] + 1.0) - b
    return counts.withColumn("strength", F.log(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
