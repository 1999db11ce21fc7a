"""The labelling rule: keyword and resolution-time signals fused into an inferred
severity, compared with the priority a human assigned.

The only shuffle is the per-category median.  It is computed in two steps so
that a category holding a third of all rows never lands in one task as raw
rows: first ``(category, hours)`` pairs are counted with map-side combining
(the shuffle spreads a hot category over its distinct hour values), then an
exact weighted percentile runs over those distinct values only.  The medians
table has one row per distinct category string and is broadcast behind a
size check; everything else is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagelens.config import DEFAULT_CONFIG, AuditConfig
from triagelens.functions import severity as S
from triagelens.session import bounded_broadcast

HOURS = "Resolution_Time_Hours"
CATEGORY = "Issue_Category"

LABEL_COLUMNS: tuple[str, ...] = (
    "kw_sub",
    "kw_desc",
    "kw_total",
    "text_sev",
    "rt_sev",
    "inferred_severity",
    "assigned_severity",
    "severity_delta",
    "mismatch_label",
    "matched_urgency",
    "matched_esc",
    "signal_agreement_pair",
)


def _hours() -> Column:
    return F.col(HOURS)


def category_median_hours(tickets: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Exact median of usable hours per category string (optionally per batch).

    Returns ``batch_cols..., Issue_Category, tickets, hours_rows, median_hours``;
    null categories form no group.  Memory per category is bounded by its
    number of distinct hour values, not by its rows.
    """
    keys = [*batch_cols, CATEGORY]
    usable = S.usable_hours(_hours())
    grouped = tickets.where(F.col(CATEGORY).isNotNull())
    totals = grouped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(usable).alias("hours_rows"),
    )
    value_counts = grouped.where(usable).groupBy(*keys, HOURS).agg(F.count(F.lit(1)).alias("_copies"))
    medians = value_counts.groupBy(*keys).agg(
        F.percentile(F.col(HOURS), F.lit(0.5), F.col("_copies")).alias("median_hours")
    )
    return totals.join(medians, keys, "left").select(*keys, "tickets", "hours_rows", "median_hours")


def category_drift(tickets: DataFrame) -> DataFrame:
    """Median usable hours per category and month of submission, against the category's over all rows.

    Rows are counted by category, month and hours first; both medians then come
    from these counts in one pass.  Rows without a category or, for the months,
    without a date form no group.
    """
    month = F.trunc("Submission_Date", "month").alias("month")
    counts = (
        tickets.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY, month, F.when(S.usable_hours(_hours()), _hours()).alias("hours"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    both = counts.groupingSets([[CATEGORY, "month"], [CATEGORY]], CATEGORY, "month").agg(
        F.sum("copies").alias("tickets"),
        F.coalesce(F.sum(F.when(F.col("hours").isNotNull(), F.col("copies"))), F.lit(0)).alias("hours_rows"),
        F.percentile(F.col("hours"), F.lit(0.5), F.col("copies")).alias("median_hours"),
        F.grouping("month").alias("whole_history"),
    )
    overall = F.max(F.when(F.col("whole_history") == 1, F.col("median_hours"))).over(Window.partitionBy(CATEGORY))
    return (
        both.withColumn("history_median_hours", overall)
        .where("whole_history = 0 AND month IS NOT NULL")
        .withColumn("ratio", F.try_divide("median_hours", "history_median_hours"))
        .drop("whole_history")
    )


def approx_median_hours(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per-category median from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group whatever the group
    size, and its rank error is at most ``n / accuracy``; the default gives
    0.0001 n, well inside a 0.49 n .. 0.51 n band.
    """
    usable = S.usable_hours(_hours())
    return (
        tickets.where(F.col(CATEGORY).isNotNull())
        .groupBy(CATEGORY)
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.percentile_approx(F.when(usable, _hours()), F.lit(0.5), F.lit(accuracy)).alias(
                "approx_median_hours"
            ),
        )
    )


def category_baselines(tickets: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """The medians in the shape the labelling join expects."""
    return category_median_hours(tickets, batch_cols).select(
        *batch_cols, CATEGORY, F.col("median_hours").alias("baseline_hours")
    )


def with_keyword_scores(tickets: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append kw_sub, kw_desc, kw_total and text_sev."""
    terms = cfg.lexicon.scoring_terms()
    kw_sub = S.keyword_score(S.text_or_empty("Ticket_Subject"), terms)
    kw_desc = S.keyword_score(S.text_or_empty("Ticket_Description"), terms)
    return with_text_severity(tickets.withColumns({"kw_sub": kw_sub, "kw_desc": kw_desc}), cfg)


def with_text_severity(scored: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append kw_total and text_sev to a frame that carries kw_sub and kw_desc."""
    return scored.withColumn("kw_total", S.weighted_text_score(F.col("kw_sub"), F.col("kw_desc"), cfg)).withColumn(
        "text_sev", S.text_severity(F.col("kw_total"), cfg)
    )


def with_text_signals(tickets: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append the columns of :func:`with_keyword_scores` and :func:`phrase_columns`, from one search of each text."""
    signals = S.text_signals(S.text_or_empty("Ticket_Subject"), S.text_or_empty("Ticket_Description"), cfg)
    names = ("kw_sub", "kw_desc", "matched_urgency", "matched_esc")
    found = tickets.withColumn("_signals", signals).withColumns({name: F.col("_signals")[name] for name in names})
    return with_text_severity(found.drop("_signals"), cfg)


def with_baselines(
    tickets: DataFrame,
    baselines: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
    batch_cols: Sequence[str] = (),
) -> DataFrame:
    """Attach ``baseline_hours``: the category's median, or the default for a
    null or unknown category.  A known category without usable hours keeps a
    null baseline."""
    keys = [*batch_cols, CATEGORY]
    side = baselines.select(*keys, "baseline_hours").withColumn("_known", F.lit(True))
    side, _ = bounded_broadcast(side, cfg.max_broadcast_rows)
    joined = tickets.join(side, keys, "left")
    baseline = (
        F.when(F.col(CATEGORY).isNull() | F.col("_known").isNull(), F.lit(cfg.default_median_hours))
        .otherwise(F.col("baseline_hours"))
    )
    return joined.withColumn("baseline_hours", baseline).drop("_known")


def with_resolution_severity(tickets: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append ratio and rt_sev to a frame that carries baseline_hours."""
    return tickets.withColumn(
        "ratio", S.resolution_ratio(_hours(), F.col("baseline_hours"), cfg)
    ).withColumn("rt_sev", S.resolution_severity(F.col("ratio"), cfg))


def search_text() -> Column:
    """Subject and description joined by a space, lower-cased; phrases may span both."""
    return F.lower(
        F.concat(
            F.coalesce(F.col("Ticket_Subject"), F.lit("")),
            F.lit(" "),
            F.coalesce(F.col("Ticket_Description"), F.lit("")),
        )
    )


def phrase_columns(cfg: AuditConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The first urgency and escalation phrases found in a ticket, ``matched_urgency`` and ``matched_esc``."""
    text = search_text()
    lex = cfg.lexicon
    return {
        "matched_urgency": S.matched_phrases(text, lex.urgency, cfg.max_urgency_evidence),
        "matched_esc": S.matched_phrases(text, lex.escalation, cfg.max_escalation_evidence),
    }


def label_expressions(cfg: AuditConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Fused severity, delta and flag over text_sev, rt_sev and Priority_Level."""
    inferred = S.fused_severity(F.col("text_sev"), F.col("rt_sev"), cfg.text_signal_weight)
    return {
        "inferred_severity": inferred,
        "assigned_severity": S.priority_ordinal(F.col("Priority_Level"), cfg),
    }


def pseudo_labels(
    tickets: DataFrame,
    cfg: AuditConfig = DEFAULT_CONFIG,
    baselines: DataFrame | None = None,
    batch_cols: Sequence[str] = (),
) -> DataFrame:
    """Label every ticket row; input columns pass through, repeats stay separate.

    ``baselines`` (``batch_cols..., Issue_Category, baseline_hours``) defaults to
    the medians of ``tickets`` itself, per batch when ``batch_cols`` is given.
    Pass saved medians to label tickets one by one, as a stream does.
    """
    passthrough = tickets.columns
    if baselines is None:
        baselines = category_baselines(tickets, batch_cols)
    scored = with_text_signals(tickets, cfg)
    timed = with_resolution_severity(with_baselines(scored, baselines, cfg, batch_cols), cfg)
    labelled = (
        timed.withColumns(label_expressions(cfg))
        .withColumn("severity_delta", (F.col("inferred_severity") - F.col("assigned_severity")).cast("int"))
        .withColumn("signal_agreement_pair", (F.col("text_sev") == F.col("rt_sev")).cast("int"))
        .withColumn(
            "mismatch_label",
            S.mismatch_label(F.col("severity_delta"), F.col("signal_agreement_pair") == 1),
        )
    )
    return labelled.select(*passthrough, *LABEL_COLUMNS)


def keyword_scores(tickets: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_keyword_scores(tickets, cfg).select(
        "Ticket_ID", "Ticket_Subject", "Ticket_Description", "kw_sub", "kw_desc", "kw_total", "text_sev"
    )


def resolution_severity(tickets: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    timed = with_resolution_severity(with_baselines(tickets, category_baselines(tickets), cfg), cfg)
    return timed.select("Ticket_ID", CATEGORY, HOURS, "baseline_hours", "ratio", "rt_sev")


def matched_phrases(tickets: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return tickets.withColumns(phrase_columns(cfg)).select("Ticket_ID", "matched_urgency", "matched_esc")


def ablation_labels(labelled: DataFrame) -> DataFrame:
    """Three labellings per row: text signal only, time signal only, and fused.

    The single-signal variants hold the dropped signal at 1 in the agreement
    test, as the original study did; the fused rows reproduce mismatch_label.
    """
    variants = F.array(
        F.struct(F.lit("text_only").alias("variant"), F.col("text_sev").alias("inferred"),
                 (F.col("text_sev") == 1).alias("agree")),
        F.struct(F.lit("time_only").alias("variant"), F.col("rt_sev").alias("inferred"),
                 (F.col("rt_sev") == 1).alias("agree")),
        F.struct(F.lit("fused").alias("variant"), F.col("inferred_severity").alias("inferred"),
                 (F.col("text_sev") == F.col("rt_sev")).alias("agree")),
    )
    rows = labelled.select("Ticket_ID", "assigned_severity", F.inline(variants))
    delta = (F.col("inferred") - F.col("assigned_severity")).cast("int")
    return rows.select(
        "Ticket_ID",
        "variant",
        F.col("inferred").cast("int").alias("inferred"),
        delta.alias("delta"),
        S.mismatch_label(delta, F.col("agree")).alias("label"),
    )


def fusion_weight_sweep(
    labelled: DataFrame, weights: Sequence[float] = (0.50, 0.55, 0.60, 0.65)
) -> DataFrame:
    """Mismatch rate and agreement with assigned priority for each text weight.

    The weights are exploded per row and aggregated in one pass with partial
    aggregation; no weight is marked best because the objective is undefined.
    """
    w = F.col("text_weight")
    inferred = S.fused_severity(F.col("text_sev"), F.col("rt_sev"), w)
    expanded = labelled.select(
        "text_sev", "rt_sev", "assigned_severity",
        F.explode(F.array(*[F.lit(float(x)) for x in weights])).alias("text_weight"),
    ).withColumn("inferred", inferred)
    delta = F.col("inferred") - F.col("assigned_severity")
    label = S.mismatch_label(delta, F.col("text_sev") == F.col("rt_sev"))
    return (
        expanded.groupBy("text_weight")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.sum(label).cast("bigint").alias("mismatches"),
            F.avg((F.col("inferred") == F.col("assigned_severity")).cast("double")).alias(
                "agreement_with_assigned"
            ),
        )
        .withColumn("mismatch_rate", F.col("mismatches") / F.col("tickets"))
        .select("text_weight", "tickets", "mismatches", "mismatch_rate", "agreement_with_assigned")
        .orderBy("text_weight")
    )


ABLATION_VARIANTS = ("text_only", "time_only", "fused")


def variant_label(variant: str) -> Column:
    """The mismatch label of one ablation variant, from a labelled row's columns."""
    inferred, agree = {
        "text_only": (F.col("text_sev"), F.col("text_sev") == 1),
        "time_only": (F.col("rt_sev"), F.col("rt_sev") == 1),
        "fused": (F.col("inferred_severity"), F.col("text_sev") == F.col("rt_sev")),
    }[variant]
    return S.mismatch_label((inferred - F.col("assigned_severity")).cast("int"), agree)
