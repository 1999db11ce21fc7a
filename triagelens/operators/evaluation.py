"""Evaluation of a scored ticket table and the reviewer-facing views of it.

A scored table is any labelled table with ``pred_mismatch`` (0/1) and
``pred_confidence`` (P(mismatch)) added, whether the scores come from the
trained model or from elsewhere.  Every metric is one global aggregate of
conditional counts, merged partially per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelens.config import DEFAULT_CONFIG, AuditConfig
from triagelens.functions import severity as S
from triagelens.functions.formatting import percent_text

EXPORT_COLUMNS: tuple[str, ...] = (
    "Ticket_ID",
    "Ticket_Subject",
    "Priority_Level",
    "pred_label",
    "pred_confidence",
    "pred_mismatch",
    "inferred_severity",
    "assigned_severity",
    "severity_delta",
    "Issue_Category",
    "Ticket_Channel",
)


def prediction_label(pred: Column) -> Column:
    return F.when(pred == 1, F.lit("Mismatch")).otherwise(F.lit("Consistent"))


def _cells(scored: DataFrame) -> DataFrame:
    y, p = F.col("mismatch_label"), F.col("pred_mismatch")
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Rows per (true label, prediction); always four rows."""
    cells = _cells(scored)
    return cells.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(y).alias("mismatch_label"), F.lit(p).alias("pred_mismatch"),
                             F.col(cell).alias("tickets"))
                    for y, p, cell in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
                ],
            )
        )
    )


def _safe(num: Column, den: Column) -> Column:
    """num / den with 0/0 read as 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _per_class(cells: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    out = cells.withColumns(
        {
            "support_0": tn + fp,
            "support_1": fn + tp,
            "precision_0": _safe(tn, tn + fn),
            "recall_0": _safe(tn, tn + fp),
            "precision_1": _safe(tp, tp + fp),
            "recall_1": _safe(tp, tp + fn),
            "accuracy": _safe(tn + tp, tn + fp + fn + tp),
        }
    )
    for k in ("0", "1"):
        p, r = F.col(f"precision_{k}"), F.col(f"recall_{k}")
        out = out.withColumn(f"f1_{k}", _safe(F.lit(2.0) * p * r, p + r))
    return out


def classifier_metrics(scored: DataFrame, digits: int | None = 4) -> DataFrame:
    """Accuracy, macro F1 and each class's recall; rounded unless ``digits`` is None."""
    m = _per_class(_cells(scored))

    def r(c: Column) -> Column:
        return F.round(c, digits) if digits is not None else c

    return m.select(
        r(F.col("accuracy")).alias("accuracy"),
        r((F.col("f1_0") + F.col("f1_1")) / F.lit(2.0)).alias("macro_f1"),
        r(F.col("recall_0")).alias("recall_consistent"),
        r(F.col("recall_1")).alias("recall_mismatch"),
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    m = _per_class(_cells(scored)).withColumn("total", F.col("support_0") + F.col("support_1"))

    def weighted(metric: str) -> Column:
        return _safe(
            F.col(f"{metric}_0") * F.col("support_0") + F.col(f"{metric}_1") * F.col("support_1"), F.col("total")
        )

    null = F.lit(None).cast("double")

    def row(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"),
            precision.alias("precision"),
            recall.alias("recall"),
            f1.alias("f1"),
            support.alias("support"),
        )

    rows = F.array(
        row("Consistent", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), F.col("support_0")),
        row("Mismatch", F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), F.col("support_1")),
        row("accuracy", null, null, F.col("accuracy"), F.col("total")),
        row(
            "macro avg",
            (F.col("precision_0") + F.col("precision_1")) / 2.0,
            (F.col("recall_0") + F.col("recall_1")) / 2.0,
            (F.col("f1_0") + F.col("f1_1")) / 2.0,
            F.col("total"),
        ),
        row("weighted avg", weighted("precision"), weighted("recall"), weighted("f1"), F.col("total")),
    )
    return m.select(F.inline(rows))


def quality_gate(
    metrics: DataFrame, agreement: DataFrame | None = None, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per metric with its threshold and verdict, and an overall 'all' row.

    ``metrics`` is a one-row frame of unrounded metrics; ``agreement`` may add
    ``signal_agreement_pairwise``, which has no threshold and always passes.
    """
    gates = dict(cfg.quality_gates)
    cols = list(gates)
    long = metrics.select(*[F.col(c).cast("double") for c in cols]).unpivot([], cols, "metric", "value")
    if agreement is not None:
        extra = agreement.select(F.col("signal_agreement_pairwise").cast("double"))
        long = long.unionByName(extra.unpivot([], ["signal_agreement_pairwise"], "metric", "value"))
    threshold = F.try_element_at(S.literal_map([(k, float(v)) for k, v in gates.items()]), F.col("metric"))
    checked = long.withColumn("threshold", threshold).withColumn(
        "passed", F.when(F.col("threshold").isNull(), F.lit(True)).otherwise(F.col("value") >= F.col("threshold"))
    )
    overall = checked.agg(F.bool_and(F.when(F.col("threshold").isNotNull(), F.col("passed"))).alias("passed")).select(
        F.lit("all").alias("metric"),
        F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("double").alias("threshold"),
        F.coalesce(F.col("passed"), F.lit(True)).alias("passed"),
    )
    return checked.select("metric", "value", "threshold", "passed").unionByName(overall)


def probability_histogram(scored: DataFrame, bins: int = 40) -> DataFrame:
    """Counts of P(mismatch) in ``bins`` equal bins over each true class's own range.

    The per-class ranges form a table of at most two rows, broadcast to the
    scan; bins are zero-filled by exploding a bin sequence on that table.
    """
    p = F.col("pred_confidence")
    ranges = scored.groupBy("mismatch_label").agg(F.min(p).alias("lo"), F.max(p).alias("hi"))
    ranges = ranges.select(
        "mismatch_label",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per class: at most two rows are broadcast.
    joined = scored.select("mismatch_label", "pred_confidence").join(F.broadcast(ranges), "mismatch_label")
    guess = F.floor((p - F.col("lo")) / F.col("width")).cast("int") + 1

    def lower_edge(b: Column) -> Column:
        return F.col("lo") + (b - 1).cast("double") * F.col("width")

    fixed = (
        F.when(p < lower_edge(F.col("_b")), F.col("_b") - 1)
        .when(p >= lower_edge(F.col("_b") + 1), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    binned = (
        joined.withColumn("_b", guess)
        .withColumn("bin", F.greatest(F.lit(1), F.least(F.lit(bins), fixed)))
        .groupBy("mismatch_label", "bin")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    grid = ranges.select("mismatch_label", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(binned, ["mismatch_label", "bin"], "left")
        .select(
            "mismatch_label",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1).cast("double") * F.col("width")).alias("lower"),
            (F.col("lo") + F.col("bin").cast("double") * F.col("width")).alias("upper"),
            F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
        )
        .orderBy("mismatch_label", "bin")
    )


def holdout_logloss(scored: DataFrame, eps: float = 1e-15) -> DataFrame:
    """Mean negative log-likelihood of the true label under P(mismatch)."""
    p = F.when(F.col("mismatch_label") == 1, F.col("pred_confidence")).otherwise(1.0 - F.col("pred_confidence"))
    clipped = F.least(F.lit(1.0 - eps), F.greatest(F.lit(eps), p))
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(-F.log(clipped)).alias("logloss"))


def prediction_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Tickets per predicted label, each row repeating the batch totals.

    With ``by`` (for example ``upload_id``) every batch gets its own summary.

    Per-label counts and batch totals come from one aggregate; the batch
    figures are attached by exploding the label counts, not by a join.
    """
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("pred_mismatch") == 1).alias("predicted_mismatches"),
        F.avg("signal_agreement_pair").alias("signal_agreement"),
    )
    labels = F.array(
        F.struct(F.lit("Mismatch").alias("pred_label"), F.col("predicted_mismatches").alias("tickets")),
        F.struct(F.lit("Consistent").alias("pred_label"),
                 (F.col("total") - F.col("predicted_mismatches")).alias("tickets")),
    )
    return (
        agg.select("*", F.inline(labels))
        .where(F.col("tickets") > 0)
        .select(
            *by,
            "pred_label",
            "tickets",
            "total",
            "predicted_mismatches",
            (F.col("predicted_mismatches") * F.lit(100.0) / F.col("total")).alias("mismatch_pct"),
            "signal_agreement",
        )
    )


def flagged_queue(scored: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row the model flags with the fields reviewers see; displays take the first 50 by id."""
    return scored.where(F.col("pred_mismatch") == 1).select(
        "Ticket_ID",
        "Ticket_Subject",
        "Priority_Level",
        "pred_label",
        "pred_confidence",
        "inferred_severity",
        S.severity_name(F.col("inferred_severity"), cfg).alias("inferred_name"),
        percent_text(F.col("pred_confidence")).alias("confidence_text"),
        "severity_delta",
        "Issue_Category",
        "Ticket_Channel",
    )


def first_by_id(df: DataFrame, n: int = 50, key: str = "Ticket_ID") -> DataFrame:
    """The first ``n`` rows in id order, for display."""
    return df.orderBy(key).limit(n)


def manual_review_queue(scored: DataFrame) -> DataFrame:
    """Rows the model calls consistent although the severity delta is not zero."""
    return scored.where((F.col("pred_mismatch") == 0) & (F.col("severity_delta") != 0)).select(
        "Ticket_ID",
        S.mismatch_type(F.col("severity_delta")).alias("mismatch_type"),
        "severity_delta",
        "pred_confidence",
        percent_text(F.col("pred_confidence")).alias("confidence_text"),
    )


def export_frame(scored: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """The export columns that are present, in export order."""
    present = [c for c in columns if c in scored.columns]
    return scored.select(*present)
