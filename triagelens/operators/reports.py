"""Profiling and audit reports over raw or labelled tickets.

Every report is one grouped aggregate with map-side partial aggregation, so a
hot key (an automated account filing a tenth of all tickets) costs one partial
row per task rather than a skewed reducer.  Exact quantiles go through
``(key, value)`` counts first and a weighted percentile second, which bounds
the state per group by its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagelens.config import DEFAULT_CONFIG, AuditConfig
from triagelens.functions import severity as S
from triagelens.session import join_small

HOURS = "Resolution_Time_Hours"


def _flag() -> Column:
    return F.col("mismatch_label") == 1


def _hidden() -> Column:
    return _flag() & (F.col("inferred_severity") > F.col("assigned_severity"))


def grouped_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentages: Sequence[float]
) -> DataFrame:
    """Exact interpolated percentiles of the usable values of ``value`` per group.

    Returns ``keys..., p_0, p_1, ...``; a group without usable values is absent.
    """
    usable = df.where(S.usable_hours(F.col(value)))
    counts = usable.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [
        F.percentile(F.col(value), F.lit(float(p)), F.col("_copies")).alias(f"p_{i}")
        for i, p in enumerate(percentages)
    ]
    if keys:
        return counts.groupBy(*keys).agg(*aggs)
    return counts.agg(*aggs)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value, largest first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("tickets"))
        .orderBy(F.desc("tickets"), F.col(column))
    )


def priority_distribution(tickets: DataFrame) -> DataFrame:
    return value_counts(tickets, "Priority_Level")


def category_distribution(tickets: DataFrame) -> DataFrame:
    return value_counts(tickets, "Issue_Category")


def resolution_summary(tickets: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of usable hours.

    Moments come from the raw rows; quartiles from distinct-value counts.  The
    two one-row results are stacked and folded together, with no join.
    """
    h = F.col(HOURS)
    usable = tickets.where(S.usable_hours(h))
    moments = usable.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(h).alias("mean"),
        F.stddev_samp(h).alias("std"),
        F.min(h).alias("min"),
        F.max(h).alias("max"),
    ).withColumns({"p25": F.lit(None).cast("double"), "p50": F.lit(None).cast("double"),
                   "p75": F.lit(None).cast("double")})
    quartiles = grouped_percentiles(tickets, [], HOURS, (0.25, 0.5, 0.75)).select(
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("std"),
        F.lit(None).cast("double").alias("min"),
        F.lit(None).cast("double").alias("max"),
        F.col("p_0").alias("p25"),
        F.col("p_1").alias("p50"),
        F.col("p_2").alias("p75"),
    )
    both = moments.unionByName(quartiles)
    return both.agg(
        F.max("n").alias("n"),
        F.max("mean").alias("mean"),
        F.max("std").alias("std"),
        F.max("min").alias("min"),
        F.max("p25").alias("p25"),
        F.max("p50").alias("p50"),
        F.max("p75").alias("p75"),
        F.max("max").alias("max"),
    )


def median_hours_by_priority(tickets: DataFrame) -> DataFrame:
    """Exact median hours per non-null priority string, ascending."""
    groups = tickets.where(F.col("Priority_Level").isNotNull()).groupBy("Priority_Level").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    medians = grouped_percentiles(
        tickets.where(F.col("Priority_Level").isNotNull()), ["Priority_Level"], HOURS, (0.5,)
    )
    return (
        groups.join(medians, "Priority_Level", "left")
        .select("Priority_Level", F.col("p_0").alias("median_hours"))
        .orderBy(F.asc_nulls_last("median_hours"), "Priority_Level")
    )


def signal_distribution(labelled: DataFrame) -> DataFrame:
    """Rows per band of each signal."""
    bands = labelled.select(
        F.inline(
            F.array(
                F.struct(F.lit("text_sev").alias("signal"), F.col("text_sev").alias("band")),
                F.struct(F.lit("rt_sev").alias("signal"), F.col("rt_sev").alias("band")),
            )
        )
    )
    return bands.groupBy("signal", "band").agg(F.count(F.lit(1)).alias("tickets")).orderBy("signal", "band")


def signal_agreement(labelled: DataFrame) -> DataFrame:
    """Share of rows whose two signals agree, rounded as saved with a run."""
    return labelled.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("signal_agreement_pair"), F.lit(0)).cast("bigint").alias("agreeing"),
    ).withColumn(
        "signal_agreement_pairwise", F.round(F.try_divide(F.col("agreeing"), F.col("tickets")), 4)
    )


def label_summary(labelled: DataFrame) -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(_flag()).alias("mismatches"),
        F.count_if(F.col("severity_delta") > 0).alias("positive_deltas"),
        F.count_if(F.col("severity_delta") < 0).alias("negative_deltas"),
    ).select(
        "tickets",
        "mismatches",
        F.try_divide(F.col("mismatches"), F.col("tickets")).alias("mismatch_rate"),
        "positive_deltas",
        "negative_deltas",
    )


def delta_distribution(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy("severity_delta").agg(F.count(F.lit(1)).alias("tickets")).orderBy("severity_delta")
    )


def priority_crosstab(labelled: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Assigned priority string by inferred severity name, zero-filled.

    One conditional count per severity name, then an unpivot: every priority
    present gets all four names without joining against a name list.
    """
    names = sorted(cfg.priority_scale, key=lambda p: p[1])
    counts = (
        labelled.where(F.col("Priority_Level").isNotNull())
        .groupBy("Priority_Level")
        .agg(*[F.count_if(F.col("inferred_severity") == ordinal).alias(name) for name, ordinal in names])
    )
    return counts.unpivot(
        "Priority_Level", [name for name, _ in names], "inferred_name", "tickets"
    ).orderBy("Priority_Level", "inferred_name")


def flagged_crosstab(labelled: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    return priority_crosstab(labelled.where(_flag()), cfg)


def audit_kpis(labelled: DataFrame) -> DataFrame:
    """Total, flagged and their share, with hidden crises and false alarms among flagged."""
    return labelled.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_flag()).alias("flagged"),
        F.count_if(_hidden()).alias("hidden_crises"),
    ).select(
        "total",
        "flagged",
        F.try_divide(F.col("flagged") * F.lit(100.0), F.col("total")).alias("flagged_pct"),
        "hidden_crises",
        (F.col("flagged") - F.col("hidden_crises")).alias("false_alarms"),
    )


def mismatch_type_share(labelled: DataFrame) -> DataFrame:
    kind = F.when(F.col("inferred_severity") > F.col("assigned_severity"), F.lit("Hidden Crisis")).otherwise(
        F.lit("False Alarm")
    )
    counts = labelled.where(_flag()).groupBy(kind.alias("mismatch_type")).agg(F.count(F.lit(1)).alias("tickets"))
    # At most two rows reach this window.
    total = F.sum("tickets").over(Window.partitionBy())
    return counts.withColumn("pct", F.col("tickets") * F.lit(100.0) / total).orderBy("mismatch_type")


def _rate_columns(extra: Sequence[Column] = ()) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(_flag()).alias("flagged"),
        F.count_if(_hidden()).alias("hidden_crises"),
        *extra,
    ]


def _finish_rates(df: DataFrame, key: str, extra: Sequence[str] = ()) -> DataFrame:
    return df.select(
        key,
        "tickets",
        "flagged",
        "hidden_crises",
        (F.col("flagged") - F.col("hidden_crises")).alias("false_alarms"),
        (F.col("flagged") / F.col("tickets")).alias("flagged_rate"),
        *extra,
    )


def agent_mismatch_rate(labelled: DataFrame) -> DataFrame:
    """Per assigned agent; rows without an agent form one null group."""
    agg = labelled.groupBy("Assigned_Agent").agg(*_rate_columns())
    return _finish_rates(agg, "Assigned_Agent").orderBy(F.desc("flagged_rate"), "Assigned_Agent")


def normalised_email(email: Column) -> Column:
    """Address trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))


def customer_mismatch_rate(labelled: DataFrame) -> DataFrame:
    """Per customer address; case and padding variants are one customer.

    The largest customer owns about a tenth of all rows; partial aggregation
    reduces it to one row per task before the shuffle.
    """
    keyed = labelled.withColumn("customer_email", normalised_email(F.col("Customer_Email")))
    agg = keyed.where(F.col("customer_email").isNotNull()).groupBy("customer_email").agg(*_rate_columns())
    return _finish_rates(agg, "customer_email").orderBy(F.desc("tickets"), "customer_email")


def monthly_mismatch_trend(labelled: DataFrame) -> DataFrame:
    keyed = labelled.where(F.col("Submission_Date").isNotNull()).withColumn(
        "month", F.trunc(F.col("Submission_Date"), "month")
    )
    agg = keyed.groupBy("month").agg(*_rate_columns())
    return _finish_rates(agg, "month").orderBy("month")


def channel_mismatch_rate(labelled: DataFrame) -> DataFrame:
    agg = (
        labelled.where(F.col("Ticket_Channel").isNotNull())
        .groupBy("Ticket_Channel")
        .agg(*_rate_columns([F.avg(F.when(_flag(), F.col("severity_delta"))).alias("mean_delta_flagged")]))
    )
    return _finish_rates(agg, "Ticket_Channel", ["mean_delta_flagged"]).orderBy("Ticket_Channel")


def category_mismatch_rate(labelled: DataFrame, medians: DataFrame) -> DataFrame:
    """Rows, flagged rows and their percentage per category, with its median hours.

    ``medians`` is the per-category median table the labels were built with;
    both sides are small aggregates keyed by category.
    """
    agg = (
        labelled.where(F.col("Issue_Category").isNotNull())
        .groupBy("Issue_Category")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(_flag()).alias("mismatches"))
    )
    return (
        agg.join(medians.select("Issue_Category", "median_hours"), "Issue_Category", "left")
        .select(
            "Issue_Category",
            "median_hours",
            "total",
            "mismatches",
            (F.col("mismatches") * F.lit(100.0) / F.col("total")).alias("mismatch_pct"),
        )
        .orderBy("mismatch_pct", "Issue_Category")
    )


def delta_heatmap(labelled: DataFrame) -> DataFrame:
    """Mean delta of flagged rows per category and channel; empty cells are absent."""
    return (
        labelled.where(_flag() & F.col("Issue_Category").isNotNull() & F.col("Ticket_Channel").isNotNull())
        .groupBy("Issue_Category", "Ticket_Channel")
        .agg(F.count(F.lit(1)).alias("flagged"), F.avg("severity_delta").alias("mean_delta"))
        .orderBy("Issue_Category", "Ticket_Channel")
    )


def assigned_agreement(labelled: DataFrame) -> DataFrame:
    """How often each signal, and their fusion, equals the assigned severity."""
    a = F.col("assigned_severity")
    return labelled.agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg((F.col("text_sev") == a).cast("double")).alias("text_agreement"),
        F.avg((F.col("rt_sev") == a).cast("double")).alias("time_agreement"),
        F.avg((F.col("inferred_severity") == a).cast("double")).alias("fused_agreement"),
    )


def flagged_sample(labelled: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, flagged)`` flagged rows, drawn by a seeded hash of row content.

    The draw is a top-n by hash, so each task keeps at most ``n`` rows and the
    result does not depend on partitioning; equal hashes are ordered by the
    row's own fields.
    """
    flagged = labelled.where(_flag())
    content = [F.col(c) for c in flagged.columns if c not in ("matched_urgency", "matched_esc")]
    draw = F.xxhash64(F.lit(seed), *content)
    keyed = flagged.select(
        draw.alias("_draw"),
        "Ticket_ID",
        "Priority_Level",
        "kw_total",
        HOURS,
        S.mismatch_type(F.col("inferred_severity") - F.col("assigned_severity")).alias("mismatch_type"),
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(flagged.columns)
          if c not in ("matched_urgency", "matched_esc")],
    )
    tie_break = [F.col(c) for c in keyed.columns if c.startswith("_k")]
    return keyed.orderBy(F.col("_draw"), *tie_break).limit(n).select(
        "Ticket_ID", "Priority_Level", "kw_total", HOURS, "mismatch_type"
    )


def agent_fatigue_curve(received: DataFrame) -> DataFrame:
    """Flagged tickets by how many the same agent had already received that UTC day.

    ``received`` holds labelled submissions with ``received_at`` and
    ``submission_id``; those without an agent take no part.
    ``expected_flagged`` gives each ticket its agent's share of flagged ones over
    all days, so busy agents are compared with themselves.  Tickets are ranked
    within a minute and the minutes before are added as counts, so not even an
    agent with most of the tickets fills one task.
    """
    seconds = F.unix_seconds("received_at")
    rows = received.where(F.col("Assigned_Agent").isNotNull()).select(
        F.col("Assigned_Agent").alias("agent"),
        (seconds - F.pmod(seconds, F.lit(86_400))).alias("day"),
        (seconds - F.pmod(seconds, F.lit(60))).alias("minute"),
        "received_at",
        "submission_id",
        (F.col("mismatch_label") == 1).cast("int").alias("flag"),
    )
    earlier = Window.partitionBy("agent", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("agent", "day", "minute").count()
        .select("agent", "minute", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("agent", "minute").orderBy("received_at", "submission_id")) - 1
    by_agent = (
        rows.withColumn("within", within)
        .join(before, ["agent", "minute"])
        .groupBy("agent", (F.col("before") + F.col("within")).alias("prior_tickets"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.sum("flag").alias("flagged"))
    )
    shares = rows.groupBy("agent").agg(F.avg("flag").alias("share"))
    return (
        join_small(by_agent, shares, "agent")
        .groupBy("prior_tickets")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("flagged").alias("flagged"),
            F.sum(F.col("tickets") * F.col("share")).alias("expected_flagged"),
        )
        .select("prior_tickets", "tickets", "flagged", (F.col("flagged") / F.col("tickets")).alias("flagged_rate"), "expected_flagged")
    )
