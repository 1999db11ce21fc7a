"""Declared schemas and readers for the ticket tables and the fixed lookup tables.

Every reader states its schema instead of inferring it, so a file whose types
drift fails at the scan rather than deep inside a job.  The lookup tables are
configuration: they are read once, checked to be small, and turned into an
:class:`~triagelens.config.AuditConfig` whose values become literals in the
plan (constant-folded by Catalyst, no join needed).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from triagelens.config import DEFAULT_CONFIG, AuditConfig, Lexicon

TICKET_FIELDS: tuple[str, ...] = (
    "Ticket_ID",
    "Ticket_Subject",
    "Ticket_Description",
    "Issue_Category",
    "Priority_Level",
    "Ticket_Channel",
    "Resolution_Time_Hours",
    "Satisfaction_Score",
    "Customer_Email",
    "Customer_Name",
    "Submission_Date",
    "Assigned_Agent",
)

TICKET_SCHEMA = T.StructType(
    [
        T.StructField("Ticket_ID", T.StringType()),
        T.StructField("Ticket_Subject", T.StringType()),
        T.StructField("Ticket_Description", T.StringType()),
        T.StructField("Issue_Category", T.StringType()),
        T.StructField("Priority_Level", T.StringType()),
        T.StructField("Ticket_Channel", T.StringType()),
        T.StructField("Resolution_Time_Hours", T.DoubleType()),
        T.StructField("Satisfaction_Score", T.IntegerType()),
        T.StructField("Customer_Email", T.StringType()),
        T.StructField("Customer_Name", T.StringType()),
        T.StructField("Submission_Date", T.DateType()),
        T.StructField("Assigned_Agent", T.StringType()),
    ]
)

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(name, T.StringType()) for name in TICKET_FIELDS]
)

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
    + list(TICKET_SCHEMA.fields)
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("phrase", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

CATEGORY_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("baseline_severity", T.IntegerType()),
    ]
)

CHANNEL_WEIGHTS_SCHEMA = T.StructType(
    [T.StructField("channel", T.StringType()), T.StructField("weight", T.DoubleType())]
)

PRIORITY_SCALE_SCHEMA = T.StructType(
    [T.StructField("priority", T.StringType()), T.StructField("ordinal", T.IntegerType())]
)

SCHEMAS = {
    "ticket_history": TICKET_SCHEMA,
    "ticket_uploads": UPLOAD_SCHEMA,
    "ticket_arrivals": ARRIVAL_SCHEMA,
    "severity_lexicon": LEXICON_SCHEMA,
    "category_weights": CATEGORY_WEIGHTS_SCHEMA,
    "channel_weights": CHANNEL_WEIGHTS_SCHEMA,
    "priority_scale": PRIORITY_SCALE_SCHEMA,
}

# Lookup tables hold configuration; anything larger is a wrong path, not data.
MAX_LOOKUP_ROWS = 10_000


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``source_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ticket_history")


def _collect_small(df: DataFrame, name: str) -> list:
    rows = df.limit(MAX_LOOKUP_ROWS + 1).collect()
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(f"lookup table {name} exceeds {MAX_LOOKUP_ROWS} rows")
    return rows


def lexicon_from_rows(rows) -> Lexicon:
    """Build the ordered phrase lists from severity_lexicon rows."""
    by_kind: dict[str, list[tuple[int, str, float]]] = {}
    for r in rows:
        by_kind.setdefault(r["kind"], []).append((r["position"], r["phrase"], r["weight"]))
    for items in by_kind.values():
        items.sort()

    def phrases(kind: str) -> tuple[str, ...]:
        return tuple(p for _, p, _ in by_kind.get(kind, []))

    def weight(kind: str, default: float) -> float:
        weights = {w for _, _, w in by_kind.get(kind, [])}
        if len(weights) > 1:
            raise ValueError(f"phrases of kind {kind} carry different weights: {weights}")
        return weights.pop() if weights else default

    return Lexicon(
        urgency=phrases("urgency"),
        trivial=phrases("trivial"),
        escalation=phrases("escalation"),
        urgency_weight=weight("urgency", 2.0),
        trivial_weight=weight("trivial", -1.5),
    )


def load_config(
    spark: SparkSession,
    source_dir: str,
    base: AuditConfig = DEFAULT_CONFIG,
    tables: tuple[str, ...] = ("severity_lexicon", "priority_scale", "category_weights", "channel_weights"),
) -> AuditConfig:
    """Overlay the lookup tables found in ``source_dir`` onto ``base``."""
    cfg = base
    if "severity_lexicon" in tables:
        rows = _collect_small(read_table(spark, source_dir, "severity_lexicon"), "severity_lexicon")
        cfg = replace(cfg, lexicon=lexicon_from_rows(rows))
    if "priority_scale" in tables:
        rows = _collect_small(read_table(spark, source_dir, "priority_scale"), "priority_scale")
        cfg = replace(cfg, priority_scale=tuple((r["priority"], r["ordinal"]) for r in rows))
    if "category_weights" in tables:
        rows = _collect_small(read_table(spark, source_dir, "category_weights"), "category_weights")
        cfg = replace(
            cfg, category_baseline=tuple((r["category"], r["baseline_severity"]) for r in rows)
        )
    if "channel_weights" in tables:
        rows = _collect_small(read_table(spark, source_dir, "channel_weights"), "channel_weights")
        cfg = replace(cfg, channel_weight=tuple((r["channel"], r["weight"]) for r in rows))
    return cfg
