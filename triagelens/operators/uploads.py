"""Uploaded ticket batches: conforming raw text lines to the ticket schema,
quarantining lines that fail, and keeping a store of each ticket's latest
labelled version.

Every check is a built-in expression over one line, so conforming is a single
projection; the store merge is one partially aggregated ``max_by`` per
ticket, so a ticket with very many versions is reduced on the map side and
never gathered into one task.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagelens.sources.exports import CSV_OPTIONS
from triagelens.sources.tables import TICKET_FIELDS

# Text that reads as a missing value once trimmed, compared ignoring case.
MISSING_TEXT = ("", "na", "n/a", "null", "nan")

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# Accepted date forms with their parse patterns.
DATE_FORMS = ((r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"), (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"))

VERSION_ORDER = ("uploaded_at", "upload_id", "line_no")


def trimmed(c: Column) -> Column:
    """``c`` without leading and trailing whitespace of any script."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def present(c: Column) -> Column:
    """``c`` unless it is null or reads as missing; otherwise null."""
    return F.when(~F.lower(trimmed(c)).isin(*MISSING_TEXT), c)


def _hours(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _score(text: Column) -> Column:
    t = trimmed(text)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def _date(text: Column) -> Column:
    t = trimmed(text)
    out = F.lit(None).cast("date")
    for pattern, fmt in reversed(DATE_FORMS):
        out = F.when(t.rlike(pattern), F.try_to_timestamp(t, F.lit(fmt)).cast("date")).otherwise(out)
    return out


def conform(uploads: DataFrame) -> DataFrame:
    """Every upload line, typed, with ``reject_reason`` null for accepted lines."""
    text = {name: present(F.col(name)) for name in TICKET_FIELDS}
    text["Ticket_ID"] = trimmed(text["Ticket_ID"])
    hours, score, date = (
        _hours(text["Resolution_Time_Hours"]),
        _score(text["Satisfaction_Score"]),
        _date(text["Submission_Date"]),
    )
    reason = (
        F.when(text["Ticket_ID"].isNull(), F.lit("missing Ticket_ID"))
        .when(text["Resolution_Time_Hours"].isNotNull() & hours.isNull(), F.lit("unreadable Resolution_Time_Hours"))
        .when(text["Satisfaction_Score"].isNotNull() & score.isNull(), F.lit("unreadable Satisfaction_Score"))
        .when(text["Submission_Date"].isNotNull() & date.isNull(), F.lit("unreadable Submission_Date"))
    )
    typed = {**text, "Resolution_Time_Hours": hours, "Satisfaction_Score": score, "Submission_Date": date}
    return uploads.select(
        "upload_id",
        "uploaded_at",
        "line_no",
        *[typed[name].alias(name) for name in TICKET_FIELDS],
        reason.alias("reject_reason"),
    )


def accepted(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def quarantine(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("reject_reason").isNotNull()).select("upload_id", "line_no", "reject_reason")


def latest_versions(versions: DataFrame, key: str = "Ticket_ID") -> DataFrame:
    """One row per ``key``: the version latest by upload time, upload id, then line.

    Merging is associative and idempotent: merging a batch that is older than
    or already in the store leaves it unchanged, so re-running after a stop
    gives the same store.
    """
    rest = [c for c in versions.columns if c != key]
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    latest = versions.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in rest])


def merge_into_store(store: DataFrame | None, batch: DataFrame, key: str = "Ticket_ID") -> DataFrame:
    """The store after merging ``batch`` into it (``store`` None for an empty store)."""
    both = batch if store is None else store.unionByName(batch.select(*store.columns))
    return latest_versions(both, key)


def version_history(labelled: DataFrame) -> DataFrame:
    """Every version of each ticket with the time it was valid and what it changed.

    ``labelled`` holds accepted, labelled upload lines.  An upload gives a ticket
    one version, its last line there; a version is valid until the ticket's
    next one.  Repeated lines are reduced before versions are ordered, so no
    ticket brings more rows together than there are uploads.
    """
    fields = [name for name in TICKET_FIELDS if name != "Ticket_ID"]
    carried = ["line_no", "uploaded_at", *fields, "severity_delta", "mismatch_label"]
    last = labelled.groupBy("Ticket_ID", "upload_id").agg(F.max_by(F.struct(*carried), "line_no").alias("version"))
    in_order = Window.partitionBy("Ticket_ID").orderBy("version.uploaded_at", "upload_id")
    versions = last.select(
        "Ticket_ID",
        "upload_id",
        "version",
        F.row_number().over(in_order).alias("version_no"),
        F.lag("version").over(in_order).alias("previous"),
        F.lead("version.uploaded_at").over(in_order).alias("valid_to"),
    )
    changes = [F.when(~F.col(f"version.{f}").eqNullSafe(F.col(f"previous.{f}")), F.lit(f)) for f in fields]
    return versions.select(
        "Ticket_ID",
        "upload_id",
        "version.line_no",
        "version_no",
        F.col("version.uploaded_at").alias("valid_from"),
        "valid_to",
        F.when(F.col("version_no") > 1, F.array_compact(F.array(*changes)))
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_fields"),
        "version.severity_delta",
        "version.mismatch_label",
        F.coalesce(F.col("version.mismatch_label") != F.col("previous.mismatch_label"), F.lit(False)).alias(
            "verdict_changed"
        ),
    )


def csv_layouts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The header lines found in the CSV files below ``path``, each with its files.

    Only the first line of each file leaves its task.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    first = (
        lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("nth"))
        .where("file_block_start = 0")
        .groupBy("file_path")
        .agg(F.min_by("value", "nth").alias("header"))
    )
    layouts: dict[str, list[str]] = {}
    for row in first.orderBy("file_path").toLocalIterator():
        layouts.setdefault(row["header"].strip("\ufeff\r"), []).append(row["file_path"])
    return layouts


def read_ticket_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files below ``path``, typed by the same rules as uploads.

    Fields are found by the names in each file's header, in any order; other
    columns are ignored and absent ones are null.  Files of one layout are read
    together.  Returns ``upload_id``, the ticket fields and ``reject_reason``,
    which is null for accepted records.
    """
    upload_id = F.regexp_extract("_metadata.file_path", r"[/=]([0-9]+)\.csv(?=/|$)", 1).try_cast("bigint")
    lines = spark.createDataFrame([], f"upload_id long, {', '.join(f'{name} string' for name in TICKET_FIELDS)}")
    for header, files in csv_layouts(spark, path).items():
        names = [name.strip() for name in next(csv.reader([header]), [])]
        known = [n in TICKET_FIELDS and n not in names[:at] for at, n in enumerate(names)]
        schema = ", ".join(f"{n if ok else f'_other_{at}'} string" for at, (n, ok) in enumerate(zip(names, known)))
        options = CSV_OPTIONS | {"multiLine": "true", "lineSep": "\n"}
        raw = spark.read.schema(schema).options(**options).csv(files)
        lines = lines.unionByName(
            raw.select(upload_id.alias("upload_id"), *[n for n in TICKET_FIELDS if n in names]), allowMissingColumns=True
        )
    unknown = {"uploaded_at": F.lit(None).cast("timestamp"), "line_no": F.lit(None).cast("int")}
    return conform(lines.withColumns(unknown)).drop(*unknown)
