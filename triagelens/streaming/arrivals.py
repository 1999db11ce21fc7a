"""The ticket submission stream: de-duplication, hourly flag counts and
scoring of each submission as it arrives.

Every query reads the arrivals with a declared schema through ``readStream``.
The submission kept of each ticket lives in Spark's state store; a batch only
touches the tickets it holds and writes what changed to a folder named after
the batch.  A batch that runs again after a stop starts from the state before
it and replaces its own folder, so with the checkpoint in a lasting folder a
stopped stream goes on without losing or repeating rows.

Labels never use the stream's own medians: category medians come from
history and are fixed before the stream starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelens.config import DEFAULT_CONFIG, AuditConfig
from triagelens.operators import evidence as V
from triagelens.operators import labeling as L
from triagelens.operators import model as M
from triagelens.session import shared_dir
from triagelens.sources import exports as X
from triagelens.sources.tables import ARRIVAL_SCHEMA
from triagelens.sources.versions import read_if_present

RECEIPT_ORDER = ("received_at", "submission_id")


# Each batch costs a round over all state, whose tasks report to the driver, so many small files share one.
BATCH_BYTES = 256 << 20


def arrival_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arrivals read as a stream of Parquet files with the declared schema, batches of ``BATCH_BYTES`` unless set."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(ARRIVAL_SCHEMA).option(*limit).parquet(path)


def first_received(submissions: DataFrame, key: str = "Ticket_ID") -> DataFrame:
    """One row per ``key``: the submission received first, ties to the smaller id.

    A partially aggregated ``min_by``, so many copies of one ticket are
    reduced on the map side.
    """
    rest = [c for c in submissions.columns if c != key]
    order = F.struct(*[F.col(c) for c in RECEIPT_ORDER])
    first = submissions.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), order).alias("_v"))
    return first.select(*[F.col(f"_v.{c}").alias(c) if c != key else F.col(key) for c in submissions.columns])


def run_stream(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> None:
    """Process everything available now, batch by batch, then stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def utc_hour(moment: Column) -> Column:
    """The start of the UTC hour of ``moment``, whatever the session's time zone."""
    seconds = F.unix_seconds(moment)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def hourly_counts(labelled: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Submissions, flagged, hidden crises and false alarms per UTC hour of submission, and per value of ``by``."""
    flagged = F.col("mismatch_label") == 1
    return (
        labelled.groupBy(*by, utc_hour(F.col("submitted_at")).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_if(flagged).alias("flagged"),
            F.count_if(flagged & (F.col("severity_delta") > 0)).alias("hidden_crises"),
        )
        .withColumn("false_alarms", F.col("flagged") - F.col("hidden_crises"))
    )


def keep_first_received(spark: SparkSession, source_path: str, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stream's result in ``root`` up to date and return the submission received first of each ticket.

    The state holds one submission per ticket for as long as the stream lives,
    as a copy received earlier may come in at any time.
    """

    def handle(changed: DataFrame, batch_id: int) -> None:
        X.write_table(changed, f"{root}/changes/batch={batch_id}")

    first = first_received(arrival_stream(spark, source_path, files_per_trigger))
    run_stream(first, handle, f"{root}/_checkpoint", "update")
    reader = spark.read.schema(ARRIVAL_SCHEMA)
    changes = read_if_present(lambda: reader.parquet(f"{root}/changes"))
    # A ticket changes again only if a copy with an earlier receipt came later.
    return first_received(spark.createDataFrame([], ARRIVAL_SCHEMA) if changes is None else changes.drop("batch"))


def mismatch_type() -> Column:
    """'Consistent' unless flagged, then 'Hidden Crisis' when under-triaged, else 'False Alarm'."""
    return (
        F.when(F.col("pred_mismatch") == 0, F.lit("Consistent"))
        .when(F.col("severity_delta") > 0, F.lit("Hidden Crisis"))
        .otherwise(F.lit("False Alarm"))
    )


def score_arrivals(
    spark: SparkSession,
    source_path: str,
    output: str,
    baselines: DataFrame,
    model: M.TrainedModel,
    cfg: AuditConfig = DEFAULT_CONFIG,
) -> None:
    """Label each submission with saved medians, score it with the saved model,
    append the scored rows under ``output/scored`` and write a dossier for
    every submission under ``output/dossiers``, one folder per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        labelled = L.pseudo_labels(batch, cfg, baselines)
        scored = M.score(labelled, model, cfg).withColumn("mismatch_type", mismatch_type())
        scored = X.stored(scored, f"{output}/scored/batch={batch_id}")
        V.write_dossiers_json(V.dossiers(scored, cfg, flagged_only=False), f"{output}/dossiers/batch={batch_id}")

    shared_dir(spark)
    run_stream(arrival_stream(spark, source_path), handle, f"{output}/_checkpoint")
