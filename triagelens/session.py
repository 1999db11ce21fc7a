"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Jobs write their outputs and cut lineage there, never in a machine-local
    temporary folder, so a lost executor's work can be read by any other.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
            base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return base.rstrip("/")


def durable_dir(spark: SparkSession) -> str:
    """The folder for stores, models and streams that later applications go on with.

    Spark gives each application a folder of its own below the configured one;
    what is to last lies beside those, in the configured folder itself.
    """
    own = shared_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own.rpartition("/")[0]).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/triagelens/{job}/{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The rows are fetched once (at most ``max_rows + 1`` of them) and re-planned
    as a local relation, so the broadcast side is not recomputed by the join.
    Beyond the bound the frame is returned as it is and the caller's join
    shuffles, with adaptive execution splitting skewed keys.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df, False
    spark = df.sparkSession
    local = spark.createDataFrame(rows, df.schema)
    return F.broadcast(local), True


def join_small(
    large: DataFrame, small: DataFrame, on, how: str = "left", max_rows: int = 100_000
) -> DataFrame:
    """Join a large frame to a small one, broadcasting it behind a size check."""
    side, _ = bounded_broadcast(small, max_rows)
    return large.join(side, on, how)
