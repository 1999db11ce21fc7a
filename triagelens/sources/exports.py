"""Writers and readers for the audit's outputs: delimited exports, JSON
documents and the columnar labelled store.

Delimited text keeps nulls apart from empty strings: a null is written as an
unquoted empty field and an empty string as ``""``; on read, a quoted empty
field is first mapped to a sentinel and then back to ``""``.  Leading and
trailing spaces, quotes, separators and line breaks survive the round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EMPTY = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed, quoted CSV, replacing any earlier copy."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    raw = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", emptyValue=_EMPTY).csv(path)
    restored = [
        F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*restored)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a small result (one row of metrics) as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_first_existing_json(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read the JSON document at the first of ``paths`` that exists."""
    for path in paths:
        try:
            df = spark.read.schema(schema).json(path)
            df.limit(0).collect()
            return df
        except AnalysisException:
            continue
    raise FileNotFoundError(f"none of {list(paths)} holds a document")


def write_table(df: DataFrame, path: str) -> None:
    """Write a durable columnar copy, replacing (never appending to) an earlier one."""
    df.write.mode("overwrite").parquet(path)


def read_table_copy(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that each later step reads only the columns it needs."""
    write_table(df, path)
    return read_table_copy(df.sparkSession, path, df.schema)


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("macro_f1", T.DoubleType()),
        T.StructField("recall_consistent", T.DoubleType()),
        T.StructField("recall_mismatch", T.DoubleType()),
        T.StructField("signal_agreement_pairwise", T.DoubleType()),
    ]
)

ABLATION_SCHEMA = T.StructType(
    [T.StructField("variant", T.StringType())] + list(METRICS_SCHEMA.fields[:4])
)


def save_metrics(metrics: DataFrame, folder: str) -> str:
    """Write the run's metrics document into ``folder``; returns its path."""
    path = f"{folder.rstrip('/')}/metrics.json"
    write_json_document(metrics.select(*[f.name for f in METRICS_SCHEMA.fields]), path)
    return path


def save_ablation_table(table: DataFrame, folder: str) -> str:
    path = f"{folder.rstrip('/')}/ablation_table.csv"
    write_csv(table.select(*[f.name for f in ABLATION_SCHEMA.fields]).coalesce(1), path)
    return path


def load_metrics(spark: SparkSession, output_dir: str, model_dir: str) -> DataFrame:
    """Metrics from the output folder if it holds them, else from the model folder."""
    return read_first_existing_json(
        spark, [f"{output_dir.rstrip('/')}/metrics.json", f"{model_dir.rstrip('/')}/metrics.json"], METRICS_SCHEMA
    )
