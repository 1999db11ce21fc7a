"""Token ids as Parquet files that can be read selectively.

Each row holds a document's ids as a list column.  Files follow ascending
``doc_id``; ids are dictionary-encoded (delta-encoded where a row group holds
too many different ones), row groups and pages have a set size, and page
indexes let a reader skip to a range of ``doc_id`` or read the counts alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.llm.batches import add_columns
from triagelens.llm.byte_bpe import unit_encoder
from triagelens.session import join_small

FILE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("file_no", T.IntegerType()),
        T.StructField("start_in_file", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    ]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode every text and write its ids, closed by ``end_id``, in ``doc_id`` order.

    Null ids come first; rows that repeat an id stand together, ordered by text.
    Null and empty texts consist of ``end_id`` alone.
    """

    def encode(batches):
        encoder, file_no, start = unit_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                ids, ends = encoder.encode_all(some.column("text"), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        pa.array(np.full(some.num_rows, file_no, np.int32)),
                        pa.array(start + ends[:-1]),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32)),
                    ],
                    names=FILE_SCHEMA.names,
                )
                start += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (
        rows.repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("parquet.enable.dictionary", "true")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, max_files: int = 1_000_000) -> DataFrame:
    """The files' rows with ``start``, the number of ids of all documents before each.

    Only the narrow columns are read to find where each file starts.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    files = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_no", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return join_small(rows, starts, ["file_no"], max_rows=max_files).select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def with_crc32(rows: DataFrame) -> DataFrame:
    """``rows`` with ``ids_crc32`` over the little-endian ids in place of ``ids``."""

    def compute(batch):
        ids = batch.column("ids")
        values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        return [[zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]]

    keep = [c for c in rows.columns if c != "ids"]
    return add_columns(rows, [T.StructField("ids_crc32", T.LongType())], compute, keep=keep)
