"""Adding computed columns to a frame, one Arrow batch at a time."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelens.session import new_run_dir

HELD_OUT_REMAINDER = 2

# Rows whose Python values a worker holds at a time.
ROWS_AT_ONCE = 300


def column(name: str):
    """A column by its exact name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until none of ``columns`` has it in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers outlive the task that needed it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    # Only the GNU C library keeps freed memory and can be told to return it.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
    if trim:
        trim(0)


# What this worker process keeps between tasks, and the operator that it belongs to.
_state: dict[object, object] = {}


def start_operator(name: str) -> None:
    """Forget what an earlier operator kept in this worker, so that operators in a row do not add up."""
    if _state.get("operator") != name:
        _state.clear()
        _state["operator"] = name
        release_memory()


def kept_by_worker(key: object, make: Callable[[], object]):
    """State that is costly to make, such as a tokenizer, for all tasks of one operator in this worker."""
    if key not in _state:
        _state[key] = make()
    return _state[key]


def add_columns(
    df: DataFrame,
    fields: list[T.StructField],
    compute: Callable[[pa.RecordBatch], list],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with ``fields`` appended; ``compute`` returns one list or array per field.

    Input columns named like a new one, in any case, give way to it.  ``keep``
    names the input columns that stay; all are readable by ``compute``.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + fields)
    operator = f"{compute.__module__}.{compute.__qualname__}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_operator(operator)
        types = None
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            if types is None:
                from pyspark.sql.pandas.types import to_arrow_type

                types = [to_arrow_type(f.dataType) for f in fields]
            made = [
                a if isinstance(a, pa.Array) else pa.array(a, t)
                for a, t in zip(compute(batch), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + made, names=kept + [f.name for f in fields]
            )
        release_memory()

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back.

    Later steps then start from files that survive the loss of an executor.
    """
    spark: SparkSession = df.sparkSession
    path = os.path.join(new_run_dir(spark, job), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the quarter that no model learns from.

    That quarter is chosen by the CRC-32 of the id's text; a null id is never held out.
    """
    crc = F.crc32(column(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % 4 == HELD_OUT_REMAINDER, F.lit(False))
