"""Reading, storing and scanning tables; shared by the operators here."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.frames import join_dimension
from tillroll.session import new_run_dir

# Spark's settings for batches that go to Python workers, with its defaults.
BATCH_SETTINGS = (("spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "250"),
                  ("spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "4194304b"))

# Stored tables lie on the shared disk beside each other, and token ids and
# postings take a quarter less of it than with Spark's default codec.
COMPRESSION = {"compression": "zstd"}

# Text bytes that a Python worker turns into arrays at once.
SLICE_BYTES = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def short_batches(spark: SparkSession) -> None:
    """Send whole texts to Python workers in short batches, unless the session
    has settings of its own; Spark's defaults suit short rows."""
    for setting, default, value in BATCH_SETTINGS:
        if spark.conf.get(setting) == default:
            spark.conf.set(setting, value)


def stored(df: DataFrame, purpose: str, **options) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared one and read it
    back: later passes read files instead of repeating the work, also after an
    executor is lost.  ``options`` are those of the Parquet writer."""
    short_batches(df.sparkSession)
    path = new_run_dir(df.sparkSession, purpose)
    df.write.options(**COMPRESSION | options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``dropped``.  As long as few
    are dropped, the texts aren't shuffled for it."""
    return join_dimension(docs, stored(dropped.select("doc_id"), "dropped-documents"), "doc_id", "left_anti")


def release_memory() -> None:
    """Hand freed memory back to the machine.  A Python worker serves many
    tasks, and what it keeps is missing for the executor beside it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of
    ``column``, and one row at least, however long the texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes.astype(np.int64)) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    release_memory()


def gathered(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Put short batches together until they hold about ``max_bytes`` of ``column``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += pc.sum(pc.binary_length(batch.column(column))).as_py() or 0
        if size >= max_bytes:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def running(batches: Iterator[pa.RecordBatch], values: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Add the task's partition number, ``_part``, and for every column in
    ``values`` its sum over the earlier rows of the partition, ``_<value>``."""
    part, before = TaskContext.get().partitionId(), dict.fromkeys(values, 0)
    for batch in batches:
        columns = [*batch.columns, pa.array(np.full(batch.num_rows, part, np.int32))]
        for v in values:
            x = pc.fill_null(batch.column(v), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            after = before[v] + np.cumsum(x)
            columns.append(pa.array(after - x))
            before[v] = int(after[-1]) if len(x) else before[v]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_part", *(f"_{v}" for v in values)])


def running_fields(values: Sequence[str]) -> list[T.StructField]:
    """The columns that :func:`running` adds."""
    return [T.StructField("_part", T.IntegerType()), *(T.StructField(f"_{v}", T.LongType()) for v in values)]


def over_all(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Replace the columns of :func:`running` by ``<value>_before``, the sums
    over all earlier rows.  ``rows`` must have been stored, as the totals must
    belong to the same partitions."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy("_part").agg(*[F.sum(v).alias(v) for v in values])
             .select("_part", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_base_{v}") for v in values]))
    added = ["_part", *(f"_{v}" for v in values)]
    # One row per partition: small enough to broadcast at any size of input.
    return rows.join(F.broadcast(bases), "_part").select(
        *[c for c in rows.columns if c not in added],
        *[(F.col(f"_{v}") + F.col(f"_base_{v}")).alias(f"{v}_before") for v in values])


def prefix_scan(ordered: DataFrame, values: Sequence[str], purpose: str) -> DataFrame:
    """Add ``<value>_before`` for every column in ``values``: its sum over all
    earlier rows, in the order of partitions and of rows within them.

    Each task adds up its own partition while the rows pass through; the
    partitions' totals, one row each, are added up afterwards.  No task sees
    more than its partition.  Null counts as 0.
    """
    schema = T.StructType([*ordered.schema.fields, *running_fields(values)])
    return over_all(stored(ordered.mapInArrow(lambda b: running(b, values), schema), purpose), values)
