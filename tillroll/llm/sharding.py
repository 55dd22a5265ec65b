"""Shards along a Hilbert curve through several metadata columns.

The curve visits every cell of the grid that the quantised columns span, and
neighbours on it are neighbours in the grid.  A run of the curve therefore
covers a narrow range of every column at once, and readers that filter by any
of them skip most files by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import prefix_scan

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of each row of ``cells``, whose columns are cell
    numbers below ``2 ** bits``.  Turns the coordinates into the frame of each
    nested cell, from the largest to the smallest, and interleaves their bits."""
    x = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            mirrored = (x[i] & bit) != 0
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[i] = x[i] ^ swapped
            x[0] = x[0] ^ np.where(mirrored, low, swapped) if i else np.where(mirrored, x[0] ^ low, x[0])
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            place = place << 1 | ((column ^ turn) >> level) & 1
    return place


def text_range(df: DataFrame, name: str, bits: int) -> Column:
    """Which of up to ``2 ** bits`` ranges of about as many rows a text column's
    value belongs to.  Whole values are ranked, so a common beginning doesn't
    matter; equal ones always share a range."""
    counts = df.where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("_n"))
    ranked = prefix_scan(counts.repartitionByRange(name).sortWithinPartitions(name), ["_n"], "value-order")
    total = ranked.agg(F.sum("_n")).first()[0] or 1
    edges = (ranked.groupBy(F.floor(F.col("_n_before") * 2 ** bits / total).alias("range"))
             .agg(F.min(name).alias("least")).where("range > 0").collect())   # a row per range
    return sum((F.when(F.col(name) >= F.lit(e["least"]), 1).otherwise(0) for e in edges), F.lit(0)).cast("double")


def curve_place(df: DataFrame, by: Sequence[str], bits: int = BITS) -> Column:
    """Place of each row on the curve through the columns ``by``.

    Each column is cut into up to ``2 ** bits`` ranges of about as many rows,
    found from all rows; nulls belong to the lowest range.
    """
    types = dict(df.dtypes)
    numbers = [c for c in by if types[c] != "string"]
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    found = df.agg(F.count("*"), *[F.percentile_approx(F.col(c).cast("double"), steps, 10_000) for c in numbers]).first()
    edges = dict.fromkeys(by, np.arange(1.0, 2 ** bits))
    edges |= {c: np.unique(np.array(e or [], float)) for c, e in zip(numbers, found[1:])}

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(edges[c], x.fillna(-np.inf).to_numpy(float), side="right") for c, x in zip(by, columns)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return place(*[F.col(c).cast("double") if c in numbers else text_range(df, c, bits) for c in by])


def assign_shards(df: DataFrame, key: str, by: Sequence[str], size: Column, n_shards: int,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Cut the curve into ``n_shards`` runs of nearly equal size.

    Returns ``key``, the columns ``keep``, ``size``, ``shard`` and ``slot``, the
    row's place in its shard.  Rows at one place of the curve follow in order of
    the unique ``key``, so a place that holds many rows can be cut too.  A shard
    is at most a row's size away from its share.
    """
    rows = df.select(key, *keep, size.cast("long").alias("size"), curve_place(df, by).alias("_place"),
                     F.lit(1).alias("_rows"))
    placed = prefix_scan(rows.repartitionByRange("_place", key).sortWithinPartitions("_place", key),
                         ["size", "_rows"], "curve-order")
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = F.col("size_before").cast("decimal(38,0)") * 2 + F.col("size")
    placed = placed.withColumn("shard", F.least(
        F.floor(middle * n_shards / (2 * total)), F.lit(n_shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_rows_before").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        key, *keep, "size", "shard", (F.col("_rows_before") - F.col("_first")).alias("slot"))


def write_shards(df: DataFrame, shards: DataFrame, key: str, path: str) -> None:
    """Write whole rows as Parquet, a folder per shard, in the curve's order.
    Large shards are written as several files, each a run of the curve."""
    (df.join(shards.select(key, "shard", "slot"), key)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
