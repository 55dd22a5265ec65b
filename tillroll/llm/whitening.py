"""Whitening of embeddings by the principal components of their covariance.

Covariances come from variances alone.  The variance of a sum of two dimensions
exceeds the sum of their variances by twice their covariance, so tasks add up
squares of every dimension and of every pair's sum.  Entries are whole numbers
and squares are taken of their distance from the mean: sums are exact in any
order, and nothing is lost where a mean is large and a variance small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import release_memory, stored

COMPONENTS = 16
BATCH_ROWS = 2_000
# A component with a smaller part of the variance is noise of the arithmetic.
LEAST_PART = 1e-12


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int, offset: int) -> DataFrame:
    """``key`` and ``x``, each entry as ``floor(scale * entry) + offset``.

    Leaves out vectors that are null, lack entries that others have, or hold
    null or non-finite ones.
    """
    full = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    entry = lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(e)
    whole = vectors.where((F.size(vector) == full) & F.forall(vector, entry)).select(F.col(key), F.transform(
        vector, lambda e: F.floor(e.cast("double") * scale) + offset).alias("x"))
    return stored(whole, "whole-vectors")


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ``BATCH_ROWS`` rows, with column ``x`` as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            piece = batch.slice(start, BATCH_ROWS)
            yield piece, piece.column("x").flatten().to_numpy().reshape(piece.num_rows, -1)
    release_memory()


def exact_totals(rows: DataFrame, measure) -> list[int]:
    """Add up ``measure(matrix)``, a list of whole numbers, over all of ``x``.
    Each task hands on one total for every place in the list."""
    def add(batches):
        totals = []
        for _, x in matrices(batches):
            found = measure(x)
            totals = [a + b for a, b in zip(totals, found)] if totals else found
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(map(str, totals), pa.string())],
                                         names=["place", "total"])

    parts = rows.select("x").mapInArrow(add, "place int, total string")
    return [int(r.total) for r in parts.groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()]


def sums_of_squares(x: np.ndarray, mean: np.ndarray) -> list[int]:
    """Sums over all rows: of each dimension's distance from ``mean``, then of
    its square, then of the squared sums of the distances of all pairs."""
    y = x - mean
    if len(y) and np.abs(y).max() > 2 ** 30 // len(y) ** 0.5:
        y = y.astype(object)    # Python's whole numbers have no largest one
    pairs = [total for i in range(y.shape[1] - 1) for total in ((y[:, i:i + 1] + y[:, i + 1:]) ** 2).sum(axis=0).tolist()]
    return [*y.sum(axis=0).tolist(), *(y * y).sum(axis=0).tolist(), *pairs]


def covariance(n: int, totals: list[int], size: int) -> np.ndarray:
    """Covariances from the totals of :func:`sums_of_squares`, each rounded once."""
    first, square, pairs = totals[:size], totals[size:2 * size], iter(totals[2 * size:])
    single = [n * q - s * s for s, q in zip(first, square)]     # n ** 2 times the variance
    found = np.diag([v / n ** 2 for v in single])
    for i in range(size):
        for j in range(i + 1, size):
            both = n * next(pairs) - (first[i] + first[j]) ** 2
            found[i, j] = found[j, i] = (both - single[i] - single[j]) / (2 * n ** 2)
    return found


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
           scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project vectors on their first principal components, each scaled to unit
    variance.

    Entries are rounded down to multiples of 1 / ``scale``.  Mean and covariance
    are those of the distinct vectors, so that copies don't weigh more.  Returns
    for each vector ``key``; ``n``, the number of distinct vectors; ``deviation``,
    the exact sum of squares of n times its distance from the mean (null beyond
    64 bits); ``whitened``, its place on each component; ``explained``, each
    component's part of the whole variance; and ``identity_error``, how far the
    covariance of the distinct vectors' ``whitened`` is from the identity.

    Leaves out null and incomplete vectors and those with non-finite entries.
    Fewer components are found where the vectors vary in fewer directions; none
    if all are equal.
    """
    rows = whole_vectors(vectors, key, vector, scale, offset)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    totals = exact_totals(fit, lambda x: x.astype(object).sum(axis=0).tolist()) if n else []
    mean = np.array([s // n for s in totals], np.int64)
    found = covariance(n, exact_totals(fit, lambda x: sums_of_squares(x, mean)), len(mean)) if n else np.zeros((0, 0))
    values, directions = np.linalg.eigh(found)
    order = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_PART * np.trace(found)]
    rest = np.array([s % n / n for s in totals])    # of the mean, after its whole part
    axes, part = directions[:, order] / np.sqrt(values[order]), (values[order] / (np.trace(found) or 1)).tolist()

    def project(x):
        return (x - mean - rest) @ axes

    def products(batches):
        total, square = np.zeros(len(order)), np.zeros((len(order), len(order)))
        for _, x in matrices(batches):
            w = project(x)
            total, square = total + w.sum(axis=0), square + w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()]), pa.array([square.ravel().tolist()])], names=["total", "square"])

    error = 0.0
    if order:
        # A row of fixed length from each partition.
        places = [F.sum(F.get("total", F.lit(i))) for i in range(len(order))] + [
            F.sum(F.get("square", F.lit(i))) for i in range(len(order) ** 2)]
        sums = np.array(fit.mapInArrow(products, "total array<double>, square array<double>").agg(*places).first()) / n
        w, squares = sums[:len(order)], sums[len(order):].reshape(len(order), -1)
        error = float(np.abs(squares - np.outer(w, w) - np.eye(len(order))).max())

    def place(batches):
        for batch, x in matrices(batches):
            distance = (x - mean).astype(object) * n - np.array([s % n for s in totals], object)
            squares = [d if d < 2 ** 63 else None for d in (distance * distance).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(squares, pa.int64()), pa.array(project(x).tolist(), pa.list_(pa.float64()))],
                names=[key, "deviation", "whitened"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(place, f"`{key}` {kind}, deviation bigint, whitened array<double>").select(
        key, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, part)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
