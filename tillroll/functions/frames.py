"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension side may have before a join stops
# broadcasting it and falls back to a shuffled join.
BROADCAST_ROW_LIMIT = 200_000


def one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row results that carry disjoint columns into one row.

    Each part contributes its own columns; the union is folded by a single
    global aggregation, so no cross join is needed.  Column order follows the
    parts.
    """
    names: list[str] = []
    for part in parts:
        names.extend(c for c in part.columns if c not in names)
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in names])


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact table to a small dimension table.

    The dimension side is broadcast only after its row count has been checked
    against ``max_rows``; a larger one is joined by shuffling both sides, and
    adaptive execution can still switch that plan at run time.
    """
    if dim.count() <= max_rows:
        return facts.join(F.broadcast(dim), on, how)
    return facts.join(dim, on, how)


def label_of_max(label: str, value: str):
    """Aggregate: the label with the greatest value, ties going to the
    smallest label.  Rows with a null value or label are skipped; the result
    is null when no row qualifies."""
    key = F.when(F.col(value).isNotNull() & F.col(label).isNotNull(),
                 F.struct(-F.col(value), F.col(label)))
    return F.min_by(F.col(label), key)
