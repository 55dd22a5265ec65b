"""Approximate answers with bounded memory, for dashboards.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``);
* revenue quantiles per month: Greenwald-Khanna summaries
  (``percentile_approx``), whose rank error is ``1 / accuracy``;
* heavy customers: a Misra-Gries summary per partition with ``k`` counters.
  Each partition's estimate undercounts a customer by at most its rows
  divided by ``k + 1``; summing the per-partition estimates by customer is an
  ordinary distributed aggregation whose total error is at most
  ``N / (k + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import MONEY
from tillroll.session import materialize


def approx_active_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (relative standard error ``rsd``)."""
    return (sales.groupBy("Month")
            .agg(F.approx_count_distinct("Customer_ID", rsd).cast("double").alias("estimate"))
            .orderBy("Month"))


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of transaction revenue
    per month; each is a revenue value of that month."""
    q = F.percentile_approx("Revenue", [0.5, 0.9, 0.99], accuracy)
    return (sales.groupBy("Month")
            .agg(F.count(F.lit(1)).cast("long").alias("transactions"), q.alias("_q"))
            .select("Month", "transactions",
                    *[F.col("_q")[i].cast(MONEY).alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))])
            .orderBy("Month"))


def _misra_gries(column: str, k: int):
    """Per-partition Misra-Gries summary of ``column`` with ``k`` counters.

    Arrow batches are counted exactly, merged into the summary, and the
    summary is cut back to ``k`` counters by subtracting the (k+1)-th largest
    count.  One extra row with a null key carries the partition's row count.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf[column].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({column: list(counters.index) + [None],
                            "count": list(counters.values) + [rows]})
        yield out.astype({"count": "int64"})
    return summarize


def approx_heavy_customers(sales: DataFrame, share: float = 0.01, k: int = 2000) -> DataFrame:
    """Customers holding at least ``share`` of all accepted transactions,
    found in one pass with ``k`` counters per partition.

    Estimates undercount by at most ``N / (k + 1)``; customers are reported
    when their estimate reaches ``share * N`` minus that bound, so none at or
    above ``share`` is missed.
    """
    summaries = sales.select("Customer_ID").mapInPandas(
        _misra_gries("Customer_ID", k), "Customer_ID string, count long")
    # At most k + 1 rows per partition survive the summaries; they are
    # written once because both N and the report read them.
    merged = materialize(summaries.groupBy("Customer_ID")
                         .agg(F.sum("count").alias("estimated_rows")))
    # N travels as the null-key row of every partition's summary.
    n = merged.where(F.col("Customer_ID").isNull()).select("estimated_rows").first()
    total = n[0] if n and n[0] else 0
    threshold = share * total - total / (k + 1)
    return (merged.where(F.col("Customer_ID").isNotNull()
                         & (F.col("estimated_rows") >= F.lit(threshold)))
            .select("Customer_ID", F.col("estimated_rows").cast("long"),
                    (F.col("estimated_rows") * 100.0 / F.lit(max(total, 1))).alias("share_pct"))
            .orderBy(F.desc("estimated_rows"), "Customer_ID"))
