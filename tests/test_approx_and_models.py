"""Approximate and learned outputs against exact answers and held-out data."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import approx, cleaning, financials, models
from tillroll.sources import tables


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return cleaning.clean_sales(tables.pos_transactions(spark, sf001)).cache()


def test_approx_distinct_within_five_percent(sales):
    exact = financials.monthly_financials(sales).select("Month", "Active_Customers")
    est = approx.approx_active_customers(sales)
    rows = est.join(exact, "Month", "full").collect()
    assert all(r["estimate"] is not None and r["Active_Customers"] is not None for r in rows)
    assert max(abs(r["estimate"] / r["Active_Customers"] - 1) for r in rows) <= 0.05


def test_approx_quantiles_within_rank_error(sales):
    got = {r["Month"]: r for r in approx.approx_order_value_quantiles(sales).collect()}
    values = {}
    for r in sales.select("Month", "Revenue").collect():
        values.setdefault(r["Month"], []).append(r["Revenue"])
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[month]
        assert row["transactions"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = sum(v < row[name] for v in vals) + 1
            hi = sum(v <= row[name] for v in vals)
            assert hi >= lo, (month, name)
            assert not (hi < target - 0.01 * n or lo > target + 0.01 * n), (month, name, lo, hi, target)


def test_heavy_customers_bounds(sales):
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("Customer_ID").count().collect()}
    got = {r["Customer_ID"]: r["estimated_rows"] for r in approx.approx_heavy_customers(sales).collect()}
    for c, f in exact.items():
        if f >= 0.01 * n:
            assert c in got
        if f < 0.009 * n:
            assert c not in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.001 * n


def test_heavy_customers_small_summary_still_bounded(sales):
    # With few counters the summaries are cut often; the bound must still hold.
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("Customer_ID").count().collect()}
    got = {r["Customer_ID"]: r["estimated_rows"]
           for r in approx.approx_heavy_customers(sales, share=0.05, k=50).collect()}
    for c, est in got.items():
        assert exact[c] - n / 51 <= est <= exact[c]
    assert all(c in got for c, f in exact.items() if f >= 0.05 * n)


def test_churn_model_beats_chance_on_held_out_month(spark, sf001):
    sales = cleaning.clean_sales(tables.pos_transactions(spark, sf001))
    scored = models.churn_propensity_model(sales)
    december = sales.where("Month = '2025-12'").select("Customer_ID").distinct() \
        .withColumn("present", F.lit(True))
    rows = scored.join(december, "Customer_ID", "left").select(
        "churn_probability", F.col("present").isNull().alias("churned")).collect()
    assert rows and all(0 <= r[0] <= 1 for r in rows)
    pos = [r[0] for r in rows if r[1]]
    neg = [r[0] for r in rows if not r[1]]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.55


def test_segments_cover_every_customer_once(sales):
    seg = models.customer_segments_kmeans(sales, k=4)
    assert seg.count() == seg.select("Customer_ID").distinct().count() == \
        sales.select("Customer_ID").distinct().count()
    means = {r["segment"]: r["m"] for r in seg.groupBy("segment")
             .agg(F.avg("monetary").alias("m")).collect()}
    assert sorted(means) == [0, 1, 2, 3]


def test_forecast_covers_next_three_months(sales):
    fc = models.monthly_revenue_forecast(sales)
    months = sorted({r["Month"] for r in fc.collect()})
    assert months == ["2026-01", "2026-02", "2026-03"]
    assert fc.where(F.col("forecast_revenue") < 0).count() == 0


def test_value_forecast_ranks_and_sums_months_it_has_not_seen(spark, sales):
    forecast = {r[0]: r[1] for r in models.customer_value_forecast(sales).collect()}
    period = (F.col("Date") >= "2025-10-01") & (F.col("Date") < "2026-01-01")
    before, after = ({r[0]: float(r[1]) for r in sales.where(rows).groupBy("Customer_ID").agg(F.sum("Revenue")).collect()}
                     for rows in (F.col("Date") < "2025-10-01", period))
    assert set(forecast) == set(before) and all(0 <= v < math.inf for v in forecast.values())
    largest = set(sorted(before, key=before.get)[-10:])     # chance rules their totals
    pairs = [(forecast[c], after.get(c, 0.0)) for c in before if c not in largest]
    ranks = [pd.Series(side).rank() for side in zip(*pairs)]
    assert ranks[0].corr(ranks[1]) >= 0.5
    assert 0.7 <= sum(p for p, _ in pairs) / sum(q for _, q in pairs) <= 1.3


def test_value_forecast_of_nothing(sales):
    assert models.customer_value_forecast(sales.where("false")).collect() == []
