"""Texts and orders of work that once stopped a job or changed its result.
All rows here are made up for the tests."""

import datetime
import os
from decimal import Decimal

from pyspark.sql import functions as F
from tillroll.functions.calendar import parse_sale_date
from tillroll.operators import catalog, models
from tillroll.plans import sql_reports


def test_date_with_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",), ("2024-01-01 10:00:00\n",)], "d string")
    assert [r[0] for r in rows.select(parse_sale_date("d")).collect()] == [None, datetime.datetime(2024, 1, 1), None]


def priced(spark, prices, product="Widget"):
    return spark.createDataFrame(
        [(i, f"T{i}", product, "2024-01", Decimal(p)) for i, p in enumerate(prices)],
        "ingest_seq long, Transaction_ID string, Product string, Month string, Unit_Price decimal(18,2)")


def test_one_mistyped_price_among_equal_ones(spark):
    listed = spark.createDataFrame([("Widget", 100.0)], "Product string, list_price double")
    found = catalog.price_anomaly_scores(priced(spark, ["100"] * 9 + ["9999"]), listed)
    assert [r.ingest_seq for r in found.where("is_anomaly").collect()] == [9]
    alone = catalog.price_anomaly_scores(priced(spark, ["9999"]), listed).first()
    assert alone.is_anomaly
    assert catalog.price_anomaly_scores(priced(spark, ["5", "6"], None), listed).where("score is null").count() == 0


def test_forecast_uses_the_earliest_month(spark):
    def sales(first):
        rows = [("North", datetime.datetime(2020 + m // 12, m % 12 + 1, 5), datetime.datetime(2025, 1, 1),
                 Decimal(first if m == 0 else 100)) for m in range(40)]
        return spark.createDataFrame(rows, "Region string, Date timestamp_ntz, loaded_at timestamp, Revenue decimal(18,2)")
    low, high = (models.monthly_revenue_forecast(sales(v)).first() for v in (100, 5000))
    assert low.history_months == 40 and low.forecast_revenue != high.forecast_revenue


def test_sql_text_may_hold_braces(spark):
    rows = spark.createDataFrame([("2024",), ("x",)], "Month string")
    found = sql_reports.run_sql_reports(spark, rows, {"r": r"SELECT * FROM {view} WHERE Month RLIKE '[0-9]{4}'"}, "facts_v")
    assert found["r"].count() == 1
