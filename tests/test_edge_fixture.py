"""Every report on the hand-built edge input, against values worked out by hand."""

from decimal import Decimal as D

import pytest

from tillroll.operators import cleaning, financials, retention

from fixtures import edge_raw


@pytest.fixture(scope="module")
def raw(spark):
    return edge_raw(spark)


@pytest.fixture(scope="module")
def sales(raw):
    return cleaning.clean_sales(raw).cache()


def test_validation_record(raw):
    row = cleaning.validation_report(raw).first().asDict()
    assert row == {"raw_rows": 18, "duplicate_transaction_ids": 3, "missing_regions_imputed": 2,
                   "invalid_quantity_rows": 1, "invalid_price_rows": 1, "clean_rows": 9,
                   "rows_removed": 9}


def test_clean_rows(sales):
    got = {r["ingest_seq"]: r for r in sales.collect()}
    assert sorted(got) == [1, 2, 3, 7, 8, 9, 10, 11, 17]
    assert got[1]["Quantity"] == 2 and got[1]["Region"] == "East"   # first copy wins
    assert got[2]["Region"] == "Unknown"
    assert got[8]["Product"] is None
    assert got[9]["Profit"] == D("-40.00")
    assert got[17]["Transaction_ID"] is None
    assert str(sales.schema["Date"].dataType) == "TimestampNTZType()"
    assert sales.columns[:14] == ["ingest_seq", "Transaction_ID", "Date", "Customer_ID", "Region",
                                  "Product", "Quantity", "Unit_Price", "Unit_Cost", "Revenue",
                                  "Cost", "Profit", "Month", "loaded_at"]


def test_monthly_financials(sales):
    rows = [tuple(r) for r in financials.monthly_financials(sales).collect()]
    assert rows == [
        ("2023-11", 3, 3, D("400.00"), D("120.00"), D("280.00"), D("70.00"), None),
        ("2023-12", 2, 2, D("600.00"), D("60.00"), D("540.00"), D("90.00"), D("50.00")),
        ("2024-01", 2, 2, D("300.00"), D("280.00"), D("20.00"), D("6.67"), D("-50.00")),
        ("2024-03", 2, 2, D("600.00"), D("505.00"), D("95.00"), D("15.83"), D("100.00")),
    ]


def test_customer_churn_skips_month_after_gap(sales):
    rows = [tuple(r) for r in retention.customer_churn(sales).collect()]
    assert rows == [("2023-12", 3, 1, 2, 1, D("66.67")), ("2024-01", 2, 1, 1, 1, D("50.00"))]


def test_dimension_summary_order(sales):
    rows = [tuple(r) for r in financials.dimension_summary(sales).collect()]
    assert rows == [
        ("North", "Gadget", 1, D("550.00"), D("55.00"), D("10.00")),
        ("West", None, 1, D("500.00"), D("480.00"), D("96.00")),
        ("East", "Widget", 3, D("400.00"), D("240.00"), D("60.00")),
        ("East", "Gadget", 2, D("250.00"), D("0.00"), D("0.00")),
        ("West", "Widget", 1, D("150.00"), D("110.00"), D("73.33")),
        ("Unknown", "Gadget", 1, D("50.00"), D("50.00"), D("100.00")),
    ]


def test_churned_and_new_customers(sales):
    churned = {tuple(r) for r in retention.churned_customers(sales).collect()}
    assert churned == {("2023-12", "B", "2023-11"), ("2023-12", "C", "2023-11"),
                       ("2024-01", "A", "2023-12")}
    new = {tuple(r) for r in retention.new_customers(sales).collect()}
    assert new == {("2023-12", "E", False), ("2024-01", "B", True)}


def test_missing_columns_named_in_order(spark):
    df = spark.createDataFrame([(1, "x")], "ingest_seq long, Transaction_ID string")
    with pytest.raises(ValueError, match="Customer_ID, Date, Product, Quantity, Region, "
                                         "Unit_Cost, Unit_Price"):
        cleaning.clean_sales(df)
