"""Double bookings, load alerts and generated data with known faults."""

import datetime as dt

from tillroll import jobs
from tillroll.operators import cleaning, synthetic

from fixtures import RAW_SCHEMA

CATALOG = [("Widget", 100.0, 40.0), ("Gadget", 0.5, 0.1), ("Bolt", 12.0, 0.0)]


def test_generated_faults_are_counted_exactly(spark):
    catalog = spark.createDataFrame(CATALOG, "Product string, list_price double, standard_cost double")
    rows = synthetic.synthetic_dirty_sales(catalog, 800, seed=5)
    again = synthetic.synthetic_dirty_sales(catalog.repartition(3), 800, seed=5)
    assert rows.exceptAll(again).isEmpty()
    found = cleaning.validation_report(rows).first()
    assert (found.duplicate_transaction_ids, found.missing_regions_imputed, found.invalid_quantity_rows,
            found.invalid_price_rows, found.rows_removed) == (15, 120, 10, 10, 35)
    assert rows.select("ingest_seq").distinct().count() == found.raw_rows
    one = rows.first()
    assert one.Transaction_ID[:4] == "TRX-" and len(one.Transaction_ID) >= 10 and len(one.Customer_ID) >= 9


def test_double_sales(spark):
    # Made-up sales: two alike but for the time of day, region and cost, two
    # with a null product, one alone.
    rows = [
        ("pos", "B", "2024-01-05 10:00:00", "C1", "East", "Widget", 2, 10.0, 1.0),
        ("feed", "A", "2024-01-05 18:00:00", "C1", "West", "Widget", 2, 10.0, 2.0),
        ("pos", None, "2024-01-06", "C1", "East", None, 1, 5.0, 1.0),
        ("pos", "D", "2024-01-06", "C1", "East", None, 1, 5.0, 1.0),
        ("pos", "E", "2024-01-06", "C1", "East", "Widget", 1, 5.0, 1.0),
    ]
    columns = ["source", "Transaction_ID", "Date", "Customer_ID", "Region", "Product", "Quantity", "Unit_Price",
               "Unit_Cost"]
    sales = spark.createDataFrame(rows, columns).selectExpr(
        "source", "Transaction_ID", "cast(Date as timestamp_ntz) Date", "Customer_ID", "Product",
        "Quantity", "cast(Unit_Price as decimal(18,2)) Unit_Price")
    found = {r.Product: r for r in cleaning.suspected_double_sales(sales).collect()}
    assert set(found) == {"Widget", None}
    assert found["Widget"].transaction_ids == ["A", "B"] and found["Widget"].sources == ["feed", "pos"]
    assert found["Widget"].surplus_revenue == 20
    assert found[None].transaction_ids == ["D", None] and found[None].copies == 2


def test_alert_needs_more_than_the_usual_spread(spark):
    # Made-up loads: 50 of 100 records fail on the first day.  On the second, 65
    # of 100 lie exactly three deviations above; on the third, 90 lie beyond.
    rows, seq = [], 0
    for day, bad in ((1, 50), (2, 65), (3, 90)):
        for i in range(100):
            seq += 1
            rows.append((seq, f"T{seq}", "2024-01-01", "A", None if i < bad else "East", "P", 1, 1.0, 1.0,
                         dt.datetime(2024, 2, day, 12)))
    alerts = cleaning.load_quality_alerts(spark.createDataFrame(rows, RAW_SCHEMA))
    found = {r.load_day.day: r for r in alerts.where("check_name = 'missing_region'").collect()}
    assert [found[d].alert for d in (1, 2, 3)] == [False, False, True]
    assert found[3].baseline_failures == 115 and found[1].baseline_records == 0


def test_double_sales_of_whole_tables(spark, sf001):
    combined = jobs.combined_clean_sales(spark, sf001)
    surplus = jobs.suspected_double_sales(spark, sf001).selectExpr("coalesce(sum(copies - 1), 0)").first()[0]
    key = ["Customer_ID", "to_date(Date)", "Product", "Quantity", "Unit_Price"]
    assert surplus == combined.count() - combined.selectExpr(*key).distinct().count()
