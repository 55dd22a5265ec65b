"""Jobs without reference SQL, against brute-force answers built in Python."""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import accounts, catalog, cleaning
from tillroll.sources import tables


def test_schema_check_reads_types(spark, odd_dir):
    rows = {r["column_name"]: r for r in jobs.schema_check(spark, odd_dir).collect()}
    assert rows["Quantity"]["found_type"] == "bigint" and rows["Date"]["found_type"] == "string"
    assert all(r["present"] for r in rows.values()) and len(rows) == 8
    df = spark.createDataFrame([("x",)], "transaction_id string")
    flags = {r["column_name"]: r["present"] for r in cleaning.schema_check(spark, df).collect()}
    assert flags["Transaction_ID"] is False


def test_category_profile_brute_force(spark, odd_dir):
    pos = tables.pos_transactions(spark, odd_dir)
    got = {(r["table_name"], r["column_name"], r["value"]): r
           for r in jobs.category_value_profile(spark, odd_dir).collect()}
    values = [r[0] for r in pos.select("Region").collect()]
    counts = Counter(values)
    forms = defaultdict(set)
    for v in counts:
        if v is not None:
            forms[v.strip().lower()].add(v)
    for v, n in counts.items():
        row = got[("pos_transactions", "Region", v)]
        assert row["records"] == n
        if v is None:
            assert row["normalized"] is None and row["variants"] is None
        else:
            assert row["normalized"] == v.strip().lower()
            assert row["variants"] == len(forms[v.strip().lower()])


def test_run_record_parses_to_both_records(spark, sf001):
    text = jobs.run_record_json(spark, sf001).first()["run_record"]
    record = json.loads(text)
    assert set(record) == {"validation", "summary"}
    v = jobs.validation_report(spark, sf001).first().asDict()
    assert record["validation"] == v
    s = jobs.executive_summary(spark, sf001).first().asDict()
    assert set(record["summary"]) == set(s)
    assert float(record["summary"]["total_revenue"]) == float(s["total_revenue"])


def test_price_anomaly_scores_centre_on_median(spark, odd_dir):
    scores = jobs.price_anomaly_scores(spark, odd_dir)
    assert scores.count() == jobs.clean_sales(spark, odd_dir).count()
    at_median = scores.where("Unit_Price = median_price and mad > 0").collect()
    assert at_median and all(r["score"] == 0 for r in at_median)


def test_few_or_equal_prices_are_held_against_the_list_price(spark):
    # Made-up sales: a keying error among four, and a product sold at one wrong price.
    prices = {"A": [100, 100, 9999, 100], "B": [10, 10], "C": [5, 5, 5, 5, 5, 50]}
    rows = [(i, p, float(price)) for i, (p, price) in enumerate((p, x) for p, all_ in prices.items() for x in all_)]
    sales = spark.createDataFrame(rows, "ingest_seq long, Product string, Unit_Price double").withColumns(
        {"Transaction_ID": F.lit("T"), "Month": F.lit("2024-01")})
    listed = spark.createDataFrame([("A", 100.0), ("B", 100.0), ("C", 5.0)], "Product string, list_price double")
    found = catalog.price_anomaly_scores(sales, listed).where("is_anomaly").collect()
    assert sorted((r.Product, r.Unit_Price) for r in found) == [("A", 9999.0), ("B", 10.0), ("B", 10.0), ("C", 50.0)]


def test_report_csv_export_counts(spark, sf001):
    rows = {r["dataset"]: r for r in jobs.report_csv_export(spark, sf001).collect()}
    assert rows["clean_sales"]["rows"] == jobs.clean_sales(spark, sf001).count()
    assert rows["monthly_financials"]["header"] == (
        "Month,Transactions,Active_Customers,Revenue,Cost,Profit,Profit_Margin_Pct,Revenue_Growth_Pct")


def test_current_accounts_has_one_row_per_account(spark, odd_dir):
    crm = tables.customer_accounts(spark, odd_dir)
    cur = accounts.current_accounts(crm)
    assert cur.count() == crm.select("Customer_ID").distinct().count()
    hist = accounts.account_history(crm)
    assert hist.where("is_current").count() == cur.count()


def test_cost_mismatch_uses_catalog_products_only(spark, odd_dir):
    sales = jobs.clean_sales(spark, odd_dir)
    cat = tables.product_catalog(spark, odd_dir)
    products = {r[0] for r in catalog.cost_mismatch(sales, cat).collect()}
    assert products <= {r[0] for r in cat.select("Product").collect()}


def test_feed_reconciliation_adds_up(spark, odd_dir):
    rec = jobs.feed_vs_pos_reconciliation(spark, odd_dir)
    combined = jobs.combined_clean_sales(spark, odd_dir)
    totals = rec.agg(F.sum("pos_transactions"), F.sum("feed_transactions"),
                     F.sum("pos_revenue"), F.sum("feed_revenue")).first()
    want = combined.groupBy("source").agg(F.count("*").alias("n"), F.sum("Revenue").alias("r"))
    by_source = {r["source"]: r for r in want.collect()}
    assert (totals[0], totals[1]) == (by_source["pos"]["n"], by_source["feed"]["n"])
    assert (totals[2], totals[3]) == (by_source["pos"]["r"], by_source["feed"]["r"])


def test_profile_trims_unicode_blanks(spark):
    # Made-up region values with a no-break space and a case variant.
    df = spark.createDataFrame([("East",), (" east ",), ("West",), (None,)], "Region string")
    rows = {r["value"]: r for r in accounts.category_value_profile(
        {("pos_transactions", "Region"): df}).collect()}
    assert rows[" east "]["normalized"] == "east"
    assert rows["East"]["variants"] == 2 and rows["West"]["variants"] == 1
    assert rows[None]["variants"] is None
