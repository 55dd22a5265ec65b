"""Properties that must hold on any input: ratios, conservation, set
arithmetic and independence from physical layout."""

import math
import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.numeric import pct
from tillroll.operators import audits, cleaning, financials, retention, synthetic
from tillroll.sources import tables


cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: Decimal(c) / 100)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=30))
def test_pct_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(pct("n", "d")).collect()]
    for (n, d), g in zip(pairs, got):
        if d == 0:
            assert g is None
            continue
        exact = abs(Decimal(100) * n) / abs(d)
        want = exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if (n < 0) != (d < 0):
            want = -want
        if abs(want) >= Decimal("1e10"):
            want = None  # beyond decimal(12,2)
        assert g == want, (n, d, g, want)


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")),
                                (Decimal("1"), Decimal("0"))], "n decimal(18,2), d decimal(18,2)")
    assert [r[0] for r in df.select(pct("n", "d")).collect()] == [
        Decimal("12.50"), Decimal("-12.50"), None]


def test_audits_pass_on_real_tables(spark, sf001):
    sales = cleaning.clean_sales(tables.pos_transactions(spark, sf001)).cache()
    for checks in (audits.audit_clean_rules(sales),
                   audits.audit_financials(sales, financials.monthly_financials(sales)),
                   audits.audit_churn(sales, retention.customer_churn(sales))):
        failed = [r for r in checks.collect() if not r["passed"]]
        assert not failed, failed


def test_audits_catch_corrupted_reports(spark, sf001):
    sales = cleaning.clean_sales(tables.pos_transactions(spark, sf001)).cache()
    churn = retention.customer_churn(sales)
    broken = churn.withColumn("Retained_Users", F.col("Retained_Users") + 1)
    result = {r["check_name"]: r["passed"] for r in audits.audit_churn(sales, broken).collect()}
    assert result["retained"] is False and result["previous"] is True
    bad_sales = sales.withColumn("Region", F.when(F.col("ingest_seq") % 7 == 0, None)
                                 .otherwise(F.col("Region")))
    rules = {r["check_name"]: r["violations"] for r in audits.audit_clean_rules(bad_sales).collect()}
    assert rules["null_region"] > 0
    monthly = financials.monthly_financials(sales).withColumn("Revenue", F.col("Revenue") + 1)
    fin = {r["check_name"]: r["passed"] for r in audits.audit_financials(sales, monthly).collect()}
    assert fin["revenue_total"] is False and fin["cost_total"] is True


def test_cleaning_ignores_physical_layout(spark, odd_dir):
    raw = tables.pos_transactions(spark, odd_dir)
    shuffled = raw.repartition(13).sortWithinPartitions(F.rand(7))
    checks = audits.audit_table_equality(cleaning.clean_sales(raw), cleaning.clean_sales(shuffled))
    assert all(r["passed"] for r in checks.collect())


def test_validation_counters_match_record_flags(spark, odd_dir):
    raw = tables.pos_transactions(spark, odd_dir)
    v = cleaning.validation_report(raw).first()
    by_month = cleaning.data_quality_by_month(raw).agg(
        *[F.sum(c).alias(c) for c in ("records", "duplicate_records", "null_region",
                                       "invalid_quantity", "invalid_price", "clean_rows")]).first()
    assert (by_month["records"], by_month["duplicate_records"], by_month["null_region"],
            by_month["invalid_quantity"], by_month["invalid_price"], by_month["clean_rows"]) == (
        v["raw_rows"], v["duplicate_transaction_ids"], v["missing_regions_imputed"],
        v["invalid_quantity_rows"], v["invalid_price_rows"], v["clean_rows"])
    assert cleaning.rejected_rows(raw).count() == v["rows_removed"]


def test_injected_defects_are_exact_and_layout_free(spark, odd_dir):
    raw = tables.pos_transactions(spark, odd_dir)
    a = synthetic.inject_defects(raw, seed=7)
    b = synthetic.inject_defects(raw.repartition(11), seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    joined = a.alias("a").join(raw.alias("r"), "ingest_seq")
    counts = joined.agg(
        F.count_if(F.col("a.Region").isNull() & F.col("r.Region").isNotNull()).alias("regions"),
        F.count_if((F.col("a.Quantity") == 0) & (F.col("r.Quantity") > 0)).alias("quantities"),
        F.count_if(F.col("a.Unit_Price") == -F.col("r.Unit_Price")).alias("prices")).first()
    assert (counts["regions"], counts["quantities"]) == (120, 10)
    assert counts["prices"] >= 10
    dup = synthetic.inject_duplicates(raw, seed=7, n=15)
    assert dup.count() == raw.count() + 15
    assert dup.select("ingest_seq").distinct().count() == raw.count() + 15


def test_synthetic_sales_is_repeatable(spark, sf001):
    accounts = tables.customer_accounts(spark, sf001)
    catalog = tables.product_catalog(spark, sf001)
    a = synthetic.synthetic_sales(accounts, catalog, seed=3)
    b = synthetic.synthetic_sales(accounts.repartition(5), catalog, seed=3)
    assert a.exceptAll(b).count() == 0
    assert a.select("ingest_seq").distinct().count() == a.count()
    clean = cleaning.clean_sales(a)
    assert clean.count() == a.count() > 0
    assert math.isclose(retention.customer_churn(clean).agg(F.avg("Churn_Rate_Pct")).first()[0] or 0,
                        14, abs_tol=10)


def test_data_folder_layout(sf001):
    assert os.path.exists(os.path.join(sf001, "pos_transactions.parquet"))


def test_ratio_too_large_for_its_type_is_null(spark):
    df = spark.createDataFrame([(Decimal("99999999.99"), Decimal("0.01"))],
                               "n decimal(18,2), d decimal(18,2)")
    assert df.select(pct("n", "d")).first()[0] is None
