"""Jobs: each reads the input tables from a folder and returns one result.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame (jobs that write
outputs do so before returning).  The transformations themselves live in
:mod:`tillroll.operators` and :mod:`tillroll.plans` and work on any
DataFrame, so the same code runs on other sources.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import accounts as acc
from tillroll.operators import (approx, audits, billing, cleaning, contracts, customers, financials, harmonize, models,
                                retention, synthetic, versions)
from tillroll.operators import catalog as cat
from tillroll.plans import pipeline, release, reports, sql_reports, star_schema
from tillroll.session import materialize, new_run_dir
from tillroll.sources import feed, raw_csv, tables


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_sales(tables.pos_transactions(spark, base_dir))


# What the reports use of the clean facts.
REPORT_COLUMNS = ("Date", "Month", "Customer_ID", "Region", "Product", "Quantity", "Revenue", "Cost", "Profit")


def _small_result_from_shared_sales(spark: SparkSession, base_dir: str, build) -> DataFrame:
    """Clean the raw records once, persist them for every report ``build``
    derives from them, and return ``build``'s result, stored.

    Without this each report branch would deduplicate the raw table again.
    """
    sales = _sales(spark, base_dir).select(*REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return materialize(build(sales))
    finally:
        sales.unpersist()


# -- cleaning and data quality ------------------------------------------------

def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated, deduplicated and enriched point-of-sale facts."""
    return _sales(spark, base_dir)


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect counters of the raw records and the rows cleaning keeps."""
    return cleaning.validation_report(tables.pos_transactions(spark, base_dir))


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required business columns of the raw table and their types."""
    return cleaning.schema_check(spark, tables.pos_transactions(spark, base_dir))


def rejected_rows_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every removed raw record with all the rules it fails, written to its
    own quarantine table under the shared folder."""
    out_dir = new_run_dir(spark, "rejected-rows")
    return pipeline.write_quarantine(spark, tables.pos_transactions(spark, base_dir), out_dir)


def duplicate_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-sent transaction IDs, their versions and conflicting columns."""
    return cleaning.duplicate_conflicts(tables.pos_transactions(spark, base_dir))


def data_quality_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defect counters of the raw records per sale month."""
    return cleaning.data_quality_by_month(tables.pos_transactions(spark, base_dir))


def load_quality_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose raw records arrived with far more defects than usual."""
    return cleaning.load_quality_alerts(tables.pos_transactions(spark, base_dir))


def category_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values of the categorical columns and their spelling variants."""
    pos = tables.pos_transactions(spark, base_dir)
    crm = tables.customer_accounts(spark, base_dir)
    return acc.category_value_profile({
        ("pos_transactions", "Region"): pos.select("Region"),
        ("pos_transactions", "Product"): pos.select("Product"),
        ("customer_accounts", "segment"): crm.select("segment"),
        ("customer_accounts", "home_region"): crm.select("home_region"),
    })


# -- financial reports --------------------------------------------------------

def monthly_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly transactions, customers, money, margin and growth."""
    return financials.monthly_financials(_sales(spark, base_dir))


def quarterly_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.quarterly_financials(_sales(spark, base_dir))


def region_monthly_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.region_monthly_financials(_sales(spark, base_dir))


def dimension_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.dimension_summary(_sales(spark, base_dir))


def region_product_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.region_product_rollup(_sales(spark, base_dir))


def revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.revenue_by_region(_sales(spark, base_dir))


def profit_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.profit_by_product(_sales(spark, base_dir))


def product_monthly_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.product_monthly_mix(_sales(spark, base_dir))


def revenue_change_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly change of revenue by product, split into volume, price and assortment."""
    return financials.revenue_change_bridge(_sales(spark, base_dir))


def year_over_year_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.year_over_year_growth(monthly_financials(spark, base_dir))


def rolling_three_month_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.rolling_three_month_revenue(_sales(spark, base_dir))


def year_to_date_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.year_to_date_revenue(_sales(spark, base_dir))


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.daily_revenue(_sales(spark, base_dir))


def weekday_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.weekday_revenue(_sales(spark, base_dir))


def order_value_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.order_value_bands(_sales(spark, base_dir))


def loss_making_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.loss_making_sales(_sales(spark, base_dir))


def month_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.month_calendar(_sales(spark, base_dir))


def late_arrival_watermark_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that a stream with a week's lateness bound would have dropped."""
    return financials.late_arrival_watermark_loss(_sales(spark, base_dir))


def late_arrivals_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.late_arrivals_by_month(_sales(spark, base_dir))


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    return financials.month_close_restatement(_sales(spark, base_dir))


# -- catalog ------------------------------------------------------------------

def price_realization(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.price_realization(_sales(spark, base_dir), tables.product_catalog(spark, base_dir))


def off_list_price_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.off_list_price_sales(_sales(spark, base_dir), tables.product_catalog(spark, base_dir))


def cost_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.cost_mismatch(_sales(spark, base_dir), tables.product_catalog(spark, base_dir))


def price_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted sale's price against its product and month, or the catalog."""
    return cat.price_anomaly_scores(_sales(spark, base_dir), tables.product_catalog(spark, base_dir))


# -- retention ----------------------------------------------------------------

def customer_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.customer_churn(_sales(spark, base_dir))


def retained_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.retained_customers(_sales(spark, base_dir))


def churned_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.churned_customers(_sales(spark, base_dir))


def new_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.new_customers(_sales(spark, base_dir))


def reactivated_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.reactivated_customers(_sales(spark, base_dir))


def customer_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.customer_monthly_activity(_sales(spark, base_dir))


def new_vs_returning_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.new_vs_returning_revenue(customer_monthly_activity(spark, base_dir))


def cohort_retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.cohort_retention_matrix(_sales(spark, base_dir))


def cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.cohort_revenue(_sales(spark, base_dir))


def net_revenue_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.net_revenue_retention(_sales(spark, base_dir))


def activity_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.activity_streaks(_sales(spark, base_dir))


def churn_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    segments = acc.customer_segments(tables.customer_accounts(spark, base_dir))
    return retention.churn_by_segment(_sales(spark, base_dir), segments)


def retention_markov_steady_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention.retention_markov_steady_state(_sales(spark, base_dir))


# -- customers ----------------------------------------------------------------

def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_lifetime_summary(_sales(spark, base_dir))


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(_sales(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.top_customers(_sales(spark, base_dir))


def customer_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.customer_concentration(_sales(spark, base_dir))


def inter_purchase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.inter_purchase_intervals(_sales(spark, base_dir))


def basket_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.basket_frequency(_sales(spark, base_dir))


def top_products_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.top_products_per_region(_sales(spark, base_dir))


def product_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that customers buy in the same month, compared with chance."""
    return customers.product_affinity(_sales(spark, base_dir))


# -- CRM accounts -------------------------------------------------------------

def current_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.current_accounts(tables.customer_accounts(spark, base_dir))


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.account_history(tables.customer_accounts(spark, base_dir))


def orphan_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.orphan_customers(_sales(spark, base_dir), tables.customer_accounts(spark, base_dir))


def dormant_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.dormant_accounts(_sales(spark, base_dir), tables.customer_accounts(spark, base_dir))


def revenue_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.revenue_by_segment(_sales(spark, base_dir), tables.customer_accounts(spark, base_dir))


# -- run-level outputs --------------------------------------------------------

def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    def build(sales: DataFrame) -> DataFrame:
        return reports.executive_summary(
            sales, financials.monthly_financials(sales), retention.customer_churn(sales),
            financials.dimension_summary(sales))
    return _small_result_from_shared_sales(spark, base_dir, build)


def dashboard_series(spark: SparkSession, base_dir: str) -> DataFrame:
    def build(sales: DataFrame) -> DataFrame:
        return reports.dashboard_series(financials.monthly_financials(sales),
                                        retention.customer_churn(sales), sales)
    return _small_result_from_shared_sales(spark, base_dir, build)


def run_record_json(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.pos_transactions(spark, base_dir)

    def build(sales: DataFrame) -> DataFrame:
        summary = reports.executive_summary(
            sales, financials.monthly_financials(sales), retention.customer_churn(sales),
            financials.dimension_summary(sales))
        return reports.run_record_json(cleaning.validation_report(raw), summary)
    return _small_result_from_shared_sales(spark, base_dir, build)


# -- partner feed -------------------------------------------------------------

def partner_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows parsed from the partner CSV feed lines."""
    return feed.partner_feed_ingest(tables.feed_lines(spark, base_dir))


def partner_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines whose field count does not match their file's header."""
    return feed.partner_feed_quarantine(tables.feed_lines(spark, base_dir))


def combined_clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-of-sale and partner-feed records cleaned as one sequence."""
    return cleaning.combined_clean_sales(tables.pos_transactions(spark, base_dir),
                                         partner_feed_ingest(spark, base_dir))


# -- test data ----------------------------------------------------------------

def inject_defects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw records with 120 null regions, 10 zero quantities and 10
    negated prices planted on disjoint records (seed 42)."""
    return synthetic.inject_defects(tables.pos_transactions(spark, base_dir))


def inject_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw records plus exact copies of 15 of them (seed 42)."""
    return synthetic.inject_duplicates(tables.pos_transactions(spark, base_dir))


def synthetic_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """A load-test transaction table, one simulated customer per CRM account."""
    return synthetic.synthetic_sales(tables.customer_accounts(spark, base_dir),
                                     tables.product_catalog(spark, base_dir))


# -- audits -------------------------------------------------------------------

def audit_clean_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.audit_clean_rules(_sales(spark, base_dir))


def audit_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    return _small_result_from_shared_sales(
        spark, base_dir, lambda sales: audits.audit_financials(sales, financials.monthly_financials(sales)))


def audit_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _small_result_from_shared_sales(
        spark, base_dir, lambda sales: audits.audit_churn(sales, retention.customer_churn(sales)))


def audit_table_equality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaning run twice, the second time on the same records reshuffled
    into a different number of partitions; both results must be equal."""
    raw = tables.pos_transactions(spark, base_dir)
    reshuffled = raw.repartition(max(raw.rdd.getNumPartitions() * 2 + 3, 7))
    reshuffled = reshuffled.sortWithinPartitions(F.xxhash64("ingest_seq"))
    return audits.audit_table_equality(cleaning.clean_sales(raw), cleaning.clean_sales(reshuffled))


# -- runs that write ----------------------------------------------------------

def sales_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole reporting run into a fresh folder under the shared folder."""
    out_dir = new_run_dir(spark, "sales-report-run")
    return pipeline.sales_report_run(spark, tables.pos_transactions(spark, base_dir), out_dir)


def report_run_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The whole reporting run over a folder of raw CSV files; returns the clean facts."""
    raw = materialize(raw_csv.read_raw_csv(spark, csv_dir))
    pipeline.sales_report_run(spark, raw, new_run_dir(spark, "csv-report-run"))
    return cleaning.clean_sales(raw).drop("ingest_seq")


def sales_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the clean sales as a star schema and return them joined with its dimensions."""
    out_dir = new_run_dir(spark, "sales-star-schema")
    star_schema.write_star_schema(spark, _sales(spark, base_dir), tables.customer_accounts(spark, base_dir),
                                  tables.product_catalog(spark, base_dir), out_dir)
    return star_schema.read_star_schema(spark, out_dir)


def report_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "report-csv-export")
    return pipeline.report_csv_export(spark, tables.pos_transactions(spark, base_dir), out_dir)


def partitioned_clean_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clean facts partitioned by month, then rewrite the latest three
    months in place; returns rows and revenue per partition written."""
    out_dir = new_run_dir(spark, "partitioned-clean-export")
    clean = _sales(spark, base_dir)
    pipeline.write_month_partitions(clean, out_dir)
    table = pipeline.read_month_partitions(spark, out_dir, clean.schema)
    latest = table.select("Month").distinct().orderBy(F.desc("Month")).limit(3)
    pipeline.write_month_partitions(materialize(table.join(latest, "Month", "left_semi")), out_dir)
    table = pipeline.read_month_partitions(spark, out_dir, clean.schema)
    return pipeline.partition_summary(table)


def incremental_sales_upsert(spark: SparkSession, base_dir: str, waves: int = 4) -> DataFrame:
    """Merge the daily arrival batches into a persistent clean table.

    The days are applied as ``waves`` catch-up runs in day order, as a daily
    job would after downtime, and the last wave is applied a second time to
    show that re-applying committed days changes nothing.
    """
    state_dir = new_run_dir(spark, "incremental-sales")
    raw = tables.pos_transactions(spark, base_dir)
    days = pipeline.pending_days(spark, raw, state_dir)
    size = max(1, -(-len(days) // waves))
    chunks = [days[i:i + size] for i in range(0, len(days), size)]
    for chunk in chunks:
        pipeline.merge_batches(spark, raw, state_dir, chunk)
    if chunks:
        pipeline.merge_batches(spark, raw, state_dir, chunks[-1])
    return pipeline.read_merged_table(spark, state_dir, cleaning.clean_sales(raw).schema)


# -- approximate answers and models -------------------------------------------

def approx_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_active_customers(_sales(spark, base_dir))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_sales(spark, base_dir))


def approx_heavy_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_heavy_customers(_sales(spark, base_dir))


def churn_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.churn_propensity_model(_sales(spark, base_dir))


def customer_value_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue to expect from each customer in the next three months."""
    return models.customer_value_forecast(_sales(spark, base_dir))


def customer_segments_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.customer_segments_kmeans(_sales(spark, base_dir))


def monthly_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.monthly_revenue_forecast(_sales(spark, base_dir))


# -- SQL text reports ---------------------------------------------------------

def sql_monthly_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly financials run as Spark SQL text over the clean facts view."""
    return sql_reports.run_sql_reports(spark, _sales(spark, base_dir))["monthly_financials"]


def sql_customer_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer churn run as Spark SQL text over the clean facts view."""
    return sql_reports.run_sql_reports(spark, _sales(spark, base_dir))["customer_churn"]


def sql_dimension_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region × product summary run as Spark SQL text over the clean facts view."""
    return sql_reports.run_sql_reports(spark, _sales(spark, base_dir))["dimension_summary"]


# -- further catalog reports --------------------------------------------------

def product_line_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.product_line_financials(_sales(spark, base_dir), tables.product_catalog(spark, base_dir))


def off_lifecycle_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.off_lifecycle_sales(_sales(spark, base_dir), tables.product_catalog(spark, base_dir))


def feed_vs_pos_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-of-sale against partner-feed volume per month and region."""
    return cleaning.feed_vs_pos_reconciliation(combined_clean_sales(spark, base_dir))


def suspected_double_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that look booked twice, in the tills or in the partner feed."""
    return cleaning.suspected_double_sales(combined_clean_sales(spark, base_dir))


def synthetic_dirty_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated transactions with known faults, for as many customers as there
    are accounts and 800 at least."""
    accounts = tables.customer_accounts(spark, base_dir)
    customers = accounts.agg(F.count_distinct("Customer_ID")).first()[0]
    return synthetic.synthetic_dirty_sales(tables.product_catalog(spark, base_dir), max(customers, 800))


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose CRM segment changed since their first purchase."""
    return acc.segment_migration(_sales(spark, base_dir), tables.customer_accounts(spark, base_dir))


# -- billing, contracts and past versions ---------------------------------------

def monthly_net_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed revenue in euros without tax, per month and invoice currency.
    Invoices that can't be converted are written to a table of their own."""
    converted = materialize(billing.with_net(tables.invoices(spark, base_dir), tables.exchange_rates(spark, base_dir)))
    converted.where("net is null").drop("code", "gross", "net").write.parquet(new_run_dir(spark, "unconvertible-invoices"))
    return billing.monthly_net_revenue(converted)


def billing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales that were not billed, or wrongly, and invoices without a sale."""
    converted = billing.with_net(tables.invoices(spark, base_dir), tables.exchange_rates(spark, base_dir))
    return billing.billing_reconciliation(_sales(spark, base_dir), converted)


def contract_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly churn by service contract, and where purchases say otherwise."""
    return contracts.contract_churn(tables.account_contracts(spark, base_dir), _sales(spark, base_dir))


def harmonized_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales after spelling variants of IDs, regions and products are merged."""
    return harmonize.harmonized_sales(tables.pos_transactions(spark, base_dir))


def report_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every daily version of each month's financial and churn figures."""
    return versions.report_version_history(_sales(spark, base_dir))


def gated_report_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a run's reports as one release if they pass all audits, and read it back."""
    store = new_run_dir(spark, "report-releases")
    release.publish(spark, tables.pos_transactions(spark, base_dir), store)
    return release.summary(spark, store)
