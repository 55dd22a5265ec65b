"""Invoices in euros without tax, and their reconciliation with the sales.

Amounts are whole cents and rates whole ten-thousandths while they are divided,
so every invoice is rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_label
from tillroll.functions.frames import join_dimension
from tillroll.functions.numeric import decimal_sum, money, to_cents
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.schema import MONEY

HOME_CURRENCY = "EUR"


def currency_code(c: str) -> Column:
    """A currency without outer white space, in upper case."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def daily_rates(rates: DataFrame) -> DataFrame:
    """The rate in force on every day from a currency's first publication to its
    last: ``code``, ``day``, ``rate`` and ``last_day``."""
    published = rates.where(F.col("rate_date").isNotNull()).groupBy(currency_code("currency").alias("code"), "rate_date").agg(
        F.first("rate").alias("rate"))
    by_day, all_days = Window.partitionBy("code").orderBy("rate_date"), Window.partitionBy("code")
    until = F.coalesce(F.date_sub(F.lead("rate_date").over(by_day), 1), F.col("rate_date"))
    return published.select("code", "rate", F.max("rate_date").over(all_days).alias("last_day"),
                            F.sequence("rate_date", until).alias("days")).select(
        "code", "rate", "last_day", F.explode("days").alias("day"))


def with_net(invoices: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``code``, the clean currency, ``gross`` and ``net``, the amount in euros
    without tax.

    The latest rate published at or before the invoice's date counts.  ``net`` is
    null for invoices that can't be converted: those that lack a date, currency,
    amount, tax rate or exchange rate, or have a negative tax rate or a rate of
    zero or less; NaN counts as lacking.
    """
    rates = daily_rates(rates)
    ends = rates.select("code", "last_day").distinct()
    dated = join_dimension(invoices.withColumn("code", currency_code("currency")), ends, "code", "left").withColumn(
        "day", F.least("invoice_date", "last_day"))
    found = join_dimension(dated, rates.drop("last_day"), ["code", "day"], "left").withColumns({
        "gross": to_cents("gross_amount"), "_tax": to_cents("tax_rate"),
        "_rate": F.when(F.col("code") == HOME_CURRENCY, F.lit(1).cast("decimal(18,4)"))
        .otherwise(F.when(~F.isnan("rate"), F.col("rate")).try_cast("decimal(18,4)"))})
    whole = lambda c, places: (F.col(c) * F.lit(10 ** places)).cast("decimal(38,0)")
    # cents * 100 / (100 + tax) / rate, with tax in hundredths and rate in ten-thousandths
    amount = F.abs(whole("gross", 2)) * F.lit(10 ** 8).cast("decimal(10,0)")
    divisor = ((whole("_tax", 2) + F.lit(10 ** 4)) * whole("_rate", 4)).cast("decimal(30,0)")
    cents = F.call_function("div", (amount * 2 + divisor).cast("decimal(38,0)"), divisor * 2) * F.signum("gross").cast("long")
    usable = F.col("invoice_date").isNotNull() & (F.col("_tax") >= 0) & (F.col("_rate") > 0) & F.col("gross").isNotNull()
    return found.withColumn("net", F.when(usable, (cents.cast("decimal(38,0)") / 100).cast(MONEY))).select(
        *invoices.columns, "code", "gross", "net")


def monthly_net_revenue(converted: DataFrame) -> DataFrame:
    """Invoices, gross amount and net revenue in euros per month and currency, from
    the invoices that :func:`with_net` could convert."""
    return (converted.where(F.col("net").isNotNull()).groupBy(month_label("invoice_date").alias("Month"), F.col("code").alias("currency"))
            .agg(F.count(F.lit(1)).alias("invoices"), decimal_sum("gross").alias("gross_amount"), decimal_sum("net").alias("net_revenue")))


def billing_reconciliation(sales: DataFrame, converted: DataFrame, tolerance_pct: int = 1) -> DataFrame:
    """Sales and invoices that don't agree, by ``Transaction_ID``.

    ``status`` is ``no_sale``, ``unbilled``, ``unclear`` if an invoice couldn't be
    converted, or ``overbilled`` or ``underbilled`` by more than ``tolerance_pct``
    percent of the revenue.  Missing IDs match nothing: the invoices without one
    form a row, and so does a sale without one.
    """
    nothing = F.lit(0).cast(MONEY)
    sold = sales.select("Transaction_ID", "Revenue", F.lit(1).alias("sales"), F.lit(0).alias("invoices"), nothing.alias("net"))
    billed = converted.select("Transaction_ID", nothing.alias("Revenue"), F.lit(0).alias("sales"), F.lit(1).alias("invoices"), "net")
    # One pass over both: neither side is joined with the other.
    apart = F.when(F.col("Transaction_ID").isNull(), F.col("sales"))
    per = sold.unionByName(billed).groupBy("Transaction_ID", apart.alias("apart")).agg(
        F.sum("Revenue").alias("revenue"), F.sum("sales").alias("sales"), F.sum("invoices").alias("invoices"),
        F.coalesce(F.sum("net"), nothing).alias("billed"), F.count_if(F.col("net").isNull()).alias("unclear"))
    difference = F.col("billed") - F.col("revenue")
    beyond = F.abs(difference) * 100 > F.col("revenue") * tolerance_pct
    status = (F.when(F.col("sales") == 0, "no_sale").when(F.col("invoices") == 0, "unbilled").when(F.col("unclear") > 0, "unclear")
              .when(beyond & (difference > 0), "overbilled").when(beyond, "underbilled"))
    return per.select("Transaction_ID", status.alias("status"), money("revenue").alias("revenue"), "invoices",
                      money("billed").alias("billed"), money(difference).alias("difference")).where("status is not null")


# Reference texts for DuckDB over the raw tables, used by tests.
_CONVERTED = r"""
r AS (SELECT DISTINCT currency AS code, rate_date, rate FROM exchange_rates),
i AS (SELECT *, upper(regexp_replace(currency, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS code,
             CASE WHEN isfinite(gross_amount) THEN CAST(gross_amount AS DECIMAL(18,2)) END AS gross,
             CASE WHEN isfinite(tax_rate) THEN CAST(tax_rate AS DECIMAL(18,2)) END AS tax FROM invoices),
j AS (SELECT i.*, CASE WHEN i.code = 'EUR' THEN 1 WHEN isfinite(r.rate) THEN CAST(r.rate AS DECIMAL(18,4)) END AS rate
      FROM i ASOF LEFT JOIN r ON i.code = r.code AND r.rate_date <= i.invoice_date),
n AS (SELECT *, CASE WHEN invoice_date IS NOT NULL AND gross IS NOT NULL AND tax >= 0 AND rate > 0 THEN
        CAST(CAST(sign(gross) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) * 100000000
                                  + CAST((100 + tax) * 100 AS HUGEINT) * CAST(rate * 10000 AS HUGEINT))
             // (2 * CAST((100 + tax) * 100 AS HUGEINT) * CAST(rate * 10000 AS HUGEINT))) AS DECIMAL(36,0)) / 100 AS DECIMAL(18,2)) END AS net
      FROM j)
"""

MONTHLY_NET_REVENUE_SQL = f"""
WITH {_CONVERTED}
SELECT strftime(invoice_date, '%Y-%m') AS Month, code AS currency, CAST(count(*) AS BIGINT) AS invoices,
       CAST(sum(gross) AS DECIMAL(18,2)) AS gross_amount, CAST(sum(net) AS DECIMAL(18,2)) AS net_revenue
FROM n WHERE net IS NOT NULL GROUP BY ALL
"""

BILLING_RECONCILIATION_SQL = f"""
WITH {_CONVERTED},
b AS (SELECT Transaction_ID, count(*) AS invoices, coalesce(sum(net), 0) AS billed, count(*) - count(net) AS unclear FROM n GROUP BY ALL),
c AS ({CLEAN_SALES_SQL}),
m AS (SELECT coalesce(c.Transaction_ID, b.Transaction_ID) AS Transaction_ID, c.ingest_seq, coalesce(c.Revenue, 0) AS revenue,
             coalesce(b.invoices, 0) AS invoices, coalesce(b.billed, 0) AS billed, b.unclear
      FROM c FULL JOIN b ON c.Transaction_ID = b.Transaction_ID),
s AS (SELECT *, CASE WHEN ingest_seq IS NULL THEN 'no_sale' WHEN invoices = 0 THEN 'unbilled' WHEN unclear > 0 THEN 'unclear'
                     WHEN 100 * (billed - revenue) > revenue THEN 'overbilled'
                     WHEN 100 * (revenue - billed) > revenue THEN 'underbilled' END AS status FROM m)
SELECT Transaction_ID, status, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(invoices AS BIGINT) AS invoices,
       CAST(billed AS DECIMAL(18,2)) AS billed, CAST(billed - revenue AS DECIMAL(18,2)) AS difference
FROM s WHERE status IS NOT NULL
"""
