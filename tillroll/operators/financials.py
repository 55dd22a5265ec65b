"""Financial reports over the clean fact table.

All reports aggregate first and only then apply windows or ratios, so every
window sees one row per month (at most 12 per year of data) rather than one
per transaction.  Money sums are exact decimals; ratios use
:func:`tillroll.functions.numeric.pct`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (floor_div, index_to_first_day, index_to_label,
                                         label_to_index, month_index, quarter_label,
                                         wall_clock_micros)
from tillroll.functions.numeric import average, decimal_sum, money, pct, zero_if_null
from tillroll.functions.ordered import with_earlier
from tillroll.schema import MONEY
from tillroll.functions.numeric import pct_sql as _pct_sql, ratio_sql as _ratio_sql
from tillroll.operators.cleaning import CLEAN_SALES_SQL as _CLEAN


def _period_financials(sales: DataFrame, period: str, growth: bool = True) -> DataFrame:
    totals = (sales.groupBy(period)
              .agg(F.count(F.lit(1)).alias("Transactions"),
                   F.count_distinct("Customer_ID").alias("Active_Customers"),
                   decimal_sum("Revenue").alias("Revenue"),
                   decimal_sum("Cost").alias("Cost"),
                   decimal_sum("Profit").alias("Profit")))
    out = totals.withColumn("Profit_Margin_Pct", pct("Profit", "Revenue"))
    if growth:
        # One row per period, so this unpartitioned window is small.
        prev = F.lag("Revenue").over(Window.orderBy(period))
        out = out.withColumn("Revenue_Growth_Pct", pct(F.col("Revenue") - prev, prev))
    return out.select(
        period, F.col("Transactions").cast("long"), F.col("Active_Customers").cast("long"),
        "Revenue", "Cost", "Profit", "Profit_Margin_Pct",
        *(["Revenue_Growth_Pct"] if growth else []))


def monthly_financials(sales: DataFrame) -> DataFrame:
    """Monthly transactions, active customers, revenue, cost, profit, margin,
    and growth over the nearest earlier reported month (across any gap)."""
    return _period_financials(sales, "Month").orderBy("Month")


def quarterly_financials(sales: DataFrame) -> DataFrame:
    """As :func:`monthly_financials`, per ``yyyy-Qn`` quarter."""
    return _period_financials(sales.withColumn("Quarter", quarter_label("Date")),
                              "Quarter").orderBy("Quarter")


def region_monthly_financials(sales: DataFrame) -> DataFrame:
    """Monthly financials per sales region, region as stored."""
    return (sales.groupBy("Month", "Region")
            .agg(F.count(F.lit(1)).cast("long").alias("Transactions"),
                 F.count_distinct("Customer_ID").cast("long").alias("Active_Customers"),
                 decimal_sum("Revenue").alias("Revenue"),
                 decimal_sum("Cost").alias("Cost"),
                 decimal_sum("Profit").alias("Profit"))
            .withColumn("Profit_Margin_Pct", pct("Profit", "Revenue"))
            .orderBy("Month", "Region"))


def dimension_summary(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, profit and margin per (Region, Product), values
    as stored and a null product as its own group; largest revenue first."""
    return (sales.groupBy("Region", "Product")
            .agg(F.count(F.lit(1)).cast("long").alias("Transactions"),
                 decimal_sum("Revenue").alias("Revenue"),
                 decimal_sum("Profit").alias("Profit"))
            .withColumn("Profit_Margin_Pct", pct("Profit", "Revenue"))
            .orderBy(F.desc("Revenue"), F.asc("Region"), F.asc_nulls_last("Product")))


def region_product_rollup(sales: DataFrame) -> DataFrame:
    """Region × product totals with a subtotal per region and a grand total.

    A real null product stays a ``region_product`` group: the level comes from
    ``grouping_id``, not from nulls.
    """
    agg = (sales.rollup("Region", "Product")
           .agg(F.grouping_id().alias("_gid"),
                F.count(F.lit(1)).cast("long").alias("transactions"),
                decimal_sum("Revenue").alias("revenue"),
                decimal_sum("Profit").alias("profit")))
    level = (F.when(F.col("_gid") == 0, "region_product")
             .when(F.col("_gid") == 1, "region").otherwise("total"))
    return agg.select(level.alias("level"), "Region", "Product", "transactions",
                      "revenue", "profit", pct("profit", "revenue").alias("margin_pct"))


def revenue_by_region(sales: DataFrame) -> DataFrame:
    """Revenue and transactions per region, smallest revenue first."""
    return (sales.groupBy("Region")
            .agg(F.count(F.lit(1)).cast("long").alias("transactions"),
                 decimal_sum("Revenue").alias("revenue"))
            .select("Region", "transactions", "revenue")
            .orderBy("revenue", "Region"))


def profit_by_product(sales: DataFrame) -> DataFrame:
    """Units and profit per non-null product, smallest profit first."""
    return (sales.where(F.col("Product").isNotNull())
            .groupBy("Product")
            .agg(F.sum("Quantity").cast("long").alias("units"),
                 decimal_sum("Profit").alias("profit"))
            .orderBy("profit", "Product"))


def product_monthly_mix(sales: DataFrame) -> DataFrame:
    """Each product's units, revenue and share of the month's revenue."""
    per = (sales.groupBy("Month", "Product")
           .agg(F.sum("Quantity").cast("long").alias("units"),
                decimal_sum("Revenue").alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("Month"))
    return per.withColumn("revenue_share_pct", pct("revenue", month_total))


def revenue_change_bridge(sales: DataFrame) -> DataFrame:
    """Each month's change of revenue by product: what came from volume, from
    price, and from products that started or stopped selling.

    A month is compared with the nearest earlier one that has sales.  One row
    per month and product with sales in either; the effects of a month's rows
    add up to its change of revenue.  A null product is a product of its own.
    """
    per = sales.groupBy("Month", "Product").agg(F.sum("Quantity").alias("q"), decimal_sum("Revenue").alias("r"))
    by_month = Window.orderBy("Month")  # one row per month
    months = per.select("Month").distinct().select(
        "Month", F.lead("Month").over(by_month).alias("following"),
        F.lag("Month").over(by_month).isNull().alias("is_first"))
    placed = per.join(months, "Month")
    none = F.lit(0).cast(MONEY)
    now = placed.where("not is_first").select(
        "Month", "Product", F.lit(0).alias("q0"), none.alias("r0"), F.col("q").alias("q1"), F.col("r").alias("r1"))
    earlier = placed.where("following is not null").select(
        F.col("following").alias("Month"), "Product", F.col("q").alias("q0"), F.col("r").alias("r0"),
        F.lit(0).alias("q1"), none.alias("r1"))
    both = now.unionByName(earlier).groupBy("Month", "Product").agg(
        F.sum("q0").alias("q0"), F.sum("q1").alias("q1"),
        decimal_sum("r0").alias("previous_revenue"), decimal_sum("r1").alias("revenue"))
    change = F.col("revenue") - F.col("previous_revenue")
    stays = (F.col("q0") > 0) & (F.col("q1") > 0)  # accepted sales have a quantity above 0
    volume = F.when(stays, average(F.col("previous_revenue") * (F.col("q1") - F.col("q0")), "q0")).otherwise(none)
    return both.withColumn("volume_effect", volume).select(
        "Month", "Product", "previous_revenue", "revenue", "volume_effect",
        money(F.when(stays, change - F.col("volume_effect")).otherwise(none)).alias("price_effect"),
        money(F.when(stays, none).otherwise(change)).alias("assortment_effect"))


def year_over_year_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the same calendar month a year earlier."""
    cur = monthly.select("Month", F.col("Revenue").alias("revenue"),
                         label_to_index("Month").alias("_m"))
    prior = monthly.select((label_to_index("Month") + 12).alias("_m"),
                           F.col("Revenue").alias("prior_year_revenue"))
    out = cur.join(prior, "_m", "left")
    growth = pct(F.col("revenue") - F.col("prior_year_revenue"), F.col("prior_year_revenue"))
    return out.select("Month", "revenue", "prior_year_revenue",
                      growth.alias("yoy_growth_pct")).orderBy("Month")


def _month_totals(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(month_index("Date").alias("_m"))
            .agg(F.count(F.lit(1)).alias("_n"), decimal_sum("Revenue").alias("_rev"),
                 decimal_sum("Profit").alias("_profit")))


def rolling_three_month_revenue(sales: DataFrame) -> DataFrame:
    """Trailing three-calendar-month revenue, rows and distinct customers.

    Each (customer, month) pair is spread to the month itself and the next two,
    but not to where the customer's next active month takes over, so a plain
    count is the number of distinct customers.  Only months with sales are kept.
    """
    m = month_index("Date")
    months = _month_totals(sales)
    window = Window.orderBy("_m").rangeBetween(-2, 0)
    money_3m = months.select(
        "_m",
        money(F.sum("_rev").over(window)).alias("revenue_3m"),
        F.sum("_n").over(window).cast("long").alias("transactions_3m"))
    pairs = sales.select("Customer_ID", m.alias("_m")).distinct()
    following = F.lead("_m").over(Window.partitionBy("Customer_ID").orderBy("_m"))
    reach = F.col("_m") + 2
    customers = (pairs.withColumn("_until", F.least(reach, F.coalesce(following - 1, reach)))
                 .select(F.explode(F.sequence("_m", "_until")).alias("_m"))
                 .groupBy("_m").agg(F.count(F.lit(1)).alias("customers_3m")))
    return (money_3m.join(customers, "_m", "left")
            .select(index_to_label("_m").alias("Month"), "revenue_3m", "transactions_3m",
                    F.coalesce("customers_3m", F.lit(0).cast("long")).alias("customers_3m"))
            .orderBy("Month"))


def year_to_date_revenue(sales: DataFrame) -> DataFrame:
    """Year-to-date revenue and profit at the end of each month with sales."""
    months = _month_totals(sales).withColumn("_y", F.call_function("div", F.col("_m"), F.lit(12)))
    ytd = Window.partitionBy("_y").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    return (months.select(index_to_label("_m").alias("Month"),
                          money(F.sum("_rev").over(ytd)).alias("ytd_revenue"),
                          money(F.sum("_profit").over(ytd)).alias("ytd_profit"))
            .orderBy("Month"))


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Daily transactions and revenue with a trailing seven-calendar-day average.

    The seven-day window runs over the per-day table (one row per calendar
    day with sales, a few hundred per year), not over transactions.
    """
    days = (sales.groupBy(F.to_date("Date").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("transactions"),
                 decimal_sum("Revenue").alias("revenue")))
    # A range frame over the day number counts missing days as zero.
    window = Window.orderBy("_d").rangeBetween(-6, 0)
    return (days.withColumn("_d", F.unix_date("day"))
            .withColumn("_sum7", F.sum("revenue").over(window))
            .select("day", "transactions", "revenue",
                    average("_sum7", F.lit(7)).alias("avg_7d"))
            .orderBy("day"))


def weekday_revenue(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and average revenue per ISO weekday (1 = Monday)."""
    weekday = (F.pmod(F.dayofweek("Date") + 5, F.lit(7)) + 1).cast("long")
    return (sales.groupBy(weekday.alias("weekday"))
            .agg(F.count(F.lit(1)).cast("long").alias("transactions"),
                 decimal_sum("Revenue").alias("revenue"))
            .withColumn("avg_revenue", average("revenue", "transactions"))
            .orderBy("weekday"))


# Revenue bands of one transaction: label and lower bound, in increasing order.
ORDER_VALUE_BANDS = (("under_100", None), ("100_to_999", 100),
                     ("1000_to_9999", 1000), ("10000_plus", 10000))


def order_value_bands(sales: DataFrame) -> DataFrame:
    """Monthly transactions and revenue per order-value band."""
    band = F.lit(ORDER_VALUE_BANDS[0][0])
    for label, lower in ORDER_VALUE_BANDS[1:]:
        band = F.when(F.col("Revenue") >= lower, F.lit(label)).otherwise(band)
    return (sales.groupBy("Month", band.alias("band"))
            .agg(F.count(F.lit(1)).cast("long").alias("transactions"),
                 decimal_sum("Revenue").alias("revenue"))
            .orderBy("Month", "band"))


def loss_making_sales(sales: DataFrame) -> DataFrame:
    """Monthly count and total loss of transactions sold below cost, per product."""
    return (sales.where(F.col("Profit") < 0)
            .groupBy("Month", "Product")
            .agg(F.count(F.lit(1)).cast("long").alias("loss_rows"),
                 decimal_sum("Profit").alias("loss"))
            .orderBy("Month", "Product"))


def month_calendar(sales: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last month with sales,
    with its first day, length, transactions and whether it had sales."""
    months = _month_totals(sales)
    bounds = months.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("_m"))
    first = index_to_first_day("_m")
    return (calendar.join(months, "_m", "left")
            .select(index_to_label("_m").alias("Month"),
                    first.alias("first_day"),
                    F.dayofmonth(F.last_day(first)).cast("long").alias("days"),
                    F.coalesce("_n", F.lit(0)).cast("long").alias("transactions"),
                    (F.coalesce("_n", F.lit(0)) > 0).alias("has_sales"))
            .orderBy("Month"))


def late_arrival_watermark_loss(sales: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Accepted transactions that a daily event-time stream would have dropped.

    The stream takes the rows in ``ingest_seq`` order.  Its watermark is the
    greatest sale time so far less ``lateness_days``, and a row is dropped if
    its day ended at or before it.  Rows dated after their own arrival don't
    move the watermark.  Returns the dropped rows with the number and revenue of
    all dropped rows of their sale day.
    """
    possible = F.when(wall_clock_micros("Date") <= F.unix_micros("loaded_at"), F.col("Date"))
    rows = with_earlier(sales.select("ingest_seq", "Transaction_ID", "Date", "Revenue", possible.alias("seen")),
                        ["ingest_seq"], maxima=["seen"])
    watermark = F.col("seen_before") - F.make_dt_interval(F.lit(lateness_days))
    dropped = (rows.select("ingest_seq", "Transaction_ID", F.to_date("Date").alias("sale_day"),
                           watermark.alias("watermark"), "Revenue")
               .where(F.date_add("sale_day", 1).cast("timestamp_ntz") <= F.col("watermark")))
    of_day = Window.partitionBy("sale_day")
    return dropped.withColumns({
        "day_lost_rows": F.count(F.lit(1)).over(of_day).cast("long"),
        "day_lost_revenue": F.sum("Revenue").over(of_day).cast(MONEY)})


def late_arrivals_by_month(sales: DataFrame, late_hours: int = 168) -> DataFrame:
    """Per month: rows, rows received more than ``late_hours`` after the sale,
    their revenue, and the longest delay in whole days rounded down (negative
    when a record was received before its stated sale time)."""
    delay = F.unix_micros("loaded_at") - wall_clock_micros("Date")
    late = delay > F.lit(late_hours * 3600 * 1_000_000)
    delay_days = floor_div(delay, 86_400 * 1_000_000)
    return (sales.groupBy("Month")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_if(late).cast("long").alias("late_rows"),
                 zero_if_null(F.sum(F.when(late, F.col("Revenue")))).cast(MONEY).alias("late_revenue"),
                 F.max(delay_days).cast("long").alias("max_delay_days"))
            .orderBy("Month"))


def month_close_restatement(sales: DataFrame, close_day: int = 6) -> DataFrame:
    """Revenue at each month's close (00:00 UTC on ``close_day`` of the next
    month), final revenue, the restatement and rows loaded after the close."""
    next_month = F.add_months(F.make_date(F.year("Date"), F.month("Date"), F.lit(1)), 1)
    close_day_start = F.make_date(F.year(next_month), F.month(next_month), F.lit(close_day))
    close_micros = F.unix_date(close_day_start).cast("long") * F.lit(86_400 * 1_000_000)
    after = F.unix_micros("loaded_at") >= close_micros
    per = (sales.groupBy("Month")
           .agg(zero_if_null(F.sum(F.when(~after, F.col("Revenue")))).cast(MONEY).alias("revenue_at_close"),
                decimal_sum("Revenue").alias("revenue_final"),
                F.count_if(after).cast("long").alias("rows_after_close")))
    return (per.select("Month", "revenue_at_close", "revenue_final",
                       money(F.col("revenue_final") - F.col("revenue_at_close")).alias("restated_revenue"),
                       "rows_after_close")
            .orderBy("Month"))


# Reference texts for DuckDB over the raw tables, used by tests.

MONTHLY_FINANCIALS_SQL = f"""
WITH clean AS ({_CLEAN}),
m AS (SELECT Month, count(*) AS Transactions, count(DISTINCT Customer_ID) AS Active_Customers,
             CAST(sum(Revenue) AS DECIMAL(18,2)) AS Revenue, CAST(sum(Cost) AS DECIMAL(18,2)) AS Cost,
             CAST(sum(Profit) AS DECIMAL(18,2)) AS Profit
      FROM clean GROUP BY Month),
g AS (SELECT *, lag(Revenue) OVER (ORDER BY Month) AS prev FROM m)
SELECT Month, CAST(Transactions AS BIGINT) AS Transactions,
       CAST(Active_Customers AS BIGINT) AS Active_Customers, Revenue, Cost, Profit,
       {_pct_sql('Profit', 'Revenue')} AS Profit_Margin_Pct,
       {_pct_sql('Revenue - prev', 'prev')} AS Revenue_Growth_Pct
FROM g ORDER BY Month
"""

DIMENSION_SUMMARY_SQL = f"""
WITH clean AS ({_CLEAN}),
d AS (SELECT Region, Product, count(*) AS Transactions,
             CAST(sum(Revenue) AS DECIMAL(18,2)) AS Revenue, CAST(sum(Profit) AS DECIMAL(18,2)) AS Profit
      FROM clean GROUP BY Region, Product)
SELECT Region, Product, CAST(Transactions AS BIGINT) AS Transactions, Revenue, Profit,
       {_pct_sql('Profit', 'Revenue')} AS Profit_Margin_Pct
FROM d ORDER BY Revenue DESC, Region, Product NULLS LAST
"""

REVENUE_BY_REGION_SQL = f"""
WITH clean AS ({_CLEAN})
SELECT Region, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue
FROM clean GROUP BY Region ORDER BY revenue, Region
"""

PROFIT_BY_PRODUCT_SQL = f"""
WITH clean AS ({_CLEAN})
SELECT Product, CAST(sum(Quantity) AS BIGINT) AS units, CAST(sum(Profit) AS DECIMAL(18,2)) AS profit
FROM clean WHERE Product IS NOT NULL GROUP BY Product ORDER BY profit, Product
"""

WEEKDAY_REVENUE_SQL = f"""
WITH clean AS ({_CLEAN}),
w AS (SELECT isodow(Date) AS weekday, count(*) AS transactions,
             CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue FROM clean GROUP BY 1)
SELECT CAST(weekday AS BIGINT) AS weekday, CAST(transactions AS BIGINT) AS transactions, revenue,
       {_ratio_sql('revenue', 'transactions', 1, 'DECIMAL(18,2)')} AS avg_revenue
FROM w ORDER BY weekday
"""

ORDER_VALUE_BANDS_SQL = f"""
WITH clean AS ({_CLEAN})
SELECT Month,
       CASE WHEN Revenue >= 10000 THEN '10000_plus' WHEN Revenue >= 1000 THEN '1000_to_9999'
            WHEN Revenue >= 100 THEN '100_to_999' ELSE 'under_100' END AS band,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue
FROM clean GROUP BY 1, 2 ORDER BY 1, 2
"""

LOSS_MAKING_SALES_SQL = f"""
WITH clean AS ({_CLEAN})
SELECT Month, Product, CAST(count(*) AS BIGINT) AS loss_rows, CAST(sum(Profit) AS DECIMAL(18,2)) AS loss
FROM clean WHERE Profit < 0 GROUP BY Month, Product ORDER BY Month, Product
"""

REGION_MONTHLY_FINANCIALS_SQL = f"""
WITH clean AS ({_CLEAN}),
r AS (SELECT Month, Region, count(*) AS Transactions, count(DISTINCT Customer_ID) AS Active_Customers,
             CAST(sum(Revenue) AS DECIMAL(18,2)) AS Revenue, CAST(sum(Cost) AS DECIMAL(18,2)) AS Cost,
             CAST(sum(Profit) AS DECIMAL(18,2)) AS Profit
      FROM clean GROUP BY Month, Region)
SELECT Month, Region, CAST(Transactions AS BIGINT) AS Transactions,
       CAST(Active_Customers AS BIGINT) AS Active_Customers, Revenue, Cost, Profit,
       {_pct_sql('Profit', 'Revenue')} AS Profit_Margin_Pct
FROM r ORDER BY Month, Region
"""

DAILY_REVENUE_SQL = f"""
WITH clean AS ({_CLEAN}),
d AS (SELECT CAST(Date AS DATE) AS day, count(*) AS transactions,
             CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue FROM clean GROUP BY 1),
s AS (SELECT *, sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS s7 FROM d)
SELECT day, CAST(transactions AS BIGINT) AS transactions, revenue,
       {_ratio_sql('s7', '7', 1, 'DECIMAL(18,2)')} AS avg_7d
FROM s ORDER BY day
"""

_MONTH_OF = "printf('%04d-%02d', ({m}) // 12, ({m}) % 12 + 1)"

QUARTERLY_FINANCIALS_SQL = f"""
WITH clean AS ({_CLEAN}),
q AS (SELECT printf('%04d-Q%d', year(Date), quarter(Date)) AS Quarter, count(*) AS Transactions,
             count(DISTINCT Customer_ID) AS Active_Customers,
             CAST(sum(Revenue) AS DECIMAL(18,2)) AS Revenue, CAST(sum(Cost) AS DECIMAL(18,2)) AS Cost,
             CAST(sum(Profit) AS DECIMAL(18,2)) AS Profit
      FROM clean GROUP BY 1),
g AS (SELECT *, lag(Revenue) OVER (ORDER BY Quarter) AS prev FROM q)
SELECT Quarter, CAST(Transactions AS BIGINT) AS Transactions,
       CAST(Active_Customers AS BIGINT) AS Active_Customers, Revenue, Cost, Profit,
       {_pct_sql('Profit', 'Revenue')} AS Profit_Margin_Pct,
       {_pct_sql('Revenue - prev', 'prev')} AS Revenue_Growth_Pct
FROM g ORDER BY Quarter
"""

PRODUCT_MONTHLY_MIX_SQL = f"""
WITH clean AS ({_CLEAN}),
p AS (SELECT Month, Product, sum(Quantity) AS units, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue
      FROM clean GROUP BY Month, Product),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY Month) AS total FROM p)
SELECT Month, Product, CAST(units AS BIGINT) AS units, revenue,
       {_pct_sql('revenue', 'total')} AS revenue_share_pct
FROM t
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH clean AS ({_CLEAN}),
m AS (SELECT year(Date) * 12 + month(Date) - 1 AS mi, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue
      FROM clean GROUP BY 1)
SELECT {_MONTH_OF.format(m='c.mi')} AS Month, c.revenue, p.revenue AS prior_year_revenue,
       {_pct_sql('c.revenue - p.revenue', 'p.revenue')} AS yoy_growth_pct
FROM m c LEFT JOIN m p ON p.mi = c.mi - 12 ORDER BY 1
"""

ROLLING_THREE_MONTH_REVENUE_SQL = f"""
WITH clean AS ({_CLEAN}),
r AS (SELECT year(Date) * 12 + month(Date) - 1 AS mi, Customer_ID, Revenue FROM clean),
months AS (SELECT DISTINCT mi FROM r)
SELECT {_MONTH_OF.format(m='months.mi')} AS Month,
       CAST(sum(r.Revenue) AS DECIMAL(18,2)) AS revenue_3m,
       CAST(count(*) AS BIGINT) AS transactions_3m,
       CAST(count(DISTINCT r.Customer_ID) AS BIGINT) AS customers_3m
FROM months JOIN r ON r.mi BETWEEN months.mi - 2 AND months.mi
GROUP BY months.mi ORDER BY 1
"""

YEAR_TO_DATE_REVENUE_SQL = f"""
WITH clean AS ({_CLEAN}),
m AS (SELECT year(Date) AS y, year(Date) * 12 + month(Date) - 1 AS mi,
             sum(Revenue) AS rev, sum(Profit) AS profit FROM clean GROUP BY 1, 2)
SELECT {_MONTH_OF.format(m='mi')} AS Month,
       CAST(sum(rev) OVER (PARTITION BY y ORDER BY mi) AS DECIMAL(18,2)) AS ytd_revenue,
       CAST(sum(profit) OVER (PARTITION BY y ORDER BY mi) AS DECIMAL(18,2)) AS ytd_profit
FROM m ORDER BY 1
"""

MONTH_CALENDAR_SQL = f"""
WITH clean AS ({_CLEAN}),
m AS (SELECT year(Date) * 12 + month(Date) - 1 AS mi, count(*) AS n FROM clean GROUP BY 1),
b AS (SELECT min(mi) AS lo, max(mi) AS hi FROM m),
cal AS (SELECT unnest(generate_series(lo, hi)) AS mi FROM b WHERE lo IS NOT NULL)
SELECT {_MONTH_OF.format(m='cal.mi')} AS Month,
       make_date(CAST(cal.mi // 12 AS BIGINT), CAST(cal.mi % 12 + 1 AS BIGINT), 1) AS first_day,
       CAST(day(last_day(make_date(CAST(cal.mi // 12 AS BIGINT), CAST(cal.mi % 12 + 1 AS BIGINT), 1))) AS BIGINT) AS days,
       CAST(coalesce(m.n, 0) AS BIGINT) AS transactions, coalesce(m.n, 0) > 0 AS has_sales
FROM cal LEFT JOIN m USING (mi) ORDER BY 1
"""

LATE_ARRIVAL_WATERMARK_LOSS_SQL = f"""
WITH clean AS ({_CLEAN}),
w AS (SELECT *, CAST(Date AS DATE) AS sale_day,
             max(CASE WHEN epoch_us(Date) <= epoch_us(loaded_at) THEN Date END)
               OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 7 DAY AS watermark
      FROM clean)
SELECT ingest_seq, Transaction_ID, sale_day, watermark, Revenue,
       CAST(count(*) OVER (PARTITION BY sale_day) AS BIGINT) AS day_lost_rows,
       CAST(sum(Revenue) OVER (PARTITION BY sale_day) AS DECIMAL(18,2)) AS day_lost_revenue
FROM w WHERE CAST(sale_day + 1 AS TIMESTAMP) <= watermark
"""

LATE_ARRIVALS_BY_MONTH_SQL = f"""
WITH clean AS ({_CLEAN}),
d AS (SELECT Month, Revenue, epoch_us(loaded_at) - epoch_us(Date) AS delay FROM clean)
SELECT Month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE delay > 168 * 3600 * 1000000::BIGINT) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(Revenue) FILTER (WHERE delay > 168 * 3600 * 1000000::BIGINT), 0) AS DECIMAL(18,2)) AS late_revenue,
       CAST(max(floor(delay / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM d GROUP BY Month ORDER BY Month
"""

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH clean AS ({_CLEAN}),
c AS (SELECT Month, Revenue, epoch_us(loaded_at) >=
             epoch_us(date_trunc('month', Date) + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS after
      FROM clean)
SELECT Month,
       CAST(coalesce(sum(Revenue) FILTER (WHERE NOT after), 0) AS DECIMAL(18,2)) AS revenue_at_close,
       CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue_final,
       CAST(sum(Revenue) - coalesce(sum(Revenue) FILTER (WHERE NOT after), 0) AS DECIMAL(18,2)) AS restated_revenue,
       CAST(count(*) FILTER (WHERE after) AS BIGINT) AS rows_after_close
FROM c GROUP BY Month ORDER BY Month
"""

REGION_PRODUCT_ROLLUP_SQL = f"""
WITH clean AS ({_CLEAN}),
r AS (SELECT grouping(Region, Product) AS g, Region, Product, count(*) AS transactions,
             CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(Profit) AS DECIMAL(18,2)) AS profit
      FROM clean GROUP BY ROLLUP (Region, Product))
SELECT CASE g WHEN 0 THEN 'region_product' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       Region, Product, CAST(transactions AS BIGINT) AS transactions, revenue, profit,
       {_pct_sql('profit', 'revenue')} AS margin_pct
FROM r
"""

MONTHLY_TOTALS_SQL = f"""
WITH clean AS ({_CLEAN})
SELECT Month, CAST(count(*) AS BIGINT) AS Transactions,
       CAST(count(DISTINCT Customer_ID) AS BIGINT) AS Active_Customers,
       CAST(sum(Revenue) AS DECIMAL(18,2)) AS Revenue, CAST(sum(Cost) AS DECIMAL(18,2)) AS Cost,
       CAST(sum(Profit) AS DECIMAL(18,2)) AS Profit
FROM clean GROUP BY Month ORDER BY Month
"""

MONTH_PARTITIONS_SQL = f"""
WITH clean AS ({_CLEAN})
SELECT Month, CAST(count(*) AS BIGINT) AS rows, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue
FROM clean GROUP BY Month ORDER BY Month
"""


# Reference text of revenue_change_bridge for DuckDB.
REVENUE_CHANGE_BRIDGE_SQL = f"""
WITH clean AS ({_CLEAN}),
p AS (SELECT Month, coalesce('=' || Product, '') AS k, sum(Quantity) AS q, sum(Revenue) AS r FROM clean GROUP BY ALL),
m AS (SELECT Month, lag(Month) OVER (ORDER BY Month) AS prev FROM (SELECT DISTINCT Month FROM p)),
x AS (
  SELECT m.Month, u.k, coalesce(a.q, 0) AS q0, coalesce(a.r, 0) AS r0, coalesce(b.q, 0) AS q1, coalesce(b.r, 0) AS r1
  FROM m JOIN (SELECT DISTINCT m.Month, p.k FROM m JOIN p ON p.Month IN (m.Month, m.prev)) u USING (Month)
  LEFT JOIN p a ON a.Month = m.prev AND a.k = u.k
  LEFT JOIN p b ON b.Month = m.Month AND b.k = u.k
  WHERE m.prev IS NOT NULL),
v AS (SELECT *, CASE WHEN q0 > 0 AND q1 > 0 THEN {_ratio_sql('r0 * (q1 - q0)', 'q0', 1, 'DECIMAL(18,2)')}
                     ELSE 0 END AS volume FROM x)
SELECT Month, CASE WHEN k <> '' THEN substr(k, 2) END AS Product,
       CAST(r0 AS DECIMAL(18,2)) AS previous_revenue, CAST(r1 AS DECIMAL(18,2)) AS revenue,
       CAST(volume AS DECIMAL(18,2)) AS volume_effect,
       CAST(CASE WHEN q0 > 0 AND q1 > 0 THEN r1 - r0 - volume ELSE 0 END AS DECIMAL(18,2)) AS price_effect,
       CAST(CASE WHEN q0 > 0 AND q1 > 0 THEN 0 ELSE r1 - r0 END AS DECIMAL(18,2)) AS assortment_effect
FROM v
"""
