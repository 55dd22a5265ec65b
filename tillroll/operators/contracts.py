"""Churn by service contract, held against what customers buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import index_to_label, month_index
from tillroll.functions.numeric import pct, pct_sql
from tillroll.operators.cleaning import CLEAN_SALES_SQL


# Months that a span counts.  With the month before them they fit into the bits of a long.
SPAN = 61


def contract_spans(contracts: DataFrame, first: int, last: int) -> DataFrame:
    """The months from ``first`` to ``last`` in which each term covers a day or more:
    ``under`` has a bit for each month of a ``span``, the lowest for the month
    before it.  Open terms run on; terms that end before they start cover nothing."""
    end = F.coalesce(month_index("end_date"), F.lit(last))
    covers = F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    spans = F.explode(F.sequence(F.lit(0), F.lit(max(0, last - first - 1) // SPAN)))
    terms = contracts.where(covers).select("Customer_ID", month_index("start_date").alias("begin"), end.alias("end"), spans.alias("span"))
    start = F.col("span") * SPAN + first
    begin, until = F.greatest("begin", start), F.least("end", start + SPAN, F.lit(last))
    return terms.where(begin <= until).select(
        "Customer_ID", "span", _bit(begin - start, _bit(until - begin + 1) - 1).alias("under"))


def _bit(place: Column, bits: Column | None = None) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long") if bits is None else bits, place)


def contract_churn(contracts: DataFrame, sales: DataFrame, first: str = "2023-01", last: str = "2025-12") -> DataFrame:
    """Monthly customer movement by contract, for months that have customers under
    contract and follow one that has.

    ``Silent_Users`` kept their contract but bought nothing in the month;
    ``Churned_Still_Buying`` ended it and bought all the same.

    Terms and sales collapse to one row per customer, with a bit for each month,
    before they are shuffled.
    """
    lo, hi = (int(month[:4]) * 12 + int(month[5:]) - 1 for month in (first, last))
    none, m = F.lit(0).cast("long"), F.col("m")
    # Sales outside the period have spans or months of their own, left out below.
    sold = sales.select("Customer_ID", (month_index("Date") - lo - 1).alias("place")).select(
        "Customer_ID", F.floor(F.col("place") / SPAN).cast("int").alias("span"), none.alias("under"),
        _bit(F.pmod("place", F.lit(SPAN)) + 1).alias("bought"))
    per = (contract_spans(contracts, lo, hi).withColumn("bought", none).unionByName(sold)
           .groupBy("Customer_ID", "span").agg(F.bit_or("under").alias("under"), F.bit_or("bought").alias("bought")))
    months = per.select("*", F.explode(F.sequence(F.lit(1), F.lit(SPAN))).alias("i")).withColumn("m", F.col("span") * SPAN + F.col("i") + lo)

    def has(bits: str, place: Column) -> Column:
        return F.getbit(F.col(bits), place) == 1

    now, before, bought = has("under", F.col("i")), has("under", F.col("i") - 1), has("bought", F.col("i"))
    totals = months.where((m > lo) & (m <= hi)).groupBy("m").agg(
        F.count_if(now).alias("users"), F.count_if(before).alias("Previous_Users"), F.count_if(now & before).alias("Retained_Users"),
        F.count_if(before & ~now).alias("Churned_Users"), F.count_if(now & ~before).alias("New_Users"),
        F.count_if(now & before & ~bought).alias("Silent_Users"), F.count_if(before & ~now & bought).alias("Churned_Still_Buying"))
    return totals.where("users > 0 and Previous_Users > 0").select(
        index_to_label("m").alias("Month"), "Previous_Users", "Retained_Users", "Churned_Users", "New_Users",
        pct("Churned_Users", "Previous_Users").alias("Churn_Rate_Pct"), "Silent_Users", "Churned_Still_Buying")


# Reference text for DuckDB over the raw tables, used by tests.
CONTRACT_CHURN_SQL = f"""
WITH months AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)),
a AS (SELECT DISTINCT Customer_ID, d FROM months JOIN account_contracts
      ON start_date <= last_day(d) AND coalesce(end_date, DATE '9999-01-01') >= greatest(d, start_date)),
b AS (SELECT DISTINCT Customer_ID, CAST(date_trunc('month', Date) AS DATE) AS d FROM ({CLEAN_SALES_SQL})),
j AS (SELECT coalesce(x.d, CAST(y.d + INTERVAL 1 MONTH AS DATE)) AS d, coalesce(x.Customer_ID, y.Customer_ID) AS Customer_ID,
             x.d IS NOT NULL AS cur, y.d IS NOT NULL AS prev
      FROM a x FULL JOIN a y ON x.Customer_ID = y.Customer_ID AND x.d = CAST(y.d + INTERVAL 1 MONTH AS DATE)),
f AS (SELECT j.*, b.d IS NOT NULL AS bought FROM j LEFT JOIN b ON b.Customer_ID = j.Customer_ID AND b.d = j.d),
t AS (SELECT d, count(*) FILTER (cur) AS users, count(*) FILTER (prev) AS p, count(*) FILTER (cur AND prev) AS r,
             count(*) FILTER (cur AND NOT prev) AS n, count(*) FILTER (cur AND prev AND NOT bought) AS silent,
             count(*) FILTER (prev AND NOT cur AND bought) AS buying FROM f GROUP BY d)
SELECT strftime(d, '%Y-%m') AS Month, CAST(p AS BIGINT) AS Previous_Users, CAST(r AS BIGINT) AS Retained_Users,
       CAST(p - r AS BIGINT) AS Churned_Users, CAST(n AS BIGINT) AS New_Users, {pct_sql("p - r", "p")} AS Churn_Rate_Pct,
       CAST(silent AS BIGINT) AS Silent_Users, CAST(buying AS BIGINT) AS Churned_Still_Buying
FROM t WHERE users > 0 AND p > 0 AND d <= DATE '2025-12-01'
"""
