"""The three core reports as Spark SQL text over a temporary view.

Teams that keep reports as SQL files can run them against the clean fact
table with :func:`run_sql_reports`; the texts below give the same rows as
the DataFrame versions in :mod:`tillroll.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_VIEW = "sales"


def pct_text(n: str, d: str) -> str:
    """Spark SQL text of ``100 * n / d`` rounded half away from zero to two
    places with integer arithmetic; null when ``d`` is zero or null."""
    nh = f"CAST(({n}) * 100 AS DECIMAL(38,0))"
    dh = f"CAST(({d}) * 100 AS DECIMAL(38,0))"
    sign = f"(CAST(signum({nh}) * signum({dh}) AS BIGINT))"
    mag = f"((abs({nh}) * 20000 + abs({dh})) div (2 * abs({dh})))"
    return (f"CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL "
            f"ELSE TRY_CAST(CAST({sign} * {mag} AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) END")


MONTHLY_FINANCIALS_TEXT = f"""
WITH m AS (
  SELECT Month, count(*) AS Transactions, count(DISTINCT Customer_ID) AS Active_Customers,
         CAST(sum(Revenue) AS DECIMAL(18,2)) AS Revenue, CAST(sum(Cost) AS DECIMAL(18,2)) AS Cost,
         CAST(sum(Profit) AS DECIMAL(18,2)) AS Profit
  FROM {{view}} GROUP BY Month),
g AS (SELECT *, lag(Revenue) OVER (ORDER BY Month) AS prev FROM m)
SELECT Month, Transactions, Active_Customers, Revenue, Cost, Profit,
       {pct_text('Profit', 'Revenue')} AS Profit_Margin_Pct,
       {pct_text('Revenue - prev', 'prev')} AS Revenue_Growth_Pct
FROM g ORDER BY Month
"""

CUSTOMER_CHURN_TEXT = f"""
WITH act AS (SELECT DISTINCT Customer_ID, year(Date) * 12 + month(Date) - 1 AS m FROM {{view}}),
flags AS (SELECT m, lag(m) OVER (PARTITION BY Customer_ID ORDER BY m) AS prev_m FROM act),
per_month AS (SELECT m, count(*) AS active, count_if(prev_m = m - 1) AS retained
              FROM flags GROUP BY m)
SELECT format_string('%04d-%02d', cur.m div 12, cur.m % 12 + 1) AS Month,
       prev.active AS Previous_Users, cur.retained AS Retained_Users,
       prev.active - cur.retained AS Churned_Users, cur.active - cur.retained AS New_Users,
       {pct_text('prev.active - cur.retained', 'prev.active')} AS Churn_Rate_Pct
FROM per_month cur JOIN per_month prev ON prev.m = cur.m - 1
ORDER BY Month
"""

DIMENSION_SUMMARY_TEXT = f"""
WITH d AS (
  SELECT Region, Product, count(*) AS Transactions,
         CAST(sum(Revenue) AS DECIMAL(18,2)) AS Revenue, CAST(sum(Profit) AS DECIMAL(18,2)) AS Profit
  FROM {{view}} GROUP BY Region, Product)
SELECT Region, Product, Transactions, Revenue, Profit,
       {pct_text('Profit', 'Revenue')} AS Profit_Margin_Pct
FROM d ORDER BY Revenue DESC, Region, Product NULLS LAST
"""

CORE_REPORTS = {
    "monthly_financials": MONTHLY_FINANCIALS_TEXT,
    "customer_churn": CUSTOMER_CHURN_TEXT,
    "dimension_summary": DIMENSION_SUMMARY_TEXT,
}


def register_sales_view(sales: DataFrame, name: str = SALES_VIEW) -> str:
    """Expose the clean facts to SQL, replacing an earlier view of that name."""
    sales.createOrReplaceTempView(name)
    return name


def run_sql_reports(spark: SparkSession, sales: DataFrame,
                    texts: dict[str, str] | None = None, view: str = SALES_VIEW) -> dict[str, DataFrame]:
    """Run each named SQL text against ``sales``; ``{view}`` in a text names
    the fact table."""
    register_sales_view(sales, view)
    return {name: spark.sql(text.replace("{view}", view))
            for name, text in (texts or CORE_REPORTS).items()}
