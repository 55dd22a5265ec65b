"""Past versions of the monthly figures, which late records keep changing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import index_to_label, month_index
from tillroll.functions.numeric import money
from tillroll.operators.cleaning import CLEAN_SALES_SQL, load_day
from tillroll.schema import MONEY

CHANGES = ("transactions", "revenue", "profit", "active", "retained", "previous")


def daily_changes(sales: DataFrame) -> DataFrame:
    """By how much each day of loading changed the figures of each month ``m``.

    A customer counts in a month from the day its first sale of that month was
    loaded, and as retained from the day that holds for the month before as well.
    """
    loaded = sales.select("Customer_ID", month_index("Date").alias("m"), load_day().alias("day"), "Revenue", "Profit")
    money_changes = loaded.groupBy("m", "day").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("Revenue").alias("revenue"), F.sum("Profit").alias("profit"))
    by_customer = Window.partitionBy("Customer_ID").orderBy("m")
    since = loaded.groupBy("Customer_ID", "m").agg(F.min("day").alias("day")).withColumn(
        "both", F.when(F.lag("m").over(by_customer) == F.col("m") - 1, F.greatest("day", F.lag("day").over(by_customer))))
    counts = [since.groupBy(month.alias("m"), F.col(day).alias("day")).agg(F.count(F.lit(1)).alias(name)) for name, month, day in (
        ("active", F.col("m"), "day"), ("retained", F.col("m"), "both"), ("previous", F.col("m") + 1, "day"))]
    rows = money_changes
    for count in counts:
        rows = rows.unionByName(count, allowMissingColumns=True)
    # The month before was loaded on that day, even if no customer was new.
    touched = money_changes.select((F.col("m") + 1).alias("m"), "day")
    return (rows.unionByName(touched, allowMissingColumns=True).where(F.col("day").isNotNull())
            .groupBy("m", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in CHANGES]))


def report_version_history(sales: DataFrame) -> DataFrame:
    """Each month's financial and churn figures as they stood after every day on
    which records of that month or the one before were loaded.

    ``valid_until`` is the day of the next version, null for the latest.  The churn
    figures are null while the month before has no sales.  Changes are summed up
    from day to day, so no day's report is computed again.
    """
    by_day = Window.partitionBy("m").orderBy("day")
    known = daily_changes(sales).select("m", "day", *[F.sum(c).over(by_day).alias(c) for c in CHANGES]).where("transactions > 0")
    count = lambda c: c.cast("long")
    churn = lambda c: F.when(F.col("previous") > 0, count(c))
    return known.select(
        index_to_label("m").alias("Month"), F.col("day").alias("reported_on"), F.lead("day").over(by_day).alias("valid_until"),
        count(F.col("transactions")).alias("Transactions"), count(F.col("active")).alias("Active_Customers"),
        money("revenue").cast(MONEY).alias("Revenue"), money("profit").cast(MONEY).alias("Profit"),
        churn(F.col("previous")).alias("Previous_Users"), churn(F.col("retained")).alias("Retained_Users"),
        churn(F.col("previous") - F.col("retained")).alias("Churned_Users"),
        churn(F.col("active") - F.col("retained")).alias("New_Users"))


# Reference text for DuckDB over the raw tables, used by tests: every version is
# computed anew from the rows loaded by then.
REPORT_VERSION_HISTORY_SQL = f"""
WITH c AS (SELECT Customer_ID, CAST(date_trunc('month', Date) AS DATE) AS m, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS d,
                  Revenue, Profit FROM ({CLEAN_SALES_SQL})),
v AS (SELECT DISTINCT m, d FROM c UNION SELECT DISTINCT CAST(m + INTERVAL 1 MONTH AS DATE), d FROM c),
t AS (SELECT v.m, v.d, count(*) AS n, count(DISTINCT Customer_ID) AS users, sum(Revenue) AS revenue, sum(Profit) AS profit
      FROM v JOIN c ON c.m = v.m AND c.d <= v.d GROUP BY ALL),
u AS (SELECT Customer_ID, m, min(d) AS d FROM c GROUP BY ALL),
p AS (SELECT v.m, v.d, count(*) AS previous, count(x.m) AS retained
      FROM v JOIN u ON v.m = CAST(u.m + INTERVAL 1 MONTH AS DATE) AND u.d <= v.d
      LEFT JOIN u x ON x.Customer_ID = u.Customer_ID AND x.m = v.m AND x.d <= v.d GROUP BY ALL)
SELECT strftime(t.m, '%Y-%m') AS Month, t.d AS reported_on, lead(t.d) OVER (PARTITION BY t.m ORDER BY t.d) AS valid_until,
       CAST(n AS BIGINT) AS Transactions, CAST(users AS BIGINT) AS Active_Customers, CAST(revenue AS DECIMAL(18,2)) AS Revenue,
       CAST(profit AS DECIMAL(18,2)) AS Profit, CAST(previous AS BIGINT) AS Previous_Users, CAST(retained AS BIGINT) AS Retained_Users,
       CAST(previous - retained AS BIGINT) AS Churned_Users,
       CAST(CASE WHEN previous > 0 THEN users - retained END AS BIGINT) AS New_Users
FROM t LEFT JOIN p ON p.m = t.m AND p.d = t.d
"""
