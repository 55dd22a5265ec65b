"""Customer movement between calendar months.

Everything starts from the distinct (customer, month) pairs of the clean
facts, pre-aggregated before the shuffle so a customer with millions of rows
becomes one row per month.  Per-customer windows then see at most one row per
month, and month-level tables are tiny, so no self-join of transactions is
needed.  Month ``m`` is the integer index ``year * 12 + month - 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import index_to_label, month_index
from tillroll.functions.numeric import average, decimal_sum, money, pct, zero_if_null
from tillroll.schema import MONEY, UNASSIGNED_SEGMENT
from tillroll.functions.numeric import pct_sql as _pct_sql, ratio_sql as _ratio_sql
from tillroll.operators.cleaning import CLEAN_SALES_SQL as _CLEAN


def customer_months(sales: DataFrame) -> DataFrame:
    """One row per (Customer_ID, m) with rows: transactions, revenue, profit."""
    return (sales.groupBy("Customer_ID", month_index("Date").alias("m"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 decimal_sum("Revenue").alias("revenue"),
                 decimal_sum("Profit").alias("profit")))


def with_neighbours(activity: DataFrame) -> DataFrame:
    """Add each customer's previous and next active month (``prev_m``, ``next_m``)."""
    w = Window.partitionBy("Customer_ID").orderBy("m")
    return activity.withColumns({"prev_m": F.lag("m").over(w), "next_m": F.lead("m").over(w)})


def active_months(activity: DataFrame) -> DataFrame:
    """The months that have rows, as ``m``."""
    return activity.select("m").distinct()


def previous_month_rows(per_month: DataFrame, *columns: str) -> DataFrame:
    """Attach, for each month, the named columns of the calendar month before
    it as ``prev_<column>``, keeping only months whose previous calendar
    month has a row.

    ``per_month`` has one row per month ``m``, so the ordered window over it
    is small (at most twelve rows per year of data) even though it has no
    partition key; no second pass over the facts is needed.
    """
    w = Window.orderBy("m")
    prev = {f"prev_{c}": F.lag(c).over(w) for c in columns}
    return (per_month.withColumns({"_prev_m": F.lag("m").over(w), **prev})
            .where(F.col("_prev_m") == F.col("m") - 1).drop("_prev_m"))


def customer_churn(sales: DataFrame) -> DataFrame:
    """Monthly previous, retained, churned and new customers and churn rate.

    A month gets a row only when it and the calendar month before it both
    have rows.  "New" means absent last month, so returning customers count.
    """
    act = with_neighbours(customer_months(sales).select("Customer_ID", "m"))
    per_month = act.groupBy("m").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("prev_m") == F.col("m") - 1).alias("retained"))
    out = previous_month_rows(per_month, "active").withColumnRenamed("prev_active", "previous")
    churned = F.col("previous") - F.col("retained")
    return (out.select(index_to_label("m").alias("Month"),
                       F.col("previous").cast("long").alias("Previous_Users"),
                       F.col("retained").cast("long").alias("Retained_Users"),
                       churned.cast("long").alias("Churned_Users"),
                       (F.col("active") - F.col("retained")).cast("long").alias("New_Users"),
                       pct(churned, F.col("previous")).alias("Churn_Rate_Pct"))
            .orderBy("Month"))


def retained_customers(sales: DataFrame) -> DataFrame:
    """Customers of last month's base who bought again this month."""
    act = with_neighbours(customer_months(sales).select("Customer_ID", "m"))
    return (act.where(F.col("prev_m") == F.col("m") - 1)
            .select(index_to_label("m").alias("Month"), "Customer_ID"))


def churned_customers(sales: DataFrame) -> DataFrame:
    """Customers of last month's base who did not buy this month, for months
    that have a churn row (the month itself has rows)."""
    act = with_neighbours(customer_months(sales).select("Customer_ID", "m"))
    months = active_months(act)
    lapsed = (act.where(F.col("next_m").isNull() | (F.col("next_m") != F.col("m") + 1))
              .select("Customer_ID", (F.col("m") + 1).alias("target"), F.col("m").alias("p")))
    return (lapsed.join(months.withColumnRenamed("m", "target"), "target", "left_semi")
            .select(index_to_label("target").alias("Month"), "Customer_ID",
                    index_to_label("p").alias("last_month")))


def _new_in_churn_months(act: DataFrame) -> DataFrame:
    months = active_months(act)
    new = act.where(F.col("prev_m").isNull() | (F.col("prev_m") != F.col("m") - 1))
    base_months = months.select((F.col("m") + 1).alias("m"))
    return new.join(base_months, "m", "left_semi")


def new_customers(sales: DataFrame) -> DataFrame:
    """Customers active this month but not last month, for churn months;
    ``returning`` when they bought in some earlier month."""
    act = with_neighbours(customer_months(sales).select("Customer_ID", "m"))
    return (_new_in_churn_months(act)
            .select(index_to_label("m").alias("Month"), "Customer_ID",
                    F.col("prev_m").isNotNull().alias("returning")))


def reactivated_customers(sales: DataFrame) -> DataFrame:
    """Per churn month: new customers split into first-time and returning."""
    act = with_neighbours(customer_months(sales).select("Customer_ID", "m"))
    new = F.col("prev_m").isNull() | (F.col("prev_m") != F.col("m") - 1)
    per_month = act.groupBy("m").agg(
        F.count_if(new).alias("new_users"),
        F.count_if(F.col("prev_m").isNull()).alias("first_time_users"))
    out = previous_month_rows(per_month)
    returning = F.col("new_users") - F.col("first_time_users")
    return (out.select(index_to_label("m").alias("Month"),
                       F.col("new_users").cast("long"),
                       F.col("first_time_users").cast("long"),
                       returning.cast("long").alias("returning_users"),
                       pct(returning, F.col("new_users")).alias("returning_pct"))
            .orderBy("Month"))


def customer_monthly_activity(sales: DataFrame) -> DataFrame:
    """One row per customer and active month: spend and status
    ('first', 'retained' or 'returning')."""
    act = with_neighbours(customer_months(sales))
    status = (F.when(F.col("prev_m").isNull(), "first")
              .when(F.col("prev_m") == F.col("m") - 1, "retained")
              .otherwise("returning"))
    return act.select(
        "Customer_ID", index_to_label("m").alias("Month"),
        F.col("transactions").cast("long"), "revenue", "profit",
        F.when(F.col("prev_m").isNotNull(), index_to_label("prev_m")).alias("previous_month"),
        status.alias("status"))


def new_vs_returning_revenue(activity: DataFrame) -> DataFrame:
    """Monthly revenue of first-time, retained and returning customers."""
    def part(status: str):
        return zero_if_null(F.sum(F.when(F.col("status") == status, F.col("revenue")))).cast(MONEY)
    return (activity.groupBy("Month")
            .agg(part("first").alias("first_revenue"),
                 part("retained").alias("retained_revenue"),
                 part("returning").alias("returning_revenue"),
                 decimal_sum("revenue").alias("total_revenue"))
            .orderBy("Month"))


def _with_cohort(activity: DataFrame) -> DataFrame:
    w = Window.partitionBy("Customer_ID")
    return activity.withColumn("cohort", F.min("m").over(w)).withColumn(
        "age", (F.col("m") - F.col("cohort")).cast("long"))


def cohort_retention_matrix(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active ``age`` months later."""
    act = _with_cohort(customer_months(sales).select("Customer_ID", "m"))
    cells = act.groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cells.where("age = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    return (cells.join(sizes, "cohort")
            .select(index_to_label("cohort").alias("cohort"), "age",
                    F.col("cohort_size").cast("long"), F.col("active_customers").cast("long"),
                    pct("active_customers", "cohort_size").alias("retention_pct"))
            .orderBy("cohort", "age"))


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Revenue of each cohort by age, cumulative revenue and revenue per
    cohort customer."""
    act = _with_cohort(customer_months(sales))
    cells = act.groupBy("cohort", "age").agg(
        decimal_sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("_active"))
    sizes = cells.where("age = 0").select("cohort", F.col("_active").alias("_size"))
    cumulative = money(F.sum("revenue").over(
        Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)))
    out = cells.join(sizes, "cohort").withColumn("cumulative_revenue", cumulative)
    return (out.select(index_to_label("cohort").alias("cohort"), "age", "revenue",
                       "cumulative_revenue",
                       average("cumulative_revenue", "_size").alias("revenue_per_customer"))
            .orderBy("cohort", "age"))


def net_revenue_retention(sales: DataFrame) -> DataFrame:
    """This month's revenue from last month's customers relative to their
    revenue last month, for months with a churn row."""
    act = with_neighbours(customer_months(sales))
    per_month = act.groupBy("m").agg(
        F.count(F.lit(1)).alias("active"),
        decimal_sum("revenue").alias("month_revenue"),
        zero_if_null(F.sum(F.when(F.col("prev_m") == F.col("m") - 1, F.col("revenue"))))
        .cast(MONEY).alias("retained_revenue"))
    out = previous_month_rows(per_month, "active", "month_revenue")
    return (out.select(index_to_label("m").alias("Month"),
                       F.col("prev_active").cast("long").alias("base_customers"),
                       F.col("prev_month_revenue").alias("base_revenue"), "retained_revenue",
                       pct("retained_revenue", "prev_month_revenue").alias("nrr_pct"))
            .orderBy("Month"))


def activity_streaks(sales: DataFrame) -> DataFrame:
    """Maximal runs of consecutive active calendar months per customer."""
    act = customer_months(sales).select("Customer_ID", "m")
    w = Window.partitionBy("Customer_ID").orderBy("m")
    island = F.col("m") - F.row_number().over(w)
    return (act.withColumn("_island", island)
            .groupBy("Customer_ID", "_island")
            .agg(F.min("m").alias("_s"), F.max("m").alias("_e"), F.count(F.lit(1)).alias("months"))
            .select("Customer_ID", index_to_label("_s").alias("streak_start"),
                    index_to_label("_e").alias("streak_end"), F.col("months").cast("long")))


def churn_by_segment(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Monthly churn against last month's base per current CRM segment.

    ``segments`` has one row per ``Customer_ID`` with its ``segment``;
    customers missing there, or with a null segment, are 'Unassigned'.
    """
    act = with_neighbours(customer_months(sales).select("Customer_ID", "m"))
    months = active_months(act)
    seg = F.coalesce(F.col("segment"), F.lit(UNASSIGNED_SEGMENT))
    base = (act.join(months.select((F.col("m") - 1).alias("m")), "m", "left_semi")
            .join(segments.select("Customer_ID", "segment"), "Customer_ID", "left")
            .groupBy((F.col("m") + 1).alias("m"), seg.alias("segment"))
            .agg(F.count(F.lit(1)).alias("previous"),
                 F.count_if(F.col("next_m") == F.col("m") + 1).alias("retained")))
    churned = F.col("previous") - F.col("retained")
    return (base.select(index_to_label("m").alias("Month"), "segment",
                        F.col("previous").cast("long").alias("Previous_Users"),
                        F.col("retained").cast("long").alias("Retained_Users"),
                        churned.cast("long").alias("Churned_Users"),
                        pct(churned, F.col("previous")).alias("Churn_Rate_Pct"))
            .orderBy("Month", "segment"))


def retention_markov_steady_state(sales: DataFrame, first_month: str = "2023-01",
                                  last_month: str = "2025-12") -> DataFrame:
    """Two-state (active, lapsed) monthly chain over a window of months.

    Each customer contributes the transitions between consecutive months from
    its first active month in the window to the window's end.  They are
    counted from the gaps between active months, so no per-month rows are
    generated: with active months a1 < ... < ak in the window,

    * active -> active: consecutive pairs with a(i+1) = a(i) + 1;
    * active -> lapsed: active months before the end that are not followed by
      an active month;
    * lapsed -> active: gaps that end in a return;
    * lapsed -> lapsed: the remaining transitions.
    """
    act = customer_months(sales).select("Customer_ID", "m")
    lo = _label_index(first_month)
    hi = _label_index(last_month)
    act = with_neighbours(act.where((F.col("m") >= lo) & (F.col("m") <= hi)))
    per_customer = act.groupBy("Customer_ID").agg(
        F.min("m").alias("first"),
        F.count_if(F.col("m") < hi).alias("active_before_end"),
        F.count_if(F.col("next_m") == F.col("m") + 1).alias("aa"),
        F.count_if(F.col("next_m") > F.col("m") + 1).alias("la"))
    totals = per_customer.agg(
        F.sum("aa").alias("aa"),
        F.sum(F.col("active_before_end") - F.col("aa")).alias("al"),
        F.sum("la").alias("la"),
        F.sum((F.lit(hi) - F.col("first")) - F.col("active_before_end") - F.col("la")).alias("ll"))
    c = {k: F.coalesce(F.col(k), F.lit(0)).cast("long") for k in ("aa", "al", "la", "ll")}
    p_stay = F.when(c["aa"] + c["al"] > 0, c["aa"] / (c["aa"] + c["al"]))
    p_return = F.when(c["la"] + c["ll"] > 0, c["la"] / (c["la"] + c["ll"]))
    out = totals.select(*[c[k].alias(k) for k in ("aa", "al", "la", "ll")],
                        p_stay.alias("p_stay"), p_return.alias("p_return"))
    denom = F.col("p_return") + 1 - F.col("p_stay")
    return out.withColumn("steady_active_share",
                          F.when(denom != 0, F.col("p_return") / denom))


def _label_index(label: str) -> int:
    year, month = label.split("-")
    return int(year) * 12 + int(month) - 1


# Reference texts for DuckDB over the raw tables, used by tests.

_ACTIVITY_SQL = f"""
clean AS ({_CLEAN}),
act AS (SELECT DISTINCT Customer_ID, year(Date) * 12 + month(Date) - 1 AS m FROM clean),
months AS (SELECT DISTINCT m FROM act)
"""

CUSTOMER_CHURN_SQL = f"""
WITH {_ACTIVITY_SQL},
pairs AS (
  SELECT cur.m, count(*) FILTER (WHERE prev.Customer_ID IS NOT NULL) AS retained,
         count(*) AS active
  FROM act cur LEFT JOIN act prev ON prev.Customer_ID = cur.Customer_ID AND prev.m = cur.m - 1
  GROUP BY cur.m),
base AS (SELECT m + 1 AS m, count(*) AS previous FROM act GROUP BY m)
SELECT printf('%04d-%02d', pairs.m // 12, pairs.m % 12 + 1) AS Month,
       CAST(previous AS BIGINT) AS Previous_Users, CAST(retained AS BIGINT) AS Retained_Users,
       CAST(previous - retained AS BIGINT) AS Churned_Users,
       CAST(active - retained AS BIGINT) AS New_Users,
       {_pct_sql('previous - retained', 'previous')} AS Churn_Rate_Pct
FROM pairs JOIN base USING (m) ORDER BY Month
"""

CHURNED_CUSTOMERS_SQL = f"""
WITH {_ACTIVITY_SQL}
SELECT printf('%04d-%02d', (p.m + 1) // 12, (p.m + 1) % 12 + 1) AS Month, p.Customer_ID,
       printf('%04d-%02d', p.m // 12, p.m % 12 + 1) AS last_month
FROM act p
WHERE p.m + 1 IN (SELECT m FROM months)
  AND NOT EXISTS (SELECT 1 FROM act c WHERE c.Customer_ID = p.Customer_ID AND c.m = p.m + 1)
"""

NEW_CUSTOMERS_SQL = f"""
WITH {_ACTIVITY_SQL}
SELECT printf('%04d-%02d', c.m // 12, c.m % 12 + 1) AS Month, c.Customer_ID,
       EXISTS (SELECT 1 FROM act e WHERE e.Customer_ID = c.Customer_ID AND e.m < c.m - 1) AS returning
FROM act c
WHERE c.m - 1 IN (SELECT m FROM months)
  AND NOT EXISTS (SELECT 1 FROM act p WHERE p.Customer_ID = c.Customer_ID AND p.m = c.m - 1)
"""

RETAINED_CUSTOMERS_SQL = f"""
WITH {_ACTIVITY_SQL}
SELECT printf('%04d-%02d', c.m // 12, c.m % 12 + 1) AS Month, c.Customer_ID
FROM act c JOIN act p ON p.Customer_ID = c.Customer_ID AND p.m = c.m - 1
"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH {_ACTIVITY_SQL},
co AS (SELECT Customer_ID, m, min(m) OVER (PARTITION BY Customer_ID) AS cohort FROM act),
cells AS (SELECT cohort, m - cohort AS age, count(*) AS active FROM co GROUP BY 1, 2)
SELECT printf('%04d-%02d', c.cohort // 12, c.cohort % 12 + 1) AS cohort, CAST(c.age AS BIGINT) AS age,
       CAST(s.active AS BIGINT) AS cohort_size, CAST(c.active AS BIGINT) AS active_customers,
       {_pct_sql('c.active', 's.active')} AS retention_pct
FROM cells c JOIN cells s ON s.cohort = c.cohort AND s.age = 0
ORDER BY 1, 2
"""

ACTIVITY_STREAKS_SQL = f"""
WITH {_ACTIVITY_SQL},
isl AS (SELECT Customer_ID, m, m - row_number() OVER (PARTITION BY Customer_ID ORDER BY m) AS g FROM act)
SELECT Customer_ID, printf('%04d-%02d', min(m) // 12, min(m) % 12 + 1) AS streak_start,
       printf('%04d-%02d', max(m) // 12, max(m) % 12 + 1) AS streak_end, CAST(count(*) AS BIGINT) AS months
FROM isl GROUP BY Customer_ID, g
"""

_MONTH_OF = "printf('%04d-%02d', ({m}) // 12, ({m}) % 12 + 1)"

_ACTIVITY_SPEND_SQL = f"""
clean AS ({_CLEAN}),
cm AS (SELECT Customer_ID, year(Date) * 12 + month(Date) - 1 AS m, count(*) AS transactions,
              sum(Revenue) AS revenue, sum(Profit) AS profit FROM clean GROUP BY 1, 2),
nb AS (SELECT *, lag(m) OVER (PARTITION BY Customer_ID ORDER BY m) AS prev_m,
              lead(m) OVER (PARTITION BY Customer_ID ORDER BY m) AS next_m FROM cm),
months AS (SELECT DISTINCT m FROM cm)
"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = f"""
WITH {_ACTIVITY_SPEND_SQL}
SELECT Customer_ID, {_MONTH_OF.format(m='m')} AS Month, CAST(transactions AS BIGINT) AS transactions,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(profit AS DECIMAL(18,2)) AS profit,
       CASE WHEN prev_m IS NULL THEN NULL ELSE {_MONTH_OF.format(m='prev_m')} END AS previous_month,
       CASE WHEN prev_m IS NULL THEN 'first' WHEN prev_m = m - 1 THEN 'retained' ELSE 'returning' END AS status
FROM nb
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH {_ACTIVITY_SPEND_SQL}
SELECT {_MONTH_OF.format(m='m')} AS Month,
       CAST(coalesce(sum(revenue) FILTER (WHERE prev_m IS NULL), 0) AS DECIMAL(18,2)) AS first_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE prev_m = m - 1), 0) AS DECIMAL(18,2)) AS retained_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE prev_m < m - 1), 0) AS DECIMAL(18,2)) AS returning_revenue,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue
FROM nb GROUP BY m ORDER BY 1
"""

REACTIVATED_CUSTOMERS_SQL = f"""
WITH {_ACTIVITY_SPEND_SQL}
SELECT {_MONTH_OF.format(m='m')} AS Month,
       CAST(count(*) FILTER (WHERE prev_m IS NULL OR prev_m < m - 1) AS BIGINT) AS new_users,
       CAST(count(*) FILTER (WHERE prev_m IS NULL) AS BIGINT) AS first_time_users,
       CAST(count(*) FILTER (WHERE prev_m < m - 1) AS BIGINT) AS returning_users,
       {_pct_sql('count(*) FILTER (WHERE prev_m < m - 1)', 'count(*) FILTER (WHERE prev_m IS NULL OR prev_m < m - 1)')} AS returning_pct
FROM nb WHERE m - 1 IN (SELECT m FROM months) GROUP BY m ORDER BY 1
"""

NET_REVENUE_RETENTION_SQL = f"""
WITH {_ACTIVITY_SPEND_SQL},
base AS (SELECT m + 1 AS m, count(*) AS base_customers, sum(revenue) AS base_revenue FROM cm GROUP BY m),
kept AS (SELECT m, sum(revenue) FILTER (WHERE prev_m = m - 1) AS retained FROM nb GROUP BY m)
SELECT {_MONTH_OF.format(m='kept.m')} AS Month, CAST(base_customers AS BIGINT) AS base_customers,
       CAST(base_revenue AS DECIMAL(18,2)) AS base_revenue,
       CAST(coalesce(retained, 0) AS DECIMAL(18,2)) AS retained_revenue,
       {_pct_sql('coalesce(retained, 0)', 'base_revenue')} AS nrr_pct
FROM kept JOIN base USING (m) ORDER BY 1
"""

COHORT_REVENUE_SQL = f"""
WITH {_ACTIVITY_SPEND_SQL},
co AS (SELECT *, min(m) OVER (PARTITION BY Customer_ID) AS cohort FROM cm),
cells AS (SELECT cohort, m - cohort AS age, sum(revenue) AS revenue, count(*) AS active FROM co GROUP BY 1, 2),
sized AS (SELECT c.*, s.active AS size,
                 sum(c.revenue) OVER (PARTITION BY c.cohort ORDER BY c.age) AS cum
          FROM cells c JOIN cells s ON s.cohort = c.cohort AND s.age = 0)
SELECT {_MONTH_OF.format(m='cohort')} AS cohort, CAST(age AS BIGINT) AS age,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(cum AS DECIMAL(18,2)) AS cumulative_revenue,
       {_ratio_sql('cum', 'size', 1, 'DECIMAL(18,2)')} AS revenue_per_customer
FROM sized ORDER BY 1, 2
"""

CHURN_BY_SEGMENT_SQL = f"""
WITH {_ACTIVITY_SPEND_SQL},
cur AS (SELECT Customer_ID, segment FROM (
          SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY updated_at DESC) AS rn
          FROM customer_accounts) WHERE rn = 1),
b AS (SELECT nb.m + 1 AS m, coalesce(cur.segment, 'Unassigned') AS segment,
             count(*) AS previous, count(*) FILTER (WHERE next_m = nb.m + 1) AS retained
      FROM nb LEFT JOIN cur USING (Customer_ID)
      WHERE nb.m + 1 IN (SELECT m FROM months) GROUP BY 1, 2)
SELECT {_MONTH_OF.format(m='m')} AS Month, segment, CAST(previous AS BIGINT) AS Previous_Users,
       CAST(retained AS BIGINT) AS Retained_Users, CAST(previous - retained AS BIGINT) AS Churned_Users,
       {_pct_sql('previous - retained', 'previous')} AS Churn_Rate_Pct
FROM b ORDER BY 1, 2
"""

RETENTION_MARKOV_STEADY_STATE_SQL = f"""
WITH {_ACTIVITY_SPEND_SQL},
w AS (SELECT Customer_ID, m FROM cm WHERE m BETWEEN 2023 * 12 AND 2025 * 12 + 11),
firsts AS (SELECT Customer_ID, min(m) AS f FROM w GROUP BY Customer_ID),
grid AS (SELECT firsts.Customer_ID, unnest(generate_series(f, 2025 * 12 + 11)) AS m FROM firsts),
st AS (SELECT g.Customer_ID, g.m, w.m IS NOT NULL AS active
       FROM grid g LEFT JOIN w ON w.Customer_ID = g.Customer_ID AND w.m = g.m),
tr AS (SELECT lag(active) OVER (PARTITION BY Customer_ID ORDER BY m) AS a0, active AS a1 FROM st),
c AS (SELECT count(*) FILTER (WHERE a0 AND a1) AS aa, count(*) FILTER (WHERE a0 AND NOT a1) AS al,
             count(*) FILTER (WHERE NOT a0 AND a1) AS la, count(*) FILTER (WHERE NOT a0 AND NOT a1) AS ll
      FROM tr WHERE a0 IS NOT NULL),
p AS (SELECT *, CASE WHEN aa + al > 0 THEN aa / (aa + al) END AS p_stay,
             CASE WHEN la + ll > 0 THEN la / (la + ll) END AS p_return FROM c)
SELECT CAST(aa AS BIGINT) AS aa, CAST(al AS BIGINT) AS al, CAST(la AS BIGINT) AS la, CAST(ll AS BIGINT) AS ll,
       CAST(p_stay AS DOUBLE) AS p_stay, CAST(p_return AS DOUBLE) AS p_return,
       CAST(CASE WHEN p_return + 1 - p_stay <> 0 THEN p_return / (p_return + 1 - p_stay) END AS DOUBLE) AS steady_active_share
FROM p
"""
