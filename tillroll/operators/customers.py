"""Per-customer figures: lifetime, RFM scores, top customers, concentration.

Customer-level tables can be as large as the customer base, so nothing here
ranks all customers in one task.  Ranks come from :func:`count_below`, which
counts along the distinct values, sorted over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.functions.numeric import decimal_sum, pct, pct_sql, ratio_sql, scaled_ratio
from tillroll.functions.ordered import with_earlier
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.session import materialize
from tillroll.schema import PERCENT


def count_below(values: DataFrame, value: str, weight: str | None = None) -> DataFrame:
    """For each distinct ``value``: how many rows (and, with ``weight``, how
    much weight) lie strictly below it.

    Returns ``value, n, w, n_below, w_below``.  Rows are counted by value before
    they are sorted, so a value that most of them share is one row.
    """
    distinct = values.groupBy(value).agg(F.count(F.lit(1)).alias("n"),
                                         F.sum(F.col(weight) if weight else F.lit(0)).alias("w"))
    return with_earlier(distinct, [value], sums=["n", "w"]).select(
        value, "n", "w", F.col("n_before").alias("n_below"), F.col("w_before").alias("w_below"))


def customer_lifetime_summary(sales: DataFrame) -> DataFrame:
    """First and last month, active months, transactions, revenue, profit and
    distinct regions per customer."""
    return (sales.groupBy("Customer_ID")
            .agg(F.min("Month").alias("first_month"), F.max("Month").alias("last_month"),
                 F.count_distinct("Month").cast("long").alias("active_months"),
                 F.count(F.lit(1)).cast("long").alias("transactions"),
                 decimal_sum("Revenue").alias("revenue"),
                 decimal_sum("Profit").alias("profit"),
                 F.count_distinct("Region").cast("long").alias("regions")))


def fifth_thresholds(values: DataFrame, value: str, n: int) -> list:
    """The smallest values that have at least 1, 2, 3 and 4 fifths of the ``n``
    rows below them; null where no value has."""
    below = count_below(values.select(value), value)
    return list(below.agg(*[F.min(F.when(5 * F.col("n_below") >= k * n, F.col(value))) for k in range(1, 5)]).first())


def customer_rfm_scores(sales: DataFrame, reference_date: str = "2026-01-01") -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per customer.

    A score is ``1 + floor(5 * b / N)`` where ``b`` counts customers strictly
    worse on the measure (larger recency, smaller frequency or spend), so
    equal values share a score.
    """
    per = (sales.groupBy("Customer_ID")
           .agg(F.datediff(F.lit(reference_date).cast("date"), F.max(F.to_date("Date")))
                .cast("long").alias("recency_days"),
                F.count(F.lit(1)).cast("long").alias("frequency"),
                decimal_sum("Revenue").alias("monetary")))
    # The customer table feeds three rankings and a count; it is written once.
    per = materialize(per)
    # N is one number; it is fetched once and used as a literal.
    n = per.count()
    better = {"recency_days": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}

    def score(measure: str) -> Column:
        cuts = fifth_thresholds(per.select(better[measure].alias("key")), "key", n)
        return sum([(better[measure] >= F.lit(cut)).cast("long") for cut in cuts if cut is not None], F.lit(1).cast("long"))

    out = per.select("Customer_ID", "recency_days", "frequency", "monetary", score("recency_days").alias("r_score"),
                     score("frequency").alias("f_score"), score("monetary").alias("m_score"))
    return out.withColumn("rfm", F.concat(*[F.col(c).cast("string")
                                            for c in ("r_score", "f_score", "m_score")]))


def top_customers(sales: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the most revenue (ties by Customer_ID) and
    their share of total revenue.

    ``orderBy(...).limit(k)`` keeps only ``k`` rows per partition before the
    final merge, so no task sees more than ``k`` rows per input partition.
    """
    per = (sales.groupBy("Customer_ID")
           .agg(decimal_sum("Revenue").alias("revenue"),
                F.count(F.lit(1)).cast("long").alias("transactions")))
    # The total is one number, fetched once and used as a literal.
    total = sales.agg(F.sum("Revenue")).first()[0]
    top = per.orderBy(F.desc("revenue"), F.asc("Customer_ID")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("revenue"), F.asc("Customer_ID"))).cast("long"))
    return (ranked
            .select("rank", "Customer_ID", "revenue", "transactions",
                    pct("revenue", F.lit(total).cast("decimal(38,2)")).alias("share_pct"))
            .orderBy("rank"))


def customer_concentration(sales: DataFrame) -> DataFrame:
    """Revenue share of the largest customer, the top 1% and the top 10%.

    The top ``k`` revenue sum comes from the count and revenue of customers
    strictly above each distinct revenue value, so ties are handled exactly
    and no global sort is needed.
    """
    per = materialize(sales.groupBy("Customer_ID").agg(F.sum("Revenue").alias("revenue")))
    ranked = count_below(per.select((-F.col("revenue")).alias("_neg")), "_neg")
    # N and T are two numbers, fetched once and used as literals.
    stats = per.agg(F.count(F.lit(1)).alias("N"), F.sum("revenue").alias("T")).first()
    n_customers, total = int(stats["N"]), stats["T"]

    def top_sum(k: int) -> Column:
        # ``n`` customers share this revenue value and ``n_below`` customers
        # have more; of this value's customers, k - n_below (at most n) are
        # among the first k.
        take = F.least(F.col("n"), F.greatest(F.lit(k) - F.col("n_below"), F.lit(0)))
        return F.sum(take * F.col("revenue_one"))

    parts = ranked.withColumn("revenue_one", -F.col("_neg"))
    ks = {"top1_share_pct": 1,
          "top_1pct_share_pct": -(-n_customers // 100),
          "top_10pct_share_pct": -(-n_customers // 10)}
    sums = parts.agg(*[top_sum(k).alias(name) for name, k in ks.items()])
    t = F.lit(total).cast("decimal(38,2)") if total is not None else F.lit(None).cast("decimal(38,2)")
    return sums.select(F.lit(n_customers).cast("long").alias("customers"),
                       *[pct(F.col(name), t).alias(name) for name in ks])


def inter_purchase_intervals(sales: DataFrame) -> DataFrame:
    """Purchase days, mean and longest gap in days per customer with at
    least two purchase days."""
    days = sales.select("Customer_ID", F.unix_date(F.to_date("Date")).alias("_d")).distinct()
    w = Window.partitionBy("Customer_ID").orderBy("_d")
    gaps = days.withColumn("_gap", F.col("_d") - F.lag("_d").over(w))
    per = (gaps.groupBy("Customer_ID")
           .agg(F.count(F.lit(1)).alias("purchase_days"),
                (F.max("_d") - F.min("_d")).alias("_span"),
                F.max("_gap").cast("long").alias("max_gap_days"))
           .where("purchase_days >= 2"))
    return per.select("Customer_ID", F.col("purchase_days").cast("long"),
                      scaled_ratio("_span", F.col("purchase_days") - 1, 1, PERCENT)
                      .alias("mean_gap_days"),
                      "max_gap_days")


def basket_frequency(sales: DataFrame) -> DataFrame:
    """How many customers bought once, twice, ... in each month."""
    per = sales.groupBy("Month", "Customer_ID").agg(F.count(F.lit(1)).alias("transactions"))
    return (per.groupBy("Month", F.col("transactions").cast("long").alias("transactions"))
            .agg(F.count(F.lit(1)).cast("long").alias("customers"))
            .orderBy("Month", "transactions"))


def top_products_per_region(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the most revenue in each region (ties by
    product name)."""
    per = (sales.where(F.col("Product").isNotNull())
           .groupBy("Region", "Product").agg(decimal_sum("Revenue").alias("revenue")))
    w = Window.partitionBy("Region").orderBy(F.desc("revenue"), F.asc("Product"))
    return (per.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= k)
            .select("Region", "rank", "Product", "revenue")
            .orderBy("Region", "rank"))


def product_affinity(sales: DataFrame) -> DataFrame:
    """How often customers buy two products in the same month.

    A basket is the set of products of a customer's month; sales without a
    product don't count.  Equal baskets are counted together before their pairs
    are formed, so the work follows the number of different baskets.  Returns both
    directions of each pair found: ``baskets_a``, ``baskets_both``, their ratio
    ``confidence_pct``, and ``lift``, how many times more baskets hold both than
    if the products were bought independently.
    """
    baskets = (sales.where(F.col("Product").isNotNull()).groupBy("Customer_ID", "Month")
               .agg(F.array_sort(F.collect_set("Product")).alias("products")))
    baskets = materialize(baskets.groupBy("products").agg(F.count(F.lit(1)).alias("baskets")))
    total = baskets.agg(F.sum("baskets")).first()[0] or 0

    def single(side: str) -> DataFrame:
        return baskets.select(F.explode("products").alias(f"product_{side}"), "baskets").groupBy(f"product_{side}").agg(
            F.sum("baskets").alias(f"baskets_{side}"))

    pairs = (baskets.where(F.size("products") > 1).select("products", "baskets", F.explode("products").alias("product_a"))
             .select("product_a", "baskets", F.explode("products").alias("product_b")).where("product_a != product_b")
             .groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets_both")))
    found = join_dimension(join_dimension(pairs, single("a"), "product_a"), single("b"), "product_b")
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return found.select("product_a", "product_b", "baskets_a", "baskets_both", pct("baskets_both", "baskets_a").alias("confidence_pct"),
                        (F.col("baskets_both").cast("double") * F.lit(total) / expected).alias("lift"))


# Reference texts for DuckDB over the raw tables, used by tests.
_CLEAN = CLEAN_SALES_SQL

PRODUCT_AFFINITY_SQL = f"""
WITH b AS (SELECT DISTINCT Customer_ID, Month, Product FROM ({_CLEAN}) WHERE Product IS NOT NULL),
n AS (SELECT count(*) AS total FROM (SELECT DISTINCT Customer_ID, Month FROM b)),
s AS (SELECT Product, count(*) AS baskets FROM b GROUP BY Product),
p AS (SELECT x.Product AS product_a, y.Product AS product_b, count(*) AS baskets_both
      FROM b x JOIN b y USING (Customer_ID, Month) WHERE x.Product != y.Product GROUP BY ALL)
SELECT product_a, product_b, sa.baskets AS baskets_a, baskets_both, {pct_sql("baskets_both", "sa.baskets")} AS confidence_pct,
       CAST(baskets_both AS DOUBLE) * total / (CAST(sa.baskets AS DOUBLE) * sb.baskets) AS lift
FROM p JOIN s sa ON sa.Product = product_a JOIN s sb ON sb.Product = product_b, n
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH clean AS ({_CLEAN})
SELECT Customer_ID, min(Month) AS first_month, max(Month) AS last_month,
       CAST(count(DISTINCT Month) AS BIGINT) AS active_months, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(Profit) AS DECIMAL(18,2)) AS profit,
       CAST(count(DISTINCT Region) AS BIGINT) AS regions
FROM clean GROUP BY Customer_ID
"""

TOP_CUSTOMERS_SQL = f"""
WITH clean AS ({_CLEAN}),
c AS (SELECT Customer_ID, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue, count(*) AS transactions
      FROM clean GROUP BY Customer_ID),
t AS (SELECT sum(Revenue) AS total FROM clean),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, Customer_ID) AS rank, * FROM c)
SELECT CAST(rank AS BIGINT) AS rank, Customer_ID, revenue, CAST(transactions AS BIGINT) AS transactions,
       {pct_sql('revenue', 'total')} AS share_pct
FROM r, t WHERE rank <= 100 ORDER BY rank
"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH clean AS ({_CLEAN}),
c AS (SELECT Customer_ID, sum(Revenue) AS revenue FROM clean GROUP BY Customer_ID),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, Customer_ID) AS rn FROM c),
n AS (SELECT count(*) AS n, sum(revenue) AS t FROM c),
s AS (SELECT n.n, n.t,
             sum(revenue) FILTER (WHERE rn <= 1) AS s1,
             sum(revenue) FILTER (WHERE rn <= (n.n + 99) // 100) AS s100,
             sum(revenue) FILTER (WHERE rn <= (n.n + 9) // 10) AS s10
      FROM r, n GROUP BY n.n, n.t)
SELECT CAST(n AS BIGINT) AS customers, {pct_sql('s1', 't')} AS top1_share_pct,
       {pct_sql('s100', 't')} AS top_1pct_share_pct, {pct_sql('s10', 't')} AS top_10pct_share_pct
FROM s
"""

INTER_PURCHASE_INTERVALS_SQL = f"""
WITH clean AS ({_CLEAN}),
d AS (SELECT DISTINCT Customer_ID, CAST(Date AS DATE) AS day FROM clean),
g AS (SELECT Customer_ID, day, day - lag(day) OVER (PARTITION BY Customer_ID ORDER BY day) AS gap FROM d),
a AS (SELECT Customer_ID, count(*) AS n, max(day) - min(day) AS span, max(gap) AS max_gap
      FROM g GROUP BY Customer_ID HAVING count(*) >= 2)
SELECT Customer_ID, CAST(n AS BIGINT) AS purchase_days,
       {ratio_sql('span', 'n - 1', 1, 'DECIMAL(12,2)')} AS mean_gap_days,
       CAST(max_gap AS BIGINT) AS max_gap_days
FROM a
"""

BASKET_FREQUENCY_SQL = f"""
WITH clean AS ({_CLEAN}),
b AS (SELECT Month, Customer_ID, count(*) AS n FROM clean GROUP BY Month, Customer_ID)
SELECT Month, CAST(n AS BIGINT) AS transactions, CAST(count(*) AS BIGINT) AS customers
FROM b GROUP BY Month, n ORDER BY Month, n
"""

TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH clean AS ({_CLEAN}),
p AS (SELECT Region, Product, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue
      FROM clean WHERE Product IS NOT NULL GROUP BY Region, Product),
r AS (SELECT *, row_number() OVER (PARTITION BY Region ORDER BY revenue DESC, Product) AS rank FROM p)
SELECT Region, CAST(rank AS BIGINT) AS rank, Product, revenue FROM r WHERE rank <= 3
ORDER BY Region, rank
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH clean AS ({_CLEAN}),
c AS (SELECT Customer_ID, DATE '2026-01-01' - max(CAST(Date AS DATE)) AS recency_days,
             count(*) AS frequency, CAST(sum(Revenue) AS DECIMAL(18,2)) AS monetary
      FROM clean GROUP BY Customer_ID),
b AS (SELECT *, count(*) OVER () AS n,
             rank() OVER (ORDER BY recency_days DESC) - 1 AS br,
             rank() OVER (ORDER BY frequency) - 1 AS bf,
             rank() OVER (ORDER BY monetary) - 1 AS bm FROM c),
s AS (SELECT Customer_ID, recency_days, frequency, monetary,
             1 + (5 * br) // n AS r_score, 1 + (5 * bf) // n AS f_score, 1 + (5 * bm) // n AS m_score
      FROM b)
SELECT Customer_ID, CAST(recency_days AS BIGINT) AS recency_days, CAST(frequency AS BIGINT) AS frequency,
       monetary, CAST(r_score AS BIGINT) AS r_score, CAST(f_score AS BIGINT) AS f_score,
       CAST(m_score AS BIGINT) AS m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM s
"""
