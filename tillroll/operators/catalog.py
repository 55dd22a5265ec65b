"""Pricing and cost checks against the product catalog.

The catalog is a dimension table; it is broadcast only after its row count
is checked (see :func:`tillroll.functions.frames.join_dimension`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.functions.numeric import decimal_sum, pct, pct_sql, to_cents
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.session import materialize


def _priced(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    cat = catalog.select("Product", to_cents("list_price").alias("list_price"),
                         to_cents("standard_cost").alias("standard_cost"))
    return join_dimension(sales, cat, "Product", "inner")


def price_realization(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly revenue against revenue at list price per catalog product."""
    priced = _priced(sales, catalog)
    return (priced.groupBy("Month", "Product")
            .agg(F.sum("Quantity").cast("long").alias("units"),
                 decimal_sum("Revenue").alias("revenue"),
                 decimal_sum(F.col("Quantity") * F.col("list_price")).alias("list_revenue"))
            .withColumn("realization_pct", pct("revenue", "list_revenue"))
            .orderBy("Month", "Product"))


def off_list_price_sales(sales: DataFrame, catalog: DataFrame, low: float = 0.85,
                         high: float = 1.10) -> DataFrame:
    """Accepted transactions priced below ``low`` or above ``high`` times list."""
    priced = _priced(sales, catalog)
    lo = F.col("list_price") * F.lit(low).cast("decimal(6,4)")
    hi = F.col("list_price") * F.lit(high).cast("decimal(6,4)")
    return (priced.where((F.col("Unit_Price") < lo) | (F.col("Unit_Price") > hi))
            .select("ingest_seq", "Transaction_ID", "Product", "Unit_Price", "list_price",
                    pct("Unit_Price", "list_price").alias("price_ratio_pct")))


def cost_mismatch(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product: rows whose unit cost differs from the standard
    cost and the total cost impact."""
    priced = _priced(sales, catalog).where(F.col("Unit_Cost") != F.col("standard_cost"))
    return (priced.groupBy("Product")
            .agg(F.count(F.lit(1)).cast("long").alias("mismatched_rows"),
                 decimal_sum(F.col("Quantity") * (F.col("Unit_Cost") - F.col("standard_cost")))
                 .alias("cost_delta"))
            .orderBy("Product"))


def price_anomaly_scores(sales: DataFrame, catalog: DataFrame, accuracy: int = 10_000,
                         list_spread: float = 0.1) -> DataFrame:
    """How many usual deviations each accepted transaction's unit price lies
    from the median of its product and month.

    The usual deviation comes from the median absolute deviation, or from the
    mean one where most prices are equal and the median one is 0.  Where all are
    equal, or all but one of fewer than five, which can't stand out among them,
    the price is held against the catalog's list price, with ``list_spread`` of
    it as the usual deviation.  Null products form a group of their own.  Every
    row gets a score; ``is_anomaly`` marks those beyond 3.5.

    Medians come from ``percentile_approx``, whose memory per group is bounded,
    so a product-month may hold any share of the rows.
    """
    # Cleaned once; medians, deviations and scores then read the few columns.
    rows = materialize(sales.select(
        "ingest_seq", "Transaction_ID", "Product", "Month", "Unit_Price",
        F.coalesce(F.concat(F.lit("="), "Product"), F.lit("")).alias("_product"),
        F.col("Unit_Price").cast("double").alias("_price")))
    keys = ["_product", "Month"]
    median = materialize(rows.groupBy(*keys).agg(F.percentile_approx("_price", 0.5, accuracy).alias("_median")))
    rows = join_dimension(rows, median, keys)
    away = F.col("_price") - F.col("_median")
    spread = materialize(rows.groupBy(*keys).agg(
        F.percentile_approx(F.abs(away), 0.5, accuracy).alias("_mad"), F.avg(F.abs(away)).alias("_mean"),
        F.count(F.lit(1)).alias("_sales")))
    listed = catalog.select(F.concat(F.lit("="), "Product").alias("_product"), F.col("list_price").alias("_list"))
    rows = join_dimension(join_dimension(rows, spread, keys), listed, "_product", "left")
    # 1.4826 and 1.2533 turn the two deviations into standard deviations.
    score = (F.when(F.col("_mad") > 0, away / (1.4826 * F.col("_mad")))
             .when((F.col("_mean") > 0) & ((F.col("_sales") >= 5) | F.col("_list").isNull()), away / (1.2533 * F.col("_mean")))
             .when(F.col("_list") > 0, (F.col("_price") - F.col("_list")) / (list_spread * F.col("_list")))
             .otherwise(F.lit(0.0)))
    return rows.select("ingest_seq", "Transaction_ID", "Product", "Month", "Unit_Price",
                       F.col("_median").alias("median_price"), F.col("_mad").alias("mad"),
                       score.alias("score"), (F.abs(score) > 3.5).alias("is_anomaly"))


# Reference texts for DuckDB over the raw tables, used by tests.
_PRICED = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
cat AS (SELECT Product, CAST(list_price AS DECIMAL(18,2)) AS list_price,
               CAST(standard_cost AS DECIMAL(18,2)) AS standard_cost FROM product_catalog),
priced AS (SELECT clean.*, cat.list_price, cat.standard_cost FROM clean JOIN cat USING (Product))
"""

PRICE_REALIZATION_SQL = f"""{_PRICED}
SELECT Month, Product, CAST(sum(Quantity) AS BIGINT) AS units, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(Quantity * list_price) AS DECIMAL(18,2)) AS list_revenue,
       {pct_sql('sum(Revenue)', 'sum(Quantity * list_price)')} AS realization_pct
FROM priced GROUP BY Month, Product ORDER BY Month, Product
"""

OFF_LIST_PRICE_SALES_SQL = f"""{_PRICED}
SELECT ingest_seq, Transaction_ID, Product, Unit_Price, list_price,
       {pct_sql('Unit_Price', 'list_price')} AS price_ratio_pct
FROM priced WHERE Unit_Price < 0.85 * list_price OR Unit_Price > 1.10 * list_price
"""

COST_MISMATCH_SQL = f"""{_PRICED}
SELECT Product, CAST(count(*) AS BIGINT) AS mismatched_rows,
       CAST(sum(Quantity * (Unit_Cost - standard_cost)) AS DECIMAL(18,2)) AS cost_delta
FROM priced WHERE Unit_Cost <> standard_cost GROUP BY Product ORDER BY Product
"""


UNCATALOGED = "Uncataloged"


def product_line_financials(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly transactions, revenue, cost, profit and margin per catalog
    product line; products missing from the catalog (or null) are one line,
    'Uncataloged', so the lines add up to the monthly totals."""
    lines = catalog.select("Product", "product_line")
    joined = join_dimension(sales, lines, "Product", "left")
    line = F.coalesce(F.col("product_line"), F.lit(UNCATALOGED))
    return (joined.groupBy("Month", line.alias("product_line"))
            .agg(F.count(F.lit(1)).cast("long").alias("transactions"),
                 decimal_sum("Revenue").alias("revenue"),
                 decimal_sum("Cost").alias("cost"),
                 decimal_sum("Profit").alias("profit"))
            .withColumn("margin_pct", pct("profit", "revenue"))
            .orderBy("Month", "product_line"))


def off_lifecycle_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Accepted sales of catalog products dated before the product's launch
    date or after its retired date, for catalog and pricing review."""
    life = catalog.select("Product", "launch_date", "retired_date")
    joined = join_dimension(sales, life, "Product", "inner")
    day = F.to_date("Date")
    early = day < F.col("launch_date")
    late = F.col("retired_date").isNotNull() & (day > F.col("retired_date"))
    return (joined.where(early | late)
            .select("ingest_seq", "Transaction_ID", "Product", day.alias("sale_date"),
                    "launch_date", "retired_date",
                    F.when(early, F.lit("before_launch")).otherwise(F.lit("after_retirement"))
                    .alias("reason"),
                    "Revenue"))


PRODUCT_LINE_FINANCIALS_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
j AS (SELECT clean.*, coalesce(c.product_line, 'Uncataloged') AS line
      FROM clean LEFT JOIN product_catalog c USING (Product))
SELECT Month, line AS product_line, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(Cost) AS DECIMAL(18,2)) AS cost,
       CAST(sum(Profit) AS DECIMAL(18,2)) AS profit, {pct_sql('sum(Profit)', 'sum(Revenue)')} AS margin_pct
FROM j GROUP BY Month, line ORDER BY Month, product_line
"""

OFF_LIFECYCLE_SALES_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL})
SELECT ingest_seq, Transaction_ID, Product, CAST(Date AS DATE) AS sale_date, launch_date, retired_date,
       CASE WHEN CAST(Date AS DATE) < launch_date THEN 'before_launch' ELSE 'after_retirement' END AS reason,
       Revenue
FROM clean JOIN product_catalog USING (Product)
WHERE CAST(Date AS DATE) < launch_date OR (retired_date IS NOT NULL AND CAST(Date AS DATE) > retired_date)
"""
