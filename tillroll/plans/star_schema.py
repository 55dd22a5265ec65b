"""The clean sales as a star schema for BI tools.

A fact table with a row per sale points into four dimensions: day, region,
product and account.  An account has a row for each of its CRM versions, and a
sale points at the one that was valid when it was made, so later changes of
segment or region don't rewrite history.  Keys number the members in their own
order; the same input gives the same keys.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import wall_clock_micros
from tillroll.functions.frames import join_dimension
from tillroll.functions.ordered import numbered
from tillroll.operators.accounts import account_history
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.session import materialize

MEASURES = ("Quantity", "Revenue", "Cost", "Profit")
DIMENSIONS = {"day": "day_key", "region": "region_key", "product": "product_key", "account": "account_key"}


def dimensions(sales: DataFrame, accounts: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The members of each dimension with their keys.

    Products are those sold or listed, null included.  Buyers that the CRM
    export lacks are accounts without version, segment or home region.
    """
    days = sales.select(F.to_date("Date").alias("sale_day")).distinct()
    products = sales.select("Product").union(catalog.select("Product")).distinct()
    lines = catalog.select("Product", "product_line")
    versions = account_history(accounts).select("Customer_ID", F.col("valid_from").alias("account_from"), "segment", "home_region")
    unknown = sales.select("Customer_ID").distinct().join(versions, "Customer_ID", "left_anti")
    return {
        "day": days.select(F.date_format("sale_day", "yyyyMMdd").cast("long").alias("day_key"), "sale_day"),
        "region": numbered(sales.select("Region").distinct(), ["Region"], "region_key"),
        "product": numbered(join_dimension(products, lines, "Product", "left"), ["Product"], "product_key"),
        "account": numbered(versions.unionByName(unknown, allowMissingColumns=True), ["Customer_ID", "account_from"], "account_key"),
    }


def account_at_sale(sales: DataFrame, account: DataFrame) -> DataFrame:
    """Add ``account_key`` of the version valid at the time of the sale, or of the
    earliest version if the account was exported later than that."""
    by_customer = Window.partitionBy("Customer_ID").orderBy("account_from")
    since = F.unix_micros("account_from")
    # Stored, as Spark divides the sales of a large customer among tasks only if
    # the versions come to the join straight from a shuffle.
    valid = materialize(account.select(
        "Customer_ID", "account_key", F.when(F.row_number().over(by_customer) > 1, since).alias("_since"),
        F.lead(since).over(by_customer).alias("_until")))
    at = F.col("_at")
    sold = sales.withColumn("_at", wall_clock_micros("Date")).alias("s")
    on = ((F.col("s.Customer_ID") == F.col("v.Customer_ID")) & (F.col("_since").isNull() | (F.col("_since") <= at))
          & (F.col("_until").isNull() | (at < F.col("_until"))))
    return join_dimension(sold, valid.alias("v"), on).select("s.*", "account_key").drop("_at")


def write_star_schema(spark: SparkSession, sales: DataFrame, accounts: DataFrame, catalog: DataFrame, out_dir: str) -> None:
    """Write the dimensions and the fact table as ``<name>.parquet`` under
    ``out_dir``, and check them.  Raises ``ValueError`` if a key of the fact
    table hasn't exactly one row in its dimension."""
    sales = materialize(sales.select("ingest_seq", "Date", "Region", "Product", "Customer_ID", *MEASURES))
    for name, members in dimensions(sales, accounts, catalog).items():
        members.write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
    region, product, account = (read_model_table(spark, out_dir, name) for name in ("region", "product", "account"))
    facts = join_dimension(account_at_sale(sales, account), region, "Region").alias("f")
    facts = join_dimension(facts, product.alias("p"), F.col("f.Product").eqNullSafe(F.col("p.Product")))
    facts.select("ingest_seq", F.date_format("Date", "yyyyMMdd").cast("long").alias("day_key"), "region_key", "product_key",
                 "account_key", *MEASURES).write.mode("overwrite").parquet(os.path.join(out_dir, "sales.parquet"))
    broken = [name for name, key in DIMENSIONS.items() if not unmatched_keys(
        read_model_table(spark, out_dir, "sales"), read_model_table(spark, out_dir, name), key).isEmpty()]
    if broken:
        raise ValueError(f"keys without exactly one row in their dimension: {', '.join(broken)}")


def read_model_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, f"{name}.parquet"))


def unmatched_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Keys of ``facts`` that have no row in ``dimension``, or several."""
    members = dimension.groupBy(key).agg(F.count("*").alias("members"))
    return facts.select(key).distinct().join(members, key, "left").where("members is null or members > 1")


def read_star_schema(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every sale with the attributes of its members."""
    facts = read_model_table(spark, out_dir, "sales")
    for name, key in DIMENSIONS.items():
        facts = join_dimension(facts, read_model_table(spark, out_dir, name), key)
    return facts.select("ingest_seq", *DIMENSIONS.values(), "sale_day", "Region", "Product", "product_line", "Customer_ID",
                        "account_from", "segment", "home_region", *MEASURES)


# Reference text for DuckDB over the raw tables, used by tests: all but the keys.
STAR_SCHEMA_SQL = f"""
WITH clean AS ({CLEAN_SALES_SQL}),
v AS (SELECT DISTINCT ON (Customer_ID, updated_at) Customer_ID, updated_at, segment, home_region FROM customer_accounts),
f AS (SELECT Customer_ID, min(updated_at) AS earliest FROM v GROUP BY ALL),
chosen AS (SELECT c.ingest_seq, coalesce(max(v.updated_at), any_value(f.earliest)) AS account_from
       FROM clean c JOIN f USING (Customer_ID)
       LEFT JOIN v ON v.Customer_ID = c.Customer_ID AND epoch_us(v.updated_at) <= epoch_us(c.Date) GROUP BY c.ingest_seq)
SELECT c.ingest_seq, CAST(c.Date AS DATE) AS sale_day, c.Region, c.Product, p.product_line, c.Customer_ID, chosen.account_from,
       v.segment, v.home_region, c.Quantity, c.Revenue, c.Cost, c.Profit
FROM clean c LEFT JOIN product_catalog p USING (Product) LEFT JOIN chosen USING (ingest_seq)
LEFT JOIN v ON v.Customer_ID = c.Customer_ID AND v.updated_at = chosen.account_from
"""
