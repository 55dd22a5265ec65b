"""CRM account versions and their use as a customer dimension.

The export holds one row per account version.  Versions are reduced with a
``row_number() == 1`` window, which Spark pre-filters per partition before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import wall_clock_micros
from tillroll.functions.numeric import decimal_sum
from tillroll.operators.cleaning import CLEAN_SALES_SQL
from tillroll.schema import UNASSIGNED_SEGMENT

ACCOUNT_COLUMNS = ("Customer_ID", "account_name", "segment", "home_region",
                   "signup_date", "updated_at")


def current_accounts(accounts: DataFrame) -> DataFrame:
    """The latest version (greatest ``updated_at``) of each account."""
    w = Window.partitionBy("Customer_ID").orderBy(F.desc("updated_at"))
    return (accounts.withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").select(*ACCOUNT_COLUMNS))


def account_history(accounts: DataFrame) -> DataFrame:
    """One validity interval per account version; the open one is current."""
    versions = accounts.dropDuplicates(["Customer_ID", "updated_at"])
    w = Window.partitionBy("Customer_ID").orderBy("updated_at")
    valid_to = F.lead("updated_at").over(w)
    return (versions.select("Customer_ID", "segment", "home_region",
                            F.col("updated_at").alias("valid_from"),
                            valid_to.alias("valid_to"))
            .withColumn("is_current", F.col("valid_to").isNull()))


def customer_segments(accounts: DataFrame) -> DataFrame:
    """``Customer_ID, segment`` from the current account versions."""
    return current_accounts(accounts).select("Customer_ID", "segment")


def orphan_customers(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers with accepted sales that are missing from the CRM export."""
    per = (sales.groupBy("Customer_ID")
           .agg(F.count(F.lit(1)).cast("long").alias("transactions"),
                decimal_sum("Revenue").alias("revenue"),
                F.min("Month").alias("first_month"), F.max("Month").alias("last_month")))
    known = accounts.select("Customer_ID").where(F.col("Customer_ID").isNotNull())
    return per.join(known, "Customer_ID", "left_anti")


def dormant_accounts(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current CRM accounts that never made an accepted purchase."""
    buyers = sales.select("Customer_ID").distinct()
    return (current_accounts(accounts).join(buyers, "Customer_ID", "left_anti")
            .select("Customer_ID", "segment", "home_region", "signup_date"))


def revenue_by_segment(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly customers, revenue and profit per current CRM segment
    ('Unassigned' for unknown customers or a null segment).

    Sales are first reduced to one row per (month, customer) so the join to
    the account dimension moves one row per active customer-month.
    """
    per = (sales.groupBy("Month", "Customer_ID")
           .agg(F.sum("Revenue").alias("_rev"), F.sum("Profit").alias("_profit")))
    seg = F.coalesce(F.col("segment"), F.lit(UNASSIGNED_SEGMENT))
    return (per.join(customer_segments(accounts), "Customer_ID", "left")
            .groupBy("Month", seg.alias("segment"))
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 decimal_sum("_rev").alias("revenue"),
                 decimal_sum("_profit").alias("profit"))
            .orderBy("Month", "segment"))


def category_value_profile(profiled: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Stored values of categorical text columns and their spelling variants.

    ``profiled`` maps ``(table_name, column_name)`` to a one-column DataFrame
    of raw values.  ``normalized`` trims Unicode white space and lower-cases
    letters;
    ``variants`` counts the distinct non-null stored values sharing it.
    """
    parts = []
    for (table, column), df in profiled.items():
        values = df.select(F.col(df.columns[0]).cast("string").alias("value"))
        counted = values.groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("records"))
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    F.lit(column).alias("column_name"), "value", "records"))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    normalized = F.lower(F.regexp_replace(F.col("value"), r"(?U)^\s+|\s+$", ""))
    allv = allv.withColumn("normalized", normalized)
    w = Window.partitionBy("table_name", "column_name", "normalized")
    variants = F.when(F.col("value").isNotNull(), F.count("value").over(w).cast("long"))
    return allv.withColumn("variants", variants)


# Reference texts for DuckDB over the raw tables, used by tests.
_CLEAN = CLEAN_SALES_SQL

_CURRENT = """
SELECT Customer_ID, account_name, segment, home_region, signup_date, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY updated_at DESC) AS rn
  FROM customer_accounts) WHERE rn = 1
"""

CURRENT_ACCOUNTS_SQL = _CURRENT

ACCOUNT_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (Customer_ID, updated_at) * FROM customer_accounts)
SELECT Customer_ID, segment, home_region, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY Customer_ID ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY Customer_ID ORDER BY updated_at) IS NULL AS is_current
FROM v
"""

ORPHAN_CUSTOMERS_SQL = f"""
WITH clean AS ({_CLEAN})
SELECT Customer_ID, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue,
       min(Month) AS first_month, max(Month) AS last_month
FROM clean WHERE Customer_ID NOT IN (SELECT Customer_ID FROM customer_accounts WHERE Customer_ID IS NOT NULL)
GROUP BY Customer_ID
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH clean AS ({_CLEAN}), cur AS ({_CURRENT})
SELECT Customer_ID, segment, home_region, signup_date FROM cur
WHERE NOT EXISTS (SELECT 1 FROM clean WHERE clean.Customer_ID = cur.Customer_ID)
"""

REVENUE_BY_SEGMENT_SQL = f"""
WITH clean AS ({_CLEAN}), cur AS ({_CURRENT}),
s AS (SELECT clean.*, coalesce(cur.segment, 'Unassigned') AS seg
      FROM clean LEFT JOIN cur ON cur.Customer_ID = clean.Customer_ID)
SELECT Month, seg AS segment, CAST(count(DISTINCT Customer_ID) AS BIGINT) AS customers,
       CAST(sum(Revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(Profit) AS DECIMAL(18,2)) AS profit
FROM s GROUP BY Month, seg ORDER BY Month, segment
"""


def segment_migration(sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers whose current CRM segment differs from the segment they had
    when they first bought.

    The segment at first purchase is that of the latest account version
    exported at or before the first sale (read as UTC); when the account was
    first exported after that sale, its earliest version stands in.  Null
    segments compare equal to each other.
    """
    first = sales.groupBy("Customer_ID").agg(F.min("Date").alias("_first"))
    versions = account_history(accounts).select("Customer_ID", "segment", "valid_from")
    joined = versions.join(first, "Customer_ID")
    before = F.unix_micros("valid_from") <= wall_clock_micros("_first")
    per = joined.groupBy("Customer_ID").agg(
        F.min("_first").alias("_first"),
        F.max_by(F.struct("segment"), F.when(before, F.col("valid_from"))).alias("_at"),
        F.min_by(F.struct("segment"), "valid_from").alias("_earliest"),
        F.max_by(F.struct("segment"), "valid_from").alias("_current"))
    at_first = F.coalesce(F.col("_at"), F.col("_earliest"))["segment"]
    current = F.col("_current")["segment"]
    return (per.where(~at_first.eqNullSafe(current))
            .select("Customer_ID", F.to_date("_first").alias("first_purchase"),
                    at_first.alias("segment_at_first_purchase"),
                    current.alias("current_segment")))


SEGMENT_MIGRATION_SQL = f"""
WITH clean AS ({_CLEAN}),
f AS (SELECT Customer_ID, min(Date) AS first FROM clean GROUP BY Customer_ID),
v AS (SELECT DISTINCT ON (Customer_ID, updated_at) Customer_ID, segment, updated_at FROM customer_accounts),
j AS (SELECT v.*, f.first FROM v JOIN f USING (Customer_ID)),
p AS (SELECT Customer_ID, min(first) AS first,
             arg_max_null(segment, updated_at) FILTER (WHERE epoch_us(updated_at) <= epoch_us(first)) AS at_seg,
             count(*) FILTER (WHERE epoch_us(updated_at) <= epoch_us(first)) AS n_before,
             arg_min_null(segment, updated_at) AS earliest, arg_max_null(segment, updated_at) AS current
      FROM j GROUP BY Customer_ID),
s AS (SELECT Customer_ID, CAST(first AS DATE) AS first_purchase,
             CASE WHEN n_before > 0 THEN at_seg ELSE earliest END AS segment_at_first_purchase,
             current AS current_segment FROM p)
SELECT * FROM s WHERE segment_at_first_purchase IS DISTINCT FROM current_segment
"""
