"""Reading the input tables.

Tables are Parquet datasets named ``<name>.parquet`` under one folder.  Only
the columns a job selects are read: Spark prunes the scan to them and pushes
filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

POS_TRANSACTIONS = "pos_transactions"
CUSTOMER_ACCOUNTS = "customer_accounts"
FEED_LINES = "feed_lines"
PRODUCT_CATALOG = "product_catalog"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def pos_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw point-of-sale records, one row per received record."""
    return read_table(spark, base_dir, POS_TRANSACTIONS)


def customer_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM account export, one row per account version."""
    return read_table(spark, base_dir, CUSTOMER_ACCOUNTS)


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner CSV feed files, one row per physical text line."""
    return read_table(spark, base_dir, FEED_LINES)


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price list, one row per product."""
    return read_table(spark, base_dir, PRODUCT_CATALOG)


def invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing export, one row per invoice or credit note."""
    return read_table(spark, base_dir, "invoices")


def exchange_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published daily rates, units of a currency for one euro."""
    return read_table(spark, base_dir, "exchange_rates")


def account_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service contracts, one row per contract term."""
    return read_table(spark, base_dir, "account_contracts")
