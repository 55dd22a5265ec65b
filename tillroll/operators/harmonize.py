"""Merging spelling variants of stored values before records are cleaned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.frames import join_dimension
from tillroll.operators.cleaning import clean_sales

VARIANT_COLUMNS = ("Transaction_ID", "Customer_ID", "Region", "Product")


def without_variation(value: str) -> Column:
    """What the variants of a value have in common: its text in lower case, without
    outer white space."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def replacements(raw: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` to be replaced, and by what (``_new``): the variant
    that most records hold, the smallest of equally frequent ones, or null for
    blank text.  Values that stay as they are have no row."""
    counted = raw.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("same").orderBy(F.desc("n"), column)
    chosen = F.when(F.col("same") != "", F.first(column).over(best))
    return counted.withColumn("same", without_variation(column)).select(column, chosen.alias("_new")).where(
        ~F.col(column).eqNullSafe(F.col("_new")))


def harmonize(raw: DataFrame, columns: Sequence[str] = VARIANT_COLUMNS) -> DataFrame:
    """Replace spelling variants in each of ``columns`` and add ``repaired``, the
    sorted names of those that changed.  Few values have variants, so only these
    are joined with the records."""
    out = raw.withColumn("repaired", F.array().cast("array<string>"))
    for column in sorted(columns):
        changes = replacements(raw, column).withColumn("_changed", F.lit(True))
        out = join_dimension(out, changes, column, "left").withColumns({
            "repaired": F.when(F.col("_changed"), F.array_append("repaired", F.lit(column))).otherwise(F.col("repaired")),
            column: F.when(F.col("_changed"), F.col("_new")).otherwise(F.col(column))}).drop("_new", "_changed")
    return out.select(*raw.columns, "repaired")


def harmonized_sales(raw: DataFrame) -> DataFrame:
    """Clean sales in which a customer, region, product or transaction has one
    spelling, so that variants of a transaction ID are copies of each other."""
    return clean_sales(harmonize(raw))
