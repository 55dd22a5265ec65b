"""Gate checks that can stop a production run before bad results ship.

Each audit returns one row per check with its violation count (or
difference) and whether it passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import index_to_label, month_label
from tillroll.functions.frames import one_row
from tillroll.functions.numeric import money
from tillroll.operators.retention import customer_months


def _as_check_rows(row: DataFrame, names: list[str], value: str = "violations",
            value_type: str = "long") -> DataFrame:
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast(value_type).alias(value))
        for n in names])).alias("c")).select("c.*")
    return stacked.withColumn("passed", F.col(value) == 0)


def audit_clean_rules(sales: DataFrame) -> DataFrame:
    """Violations of the clean fact table's rules, one row per rule."""
    revenue_ok = F.col("Revenue") == money(F.col("Quantity") * F.col("Unit_Price"))
    cost_ok = F.col("Cost") == money(F.col("Quantity") * F.col("Unit_Cost"))
    profit_ok = F.col("Profit") == money(F.col("Revenue") - F.col("Cost"))
    measures_ok = F.coalesce(revenue_ok & cost_ok & profit_ok, F.lit(False))
    month_ok = F.coalesce(F.col("Month") == month_label("Date"), F.lit(False))
    row = sales.agg(
        F.count_if(F.col("Region").isNull()).alias("null_region"),
        F.count_if(F.col("Date").isNull()).alias("null_date"),
        F.count_if(F.col("Customer_ID").isNull()).alias("null_customer"),
        F.count_if(F.coalesce(F.col("Quantity") <= 0, F.lit(True))).alias("non_positive_quantity"),
        F.count_if(F.coalesce(F.col("Unit_Price") <= 0, F.lit(True))).alias("non_positive_price"),
        F.count_if(F.coalesce(F.col("Unit_Cost") < 0, F.lit(True))).alias("negative_cost"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("Transaction_ID"))).alias("duplicate_transaction_id"),
        F.count_if(~measures_ok).alias("wrong_measures"),
        F.count_if(~month_ok).alias("wrong_month"))
    return _as_check_rows(row, ["null_region", "null_date", "null_customer", "non_positive_quantity",
                         "non_positive_price", "negative_cost", "duplicate_transaction_id",
                         "wrong_measures", "wrong_month"])


def audit_financials(sales: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly sums minus clean totals, and whether growth starts empty."""
    facts = sales.agg(F.sum("Revenue").alias("fact_revenue"), F.sum("Cost").alias("fact_cost"),
                      F.sum("Profit").alias("fact_profit"), F.count(F.lit(1)).alias("fact_rows"))
    report = monthly.agg(
        F.sum("Revenue").alias("rep_revenue"), F.sum("Cost").alias("rep_cost"),
        F.sum("Profit").alias("rep_profit"), F.sum("Transactions").alias("rep_rows"),
        F.min_by("Revenue_Growth_Pct", "Month").isNotNull().alias("_first_growth_set"),
        F.count(F.lit(1)).alias("_months"))
    row = one_row(facts, report)
    zero = F.lit(0).cast("decimal(38,2)")
    diffs = row.select(
        (F.coalesce("rep_revenue", zero) - F.coalesce("fact_revenue", zero)).alias("revenue_total"),
        (F.coalesce("rep_cost", zero) - F.coalesce("fact_cost", zero)).alias("cost_total"),
        (F.coalesce("rep_profit", zero) - F.coalesce("fact_profit", zero)).alias("profit_total"),
        (F.coalesce("rep_rows", F.lit(0)) - F.coalesce("fact_rows", F.lit(0))).alias("transactions_total"),
        F.when(F.coalesce("_first_growth_set", F.lit(False)), 1).otherwise(0).alias("first_growth_null"))
    return _as_check_rows(diffs, ["revenue_total", "cost_total", "profit_total", "transactions_total",
                           "first_growth_null"], value="difference", value_type="decimal(18,2)")


def audit_churn(sales: DataFrame, churn: DataFrame) -> DataFrame:
    """The churn report against customer set arithmetic.

    Expected counts are recomputed by joining each customer's active months
    to the month before (retained), and to the months that follow a base
    month (churned, new), independently of the report's own window logic.
    """
    act = customer_months(sales).select("Customer_ID", "m")
    months = act.select("m").distinct()
    expected_months = months.join(months.select((F.col("m") + 1).alias("m")), "m")
    prev = act.select("Customer_ID", (F.col("m") + 1).alias("m"), F.lit(1).alias("in_p"))
    cur = act.select("Customer_ID", "m", F.lit(1).alias("in_m"))
    both = (prev.join(cur, ["Customer_ID", "m"], "full")
            .join(expected_months, "m", "left_semi"))
    counts = both.groupBy("m").agg(
        F.count_if(F.col("in_p") == 1).alias("e_previous"),
        F.count_if((F.col("in_p") == 1) & (F.col("in_m") == 1)).alias("e_retained"),
        F.count_if((F.col("in_p") == 1) & F.col("in_m").isNull()).alias("e_churned"),
        F.count_if(F.col("in_p").isNull() & (F.col("in_m") == 1)).alias("e_new"))
    expected = expected_months.join(counts, "m", "left").select(
        index_to_label("m").alias("Month"), *[F.coalesce(c, F.lit(0)).alias(c) for c in (
            "e_previous", "e_retained", "e_churned", "e_new")], F.lit(True).alias("_expected"))
    report = churn.withColumn("_reported", F.lit(True))
    joined = expected.join(report, "Month", "full")
    in_both = F.col("_expected") & F.col("_reported")

    def differs(a: str, b: str):
        return F.count_if(F.coalesce(in_both, F.lit(False)) & ~F.col(a).eqNullSafe(F.col(b)))

    row = joined.agg(
        F.count_if(F.col("_expected").isNull() | F.col("_reported").isNull()).alias("months"),
        differs("Previous_Users", "e_previous").alias("previous"),
        differs("Retained_Users", "e_retained").alias("retained"),
        differs("Churned_Users", "e_churned").alias("churned"),
        differs("New_Users", "e_new").alias("new"),
        F.count_if(F.coalesce((F.col("Churn_Rate_Pct") < 0) | (F.col("Churn_Rate_Pct") > 100),
                              F.lit(False))).alias("rate_range"))
    return _as_check_rows(row, ["months", "previous", "retained", "churned", "new", "rate_range"])


def audit_table_equality(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows of one table missing from the other, as multisets (a row
    repeated twice must match twice; null equals null)."""
    only_first = first.exceptAll(second).agg(F.count(F.lit(1)).alias("only_in_first"))
    only_second = second.exceptAll(first).agg(F.count(F.lit(1)).alias("only_in_second"))
    row = one_row(only_first, only_second)
    return _as_check_rows(row, ["only_in_first", "only_in_second"], value="rows")
