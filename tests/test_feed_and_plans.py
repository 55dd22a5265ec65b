"""Partner feed parsing and the shape of the physical plans."""

from tillroll.operators import cleaning, financials
from tillroll.sources import tables


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_before_the_shuffle(spark, sf001):
    clean = cleaning.clean_sales(tables.pos_transactions(spark, sf001))
    plan = clean._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
    first_limit = plan.rfind("WindowGroupLimit")
    assert plan.rfind("Exchange") < first_limit
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_reports_prune_columns_at_the_scan(spark, sf001):
    monthly = financials.monthly_financials(cleaning.clean_sales(tables.pos_transactions(spark, sf001)))
    plan = monthly._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "loaded_at" not in scan.split("ReadSchema")[-1]
