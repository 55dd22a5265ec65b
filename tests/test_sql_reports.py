"""The SQL-text reports against their DataFrame versions."""

import pytest

from tillroll.operators import cleaning, financials, retention
from tillroll.plans import sql_reports
from tillroll.sources import tables

from fixtures import edge_raw
from helpers import norm_rows, spark_rows


@pytest.mark.parametrize("which", ["edge", "odd_dir"])
def test_sql_reports_match_dataframe_reports(request, spark, which):
    raw = edge_raw(spark) if which == "edge" else tables.pos_transactions(
        spark, request.getfixturevalue(which))
    sales = cleaning.clean_sales(raw)
    got = sql_reports.run_sql_reports(spark, sales)
    want = {"monthly_financials": financials.monthly_financials(sales),
            "customer_churn": retention.customer_churn(sales),
            "dimension_summary": financials.dimension_summary(sales)}
    for name, df in want.items():
        assert got[name].columns == df.columns
        assert norm_rows(spark_rows(got[name])) == norm_rows(spark_rows(df)), name
