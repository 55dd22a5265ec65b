"""Every job's physical plan avoids cross joins and row-at-a-time Python."""

import inspect
import os

import pytest

from tillroll import jobs
from tillroll.schema import BUSINESS_COLUMNS
from tillroll.sources import tables

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_"))


@pytest.fixture(scope="module")
def smallest(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.001")


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_join_or_row_udf(spark, smallest, scratch_dir, name):
    source = smallest
    if name == "report_run_from_csv":
        source = os.path.join(scratch_dir, "csv")
        tables.pos_transactions(spark, smallest).select(*BUSINESS_COLUMNS).write.option("header", "true").csv(source)
    df = getattr(jobs, name)(spark, source)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in plan, (name, forbidden)
