"""The command line over a small table set."""

import os

from pyspark.sql import functions as F

from tillroll.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "clean_sales" in out and "executive_summary" in out and out == job_names()


def test_job_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "by-region")
    assert main(["job", "revenue_by_region", sf001, "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.agg(F.sum("transactions")).first()[0] > 0


def test_run_writes_every_output(sf001, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "run")
    assert main(["run", sf001, out]) == 0
    assert sorted(os.listdir(out)) == ["clean_sales", "customer_churn", "dimension_summary",
                                       "executive_summary", "monthly_financials",
                                       "validation_report"]
    assert '"months"' in capsys.readouterr().out
