"""Publishing a run's reports as one release, after they have passed all audits.

Every release has a folder of its own that is never changed once published.  A
log names the releases in order; publishing adds one file to it, which appears as
a whole or not at all.  Readers follow the latest entry, so they see the former
release or the new one and never a mix, wherever a run stops.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audits, cleaning, financials, retention
from tillroll.plans import reports
from tillroll.session import path_exists

DATASETS = ("clean_sales", "monthly_financials", "customer_churn", "dimension_summary", "validation_report", "executive_summary")
LOG = "release long, folder string"


def write_release(spark: SparkSession, raw: DataFrame, path: str) -> dict[str, DataFrame]:
    """Write all datasets under ``path`` and return them as written.  The reports
    are made from the clean sales in the release itself."""
    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(os.path.join(path, name))
        return spark.read.schema(rows.schema).parquet(os.path.join(path, name))

    sales = stored("clean_sales", cleaning.clean_sales(raw))
    monthly = stored("monthly_financials", financials.monthly_financials(sales))
    churn = stored("customer_churn", retention.customer_churn(sales))
    dimensions = stored("dimension_summary", financials.dimension_summary(sales))
    return {"clean_sales": sales, "monthly_financials": monthly, "customer_churn": churn, "dimension_summary": dimensions,
            "validation_report": stored("validation_report", cleaning.validation_report(raw)),
            "executive_summary": stored("executive_summary", reports.executive_summary(sales, monthly, churn, dimensions))}


def failed_checks(written: dict[str, DataFrame]) -> list[str]:
    """Names of the audit checks that the written data fails."""
    sales = written["clean_sales"]
    checks = [audits.audit_clean_rules(sales), audits.audit_financials(sales, written["monthly_financials"]),
              audits.audit_churn(sales, written["customer_churn"])]
    return sorted(r.check_name for audit in checks for r in audit.where("not passed").collect())


def latest(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """Number and folder of the current release in ``store``; 0 and None before the first."""
    log = os.path.join(store, "log")
    if not path_exists(spark, log):
        return 0, None
    entry = spark.read.schema(LOG).json(log).orderBy(F.desc("release"), F.desc("folder")).first()
    return (entry.release, entry.folder) if entry else (0, None)


def publish(spark: SparkSession, raw: DataFrame, store: str, check=failed_checks) -> None:
    """Write a release from the raw records and make it the current one.  Raises
    ``ValueError`` with the names of failed checks, and changes nothing for readers,
    if the written data fails any."""
    number, _ = latest(spark, store)
    folder = f"release-{number + 1}-{uuid.uuid4().hex[:8]}"
    failed = check(write_release(spark, raw, os.path.join(store, folder)))
    if failed:
        raise ValueError(f"release not published, failed checks: {', '.join(failed)}")
    entry = spark.createDataFrame([(number + 1, folder)], LOG)
    entry.coalesce(1).write.mode("append").json(os.path.join(store, "log"))


def read_release(spark: SparkSession, store: str, dataset: str) -> DataFrame:
    """A dataset of the current release."""
    _, folder = latest(spark, store)
    if folder is None:
        raise FileNotFoundError(f"no release in {store}")
    return spark.read.parquet(os.path.join(store, folder, dataset))


def summary(spark: SparkSession, store: str) -> DataFrame:
    """``dataset`` and ``rows`` of the current release, as read back."""
    counts = [read_release(spark, store, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
              for name in DATASETS]
    rows = counts[0]
    for count in counts[1:]:
        rows = rows.unionByName(count)
    return rows
