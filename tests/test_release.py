"""Releases appear as a whole, and only after their audits."""

import pytest

from tillroll.plans import release

from fixtures import edge_raw


def test_readers_keep_the_last_good_release(spark, scratch_dir):
    raw = edge_raw(spark)
    with pytest.raises(FileNotFoundError):
        release.read_release(spark, scratch_dir, "clean_sales")
    release.publish(spark, raw, scratch_dir)
    first = release.latest(spark, scratch_dir)
    rows = {r.dataset: r.rows for r in release.summary(spark, scratch_dir).collect()}
    assert set(rows) == set(release.DATASETS) and rows["validation_report"] == rows["executive_summary"] == 1

    with pytest.raises(ValueError, match="null_region"):
        release.publish(spark, raw.limit(1), scratch_dir, check=lambda written: ["null_region"])
    assert release.latest(spark, scratch_dir) == first

    release.publish(spark, raw, scratch_dir)
    assert release.latest(spark, scratch_dir)[0] == 2
    assert {r.dataset: r.rows for r in release.summary(spark, scratch_dir).collect()} == rows


def test_audits_read_what_was_written(spark, scratch_dir):
    written = release.write_release(spark, edge_raw(spark), scratch_dir + "/r")
    assert release.failed_checks(written) == []
    broken = written | {"monthly_financials": written["monthly_financials"].limit(1)}
    assert "revenue_total" in release.failed_checks(broken)
