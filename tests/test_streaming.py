"""Streaming jobs fed the edge input in arrival chunks, with a restart from
the checkpoint before every chunk."""

import datetime as dt
import os

from tillroll.operators import cleaning, financials
from tillroll.streaming import arrivals

from fixtures import edge_raw


def _replay(spark, raw, folder, start, cut_points):
    source = os.path.join(folder, "arrivals")
    bounds = [None, *cut_points, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = raw
        if lo is not None:
            part = part.where(f"ingest_seq >= {lo}")
        if hi is not None:
            part = part.where(f"ingest_seq < {hi}")
        part.write.mode("append").parquet(source)
        started = start(arrivals.read_arrivals(spark, source))
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()


def test_streaming_clean_sales_equals_batch(spark, scratch_dir):
    raw = edge_raw(spark)
    sink = os.path.join(scratch_dir, "clean")
    _replay(spark, raw, scratch_dir, lambda s: arrivals.start_clean_sales(
        s, os.path.join(scratch_dir, "ckpt"), sink), [4, 6, 18])
    clean = cleaning.clean_sales(raw)
    got = arrivals.read_clean_sales(spark, sink, clean.schema)
    assert got.exceptAll(clean).count() == 0 and clean.exceptAll(got).count() == 0


def test_files_may_arrive_out_of_order(spark, scratch_dir):
    # One copy of each ID, as a re-sent one may come before its original here.
    raw = edge_raw(spark).dropDuplicates(["Transaction_ID"]).cache()
    source, sink = os.path.join(scratch_dir, "arrivals"), os.path.join(scratch_dir, "clean")
    for part in ("ingest_seq > 10", "ingest_seq < 6", "ingest_seq between 6 and 10", "ingest_seq = 1"):
        raw.where(part).coalesce(1).write.mode("append").parquet(source)
        arrivals.start_clean_sales(arrivals.read_arrivals(spark, source, files_per_batch=1),
                                   os.path.join(scratch_dir, "ckpt"), sink).awaitTermination()
    clean = cleaning.clean_sales(raw)
    got = arrivals.read_clean_sales(spark, sink, clean.schema)
    assert got.exceptAll(clean).count() == 0 and clean.exceptAll(got).count() == 0


def test_streaming_counters_and_monthly_totals(spark, scratch_dir):
    raw = edge_raw(spark)
    counts = os.path.join(scratch_dir, "counts")
    _replay(spark, raw, os.path.join(scratch_dir, "v"), lambda s: arrivals.start_validation_counts(
        s, os.path.join(scratch_dir, "vckpt"), counts), [2, 5, 17])
    assert arrivals.read_validation_counts(spark, counts).first() == \
        cleaning.validation_report(raw).first()
    state = os.path.join(scratch_dir, "monthly")
    _replay(spark, raw, os.path.join(scratch_dir, "m"),
            lambda s: arrivals.start_monthly_totals(s, state), [3, 10])
    want = financials.monthly_financials(cleaning.clean_sales(raw)).drop(
        "Profit_Margin_Pct", "Revenue_Growth_Pct")
    got = arrivals.monthly_totals(spark, state).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermark_drops_late_records_and_resent_copies(spark, scratch_dir):
    t = dt.datetime(2024, 3, 25, 12)
    # Made-up arrivals: sales on 1 and 10 March, a sale for 2 March that
    # arrives after the watermark has passed that day, a re-sent copy of the
    # 10 March sale, and a sale on 20 March that moves the watermark on.
    rows = [(1, "A", "2024-03-01", "C", "East", "W", 1, 10.0, 1.0, t),
            (2, "B", "2024-03-10", "C", "East", "W", 1, 20.0, 1.0, t),
            (3, "C", "2024-03-02", "C", "East", "W", 1, 30.0, 1.0, t),
            (4, "B", "2024-03-10", "C", "East", "W", 1, 20.0, 1.0, t),
            (5, "D", "2024-03-20", "C", "East", "W", 1, 5.0, 1.0, t)]
    raw = spark.createDataFrame(rows, arrivals.RAW_SCHEMA)
    sink = os.path.join(scratch_dir, "daily")
    _replay(spark, raw, scratch_dir, lambda s: arrivals.start_daily_revenue(
        s, os.path.join(scratch_dir, "ckpt"), sink, lateness="2 days"), [2, 3, 5])
    days = {str(r["day"]): (r["transactions"], float(r["revenue"]))
            for r in spark.read.parquet(sink).collect()}
    assert "2024-03-02" not in days
    assert days["2024-03-01"] == (1, 10.0)
    assert days["2024-03-10"] == (1, 20.0)
