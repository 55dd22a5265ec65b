"""Building blocks against brute-force answers computed in Python."""

import datetime as dt
import random

from tillroll.functions.calendar import (floor_div, index_to_label, label_to_index,
                                         parse_sale_date, quarter_label)
from tillroll.functions.frames import label_of_max, one_row
from tillroll.operators.customers import count_below


def _python_parse(text):
    if text is None:
        return None
    for fmt, size in (("%Y-%m-%d", 10), ("%Y-%m-%d %H:%M:%S", 19)):
        if len(text) == size and text[4:5] == "-" and text[7:8] == "-" and text[:4].isdigit():
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def test_sale_dates_parse_like_strptime(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-02-30", "2024-12-31 23:59:59", "2024-12-31 24:00:00",
             "2024-12-31 23:60:00", "2024-12-31T10:00:00", " 2024-01-01", "2024-01-01 ",
             "24-01-01", "2024-1-01", "31/12/2024", "not-a-date", "", "N/A", None,
             "2203-06-15", "2022-01-01 00:00:00", "2024-01-01 7:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(parse_sale_date("d")).collect()]
    assert got == [_python_parse(t) for t in texts]


def test_month_index_round_trip(spark):
    labels = ["2023-01", "2023-12", "2024-02", "2203-06", "0999-07"]
    df = spark.createDataFrame([(x,) for x in labels], "m string")
    back = [r[0] for r in df.select(index_to_label(label_to_index("m"))).collect()]
    assert back == labels
    q = spark.createDataFrame([(dt.datetime(2024, 3, 31), ), (dt.datetime(2024, 4, 1),)],
                              "d timestamp_ntz").select(quarter_label("d")).collect()
    assert [r[0] for r in q] == ["2024-Q1", "2024-Q2"]


def test_floor_div_rounds_down(spark):
    values = [-172800, -86401, -86400, -1, 0, 1, 86399, 86400]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(floor_div("v", 86400)).collect()]
    assert got == [v // 86400 for v in values]


def test_count_below_matches_brute_force(spark):
    rng = random.Random(5)
    # Made-up values with many ties and negative numbers.
    values = [rng.choice([-3, -1, 0, 0, 2, 5, 5, 5]) * rng.choice([1, 10]) for _ in range(500)]
    df = spark.createDataFrame([(v, float(v) * 2) for v in values], "v long, w double")
    got = {r["v"]: (r["n"], r["n_below"], r["w_below"])
           for r in count_below(df, "v", weight="w").collect()}
    for v in set(values):
        below = [x for x in values if x < v]
        assert got[v] == (values.count(v), len(below), float(sum(2 * x for x in below)))


def test_label_of_max_skips_nulls_and_breaks_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), (None, 9), ("c", None), ("d", 1)],
                               "label string, value long")
    assert df.agg(label_of_max("label", "value")).first()[0] == "a"
    empty = df.where("value > 100").agg(label_of_max("label", "value")).first()[0]
    assert empty is None


def test_one_row_keeps_each_part(spark):
    a = spark.createDataFrame([(1, None)], "x long, y string")
    b = spark.createDataFrame([("z",)], "label string")
    row = one_row(a.select("x"), b).first().asDict()
    assert row == {"x": 1, "label": "z"}


def test_cents_round_half_away_and_reject_nan(spark):
    from decimal import Decimal as D

    from tillroll.functions.numeric import average, to_cents
    values = [2.675, -2.675, 0.005, 0.004, 12.34, float("nan"), float("inf"), None, 1e20]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(to_cents("x")).collect()]
    assert got == [D("2.68"), D("-2.68"), D("0.01"), D("0.00"), D("12.34"), None, None, None, None]
    avg = spark.createDataFrame([(D("10.00"), 3), (D("-10.00"), 3), (D("0.05"), 2), (D("1"), 0)],
                                "n decimal(18,2), d long").select(average("n", "d")).collect()
    assert [r[0] for r in avg] == [D("3.33"), D("-3.33"), D("0.03"), None]


def test_first_per_key_with_a_hot_null_key(spark):
    from tillroll.operators.cleaning import first_per_key
    # Made-up records: one third share a null ID, spread over many partitions.
    rows = [(seq, None if seq % 3 == 0 else f"T{seq % 50}") for seq in range(3000, 0, -1)]
    df = spark.createDataFrame(rows, "ingest_seq long, Transaction_ID string").repartition(9)
    got = {r["Transaction_ID"]: r["ingest_seq"] for r in first_per_key(df).collect()}
    want = {}
    for seq, key in rows:
        want[key] = min(seq, want.get(key, seq))
    assert got == want


def test_dimension_join_same_with_and_without_broadcast(spark):
    from tillroll.functions.frames import join_dimension
    facts = spark.createDataFrame([(i, f"p{i % 7}") for i in range(200)], "id long, Product string")
    dim = spark.createDataFrame([(f"p{i}", i * 10) for i in range(5)], "Product string, price long")
    small = join_dimension(facts, dim, "Product", "left")
    large = join_dimension(facts, dim, "Product", "left", max_rows=0)
    assert "Broadcast" not in large._jdf.queryExecution().sparkPlan().toString()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
