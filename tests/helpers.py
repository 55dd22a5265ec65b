"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

VIEW_TABLES = ("pos_transactions", "customer_accounts", "feed_lines", "product_catalog", "invoices",
               "exchange_rates", "account_contracts")


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_multiset(a, b):
    ca, cb = Counter(norm_rows(a)), Counter(norm_rows(b))
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    assert not only_a and not only_b, f"only in first: {only_a}\nonly in second: {only_b}"
