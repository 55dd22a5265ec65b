"""Small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = ("ingest_seq long, Transaction_ID string, Date string, Customer_ID string, "
              "Region string, Product string, Quantity long, Unit_Price double, "
              "Unit_Cost double, loaded_at timestamp")

_T0 = dt.datetime(2024, 6, 1, 12, 0, 0)

# Made-up transactions that exercise every cleaning and reporting rule:
# a conflicting re-send whose first copy wins, an invalid first copy that
# hides a valid later one, two null IDs, a bad date, a null customer, a null
# quantity, negative price and cost, a null product, a loss, a returning
# customer and a month with no sales.
EDGE_ROWS = [
    (1, "T01", "2023-11-03", "A", "East", "Widget", 2, 100.0, 40.0),
    (2, "T02", "2023-11-30", "B", None, "Gadget", 1, 50.0, 0.0),
    (3, "T03", "2023-11-15", "C", "West", "Widget", 1, 150.0, 40.0),
    (4, "T01", "2023-11-04", "A", None, "Widget", 9, 999.0, 40.0),
    (5, "T04", "2023-12-01", "A", "East", "Gadget", 0, 50.0, 10.0),
    (6, "T04", "2023-12-01", "D", "East", "Gadget", 3, 50.0, 10.0),
    (7, "T05", "2023-12-10", "A", "East", "Widget", 1, 100.0, 40.0),
    (8, "T06", "2023-12-31", "E", "West", None, 1, 500.0, 20.0),
    (9, "T07", "2024-01-01", "B", "East", "Gadget", 4, 50.0, 60.0),
    (10, "T08", "2024-01-20", "E", "East", "Widget", 1, 100.0, 40.0),
    (11, "T09", "2024-03-05", "A", "East", "Gadget", 1, 50.0, 10.0),
    (12, "T10", "not-a-date", "A", "East", "Widget", 1, 100.0, 40.0),
    (13, "T11", "2024-03-06", None, "East", "Widget", 1, 100.0, 40.0),
    (14, "T12", "2024-03-07", "C", "West", "Widget", None, 100.0, 40.0),
    (15, "T13", "2024-03-08", "C", "West", "Widget", 1, -100.0, 40.0),
    (16, "T14", "2024-03-09", "C", "West", "Widget", 1, 100.0, -1.0),
    (17, None, "2024-03-10", "F", "North", "Gadget", 11, 50.0, 45.0),
    (18, None, "2024-03-11", "G", "North", "Gadget", 1, 50.0, 10.0),
]


def edge_raw(spark):
    rows = [(*r, _T0 + dt.timedelta(minutes=r[0])) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, RAW_SCHEMA)
