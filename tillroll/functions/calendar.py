"""Date parsing and calendar-month arithmetic.

Months are handled as an integer index, ``year * 12 + month - 1``, so "the
calendar month before" is ``index - 1`` and gaps are visible.  The
``yyyy-MM`` label is only made for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numeric import col

# Accepted sale-date text: yyyy-MM-dd, optionally one space and HH:mm:ss.
SALE_DATE_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})(?: ([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?\z"
)


def parse_sale_date(c: Column | str) -> Column:
    """Sale-date text as ``timestamp_ntz``; null unless the text is a real
    calendar date in the accepted layout (so ``2024-02-30`` is null).

    The layout is checked once with a regular expression; the fields are then
    cut out by position and assembled without any time zone, so the
    wall-clock value never shifts with ``spark.sql.session.timeZone``.
    """
    c = col(c)

    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    has_time = F.length(c) > 10
    ts = F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2),
        F.when(has_time, field(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, field(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, field(18, 2)).otherwise(F.lit(0)))
    return F.when(c.rlike(SALE_DATE_PATTERN), ts)


def month_index(ts: Column | str) -> Column:
    """Calendar month of a timestamp or date as ``year * 12 + month - 1``."""
    ts = col(ts)
    return F.year(ts) * 12 + F.month(ts) - 1


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    return F.date_format(col(ts), "yyyy-MM")


def index_to_label(idx: Column | str) -> Column:
    """``yyyy-MM`` of a month index."""
    idx = col(idx)
    return F.format_string("%04d-%02d", F.call_function("div", idx, F.lit(12)).cast("int"),
                           (F.pmod(idx, F.lit(12)) + 1).cast("int"))


def label_to_index(label: Column | str) -> Column:
    """Month index of a ``yyyy-MM`` label."""
    label = col(label)
    return (F.substring(label, 1, 4).cast("int") * 12
            + F.substring(label, 6, 2).cast("int") - 1)


def index_to_first_day(idx: Column | str) -> Column:
    idx = col(idx)
    return F.make_date(F.call_function("div", idx, F.lit(12)).cast("int"),
                       (F.pmod(idx, F.lit(12)) + 1).cast("int"), F.lit(1))


def quarter_label(ts: Column | str) -> Column:
    """``yyyy-Qn`` of a timestamp, Q1 being January to March."""
    ts = col(ts)
    return F.format_string("%04d-Q%d", F.year(ts), F.quarter(ts))


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` read as UTC,
    computed from its fields so the session time zone plays no part."""
    ts = col(ts)
    seconds = (F.unix_date(F.to_date(ts)).cast("long") * 86_400
               + F.hour(ts) * 3_600 + F.minute(ts) * 60 + F.second(ts))
    return seconds * F.lit(1_000_000)


def floor_div(a: Column | str, b: int) -> Column:
    """Integer division of a long by a positive constant, rounding down."""
    a = col(a)
    up = F.call_function("div", a, F.lit(b))
    down = -F.call_function("div", -a + F.lit(b - 1), F.lit(b))
    return F.when(a >= 0, up).otherwise(down)
