"""Money and ratio expressions.

Amounts are decimals so that sums do not depend on how rows are split across
partitions.  Ratios are rounded half away from zero with integer arithmetic:
a decimal division first rounds its quotient to a fixed scale, and rounding
that quotient again to two places can go wrong at a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MONEY, PERCENT

_WHOLE = "decimal(38,0)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: Column | str) -> Column:
    """A double amount as ``decimal(18,2)``, rounded half away from zero.

    NaN, infinities and values too large for the type become null, so a rule
    such as ``price > 0`` fails on them instead of passing (Spark orders NaN
    above every number).
    """
    c = col(c)
    return F.when(~F.isnan(c), c).try_cast(MONEY)


def money(c: Column | str) -> Column:
    """An exact decimal sum or product, returned at the money type."""
    return col(c).cast(MONEY)


def _hundredths(c: Column) -> Column:
    # Amounts carry at most two decimal places, so this is an exact integer.
    return (c.cast("decimal(38,2)") * F.lit(100)).cast(_WHOLE)


def scaled_ratio(n: Column | str, d: Column | str, factor: int = 1,
                 out=PERCENT) -> Column:
    """``factor * n / d`` rounded half away from zero to two places.

    ``n`` and ``d`` are integers or decimals with at most two places.  The
    result is null when ``d`` is zero or null, or when it does not fit the
    result type.
    """
    n, d = col(n), col(d)
    nh, dh = _hundredths(n), _hundredths(d)
    num = F.abs(nh) * F.lit(2 * factor * 100) + F.abs(dh)
    den = F.abs(dh) * F.lit(2)
    magnitude = F.call_function("div", num, den)  # floor, both sides >= 0
    sign = F.signum(nh) * F.signum(dh)
    value = (magnitude * sign.cast("long")).cast("decimal(38,0)") / F.lit(100)
    # A ratio too large for the result type (growth from a near-zero month)
    # becomes null rather than failing the whole report.
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(value.try_cast(out)).cast(out)


def pct(n: Column | str, d: Column | str) -> Column:
    """``100 * n / d`` rounded half away from zero to two places; null when d is 0."""
    return scaled_ratio(n, d, 100, PERCENT)


def average(n: Column | str, d: Column | str) -> Column:
    """``n / d`` rounded half away from zero to cents; null when d is 0."""
    return scaled_ratio(n, d, 1, MONEY)


def decimal_sum(c: Column | str) -> Column:
    """Exact sum of a money column, returned at the money type."""
    return F.sum(col(c)).cast(MONEY)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0).cast(MONEY))


def ratio_sql(n: str, d: str, factor: int = 100, out: str = "DECIMAL(12,2)") -> str:
    """DuckDB text of :func:`scaled_ratio`, used by the reference queries
    that tests compare against."""
    nh = f"CAST(({n}) * 100 AS HUGEINT)"
    dh = f"CAST(({d}) * 100 AS HUGEINT)"
    sign = (f"(CASE WHEN {nh} < 0 THEN -1 ELSE 1 END) * "
            f"(CASE WHEN {dh} < 0 THEN -1 ELSE 1 END)")
    mag = f"((abs({nh}) * {2 * factor * 100} + abs({dh})) // (2 * abs({dh})))"
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL "
            f"ELSE TRY_CAST(CAST({sign} * {mag} AS DECIMAL(38,0)) / 100 AS {out}) END)")


def pct_sql(n: str, d: str) -> str:
    return ratio_sql(n, d, 100, "DECIMAL(12,2)")
