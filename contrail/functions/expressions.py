"""Column expressions shared by the operators.

Two rounding rules are in use and must not be mixed up:

* KPI tables round ``rint(x * 100) / 100`` in double arithmetic, half to even, and
  never return ``-0.0``.
* The analysis questions round the exact decimal value to 2 places, halves away from
  zero, and return a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A stored NaN becomes NULL; every other value is kept."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def zero_if_missing(c: str | Column) -> Column:
    """NULL and NaN count as 0.0 (for sums that treat missing minutes as none)."""
    return F.coalesce(F.nanvl(col_(c), F.lit(0.0)), F.lit(0.0))


def is_positive(c: str | Column) -> Column:
    """``c > 0`` where NaN is never positive (Spark orders NaN above every number)."""
    c = col_(c)
    return (c > 0) & ~F.isnan(c)


def at_most(c: str | Column, bound: float) -> Column:
    """``c <= bound``; NULL and NaN are false."""
    c = col_(c)
    return F.coalesce((c <= bound) & ~F.isnan(c), F.lit(False))


def not_cancelled(cancelled: str | Column = "cancelled") -> Column:
    """KPI-layer test for a flight that operated: ``cancelled`` is not 1; NULL passes."""
    return ~col_(cancelled).eqNullSafe(1)


def round_half_even_2(x: Column) -> Column:
    """``rint(x * 100) / 100`` in double arithmetic; ``-0.0`` becomes ``0.0``."""
    r = F.rint(x * 100.0) / 100.0
    return F.when(r == 0.0, F.lit(0.0)).otherwise(r)


def kpi_ratio(num: Column, den: Column, percent: bool = False) -> Column:
    """KPI ratio: ``num / den`` (times 100 for a percentage), rounded half to even to 2
    places; 0.0 when ``den`` is 0 or NULL."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    if percent:
        q = q * 100.0
    return F.coalesce(round_half_even_2(q), F.lit(0.0))


def kpi_ratio_or_null(num: Column, den: Column, percent: bool = False) -> Column:
    """As :func:`kpi_ratio` but NULL when ``den`` is 0."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    if percent:
        q = q * 100.0
    return round_half_even_2(q)


def exact_pct_half_up(num: str, den: str) -> Column:
    """``100 * num / den`` for integer counts, rounded exactly to 2 decimals with halves
    away from zero, as a double. NULL when ``den`` is NULL or 0.

    ``num`` and ``den`` are SQL expressions over integer columns. With t = 10000 * |num|,
    the rounded value times 100 is (2t + den) div (2 den), computed in 64-bit integers,
    so no floating-point tie can go the wrong way.
    """
    n, d = f"CAST(({num}) AS BIGINT)", f"CAST(({den}) AS BIGINT)"
    return F.expr(
        f"CASE WHEN {d} IS NULL OR {d} = 0 THEN CAST(NULL AS DOUBLE) "
        f"ELSE CAST(CASE WHEN {n} < 0 THEN -1 ELSE 1 END "
        f"* ((abs({n}) * 20000 + {d}) div ({d} * 2)) AS DOUBLE) / 100 END")


def round_decimal_half_up(x: Column, places: int = 2) -> Column:
    """Round a decimal (or a value cast to ``decimal(38,10)``) to ``places`` with halves
    away from zero, then return a double."""
    return F.round(x.cast("decimal(38,10)"), places).cast("double")


def row_sum_zero_filled(cols: list[str]) -> Column:
    """Sum of several columns, NULL and NaN as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + zero_if_missing(c)
    return total


def safe_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The date of (year, month, day); NULL when no such date exists (2015-02-29)."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(col_(year), col_(month), col_(day), zero, zero,
                                    zero).cast("date")


def flight_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The calendar date of (year, month, day); NULL for an impossible date."""
    return safe_date(year, month, day)


def month_start(year: str | Column = "year", month: str | Column = "month") -> Column:
    """First day of the month of (year, month); NULL for an impossible month."""
    return safe_date(year, month, F.lit(1))
