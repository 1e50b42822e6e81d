"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude a decimal(10,2) money column holds.
MONEY_LIMIT = "99999999.99"


def key(col: str | Column) -> Column:
    """A part, vendor or request key as compared: surrounding spaces dropped, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def blank_to_null(value):
    """Optional parameters count as absent when None or an empty string."""
    if value is None:
        return None
    return None if value == "" else value


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")


def weekly_rate(units: Column, first: Column, last: Column, places: int) -> Column:
    """Units per week over the span from first to last sale, inclusive.

    Computed in decimal arithmetic, so ``7 * units / days`` is exact to 18
    places before the single half-away-from-zero rounding to ``places``.
    Null when there are no sales.
    """
    days = (F.datediff(last, first) + F.lit(1)).cast("decimal(20,0)")
    seven_units = (units * F.lit(7)).cast("decimal(20,0)")
    return F.round(seven_units / days, places)


def money_from_double(col: Column) -> Column:
    """A request's float amount, as it is written in decimal, rounded once, half away from zero, to cents.

    Null for NaN, infinities and magnitudes decimal(38,18) cannot hold.
    """
    return F.round(col.try_cast("decimal(38,18)"), 2)


def within_money(col: Column) -> Column:
    """True when a decimal amount fits decimal(10,2)."""
    return F.abs(col) <= F.lit(MONEY_LIMIT).cast("decimal(10,2)")


def too_long(col: str, limit: int) -> Column:
    return F.coalesce(F.length(F.col(col)) > limit, F.lit(False))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next one."""
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt
