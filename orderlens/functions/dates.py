"""Calendar parts of timestamps, and range filters that reach the Parquet scan.

A predicate such as ``year(order_date) = 2024`` cannot be pushed into the
Parquet reader, while the equivalent range ``order_date >= 2024-01-01 AND
order_date < 2025-01-01`` can. Year filters are therefore written as ranges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def year_of(ts: Column | str) -> Column:
    return F.year(_c(ts))


def quarter_of(ts: Column | str) -> Column:
    return F.quarter(_c(ts))


def month_of(ts: Column | str) -> Column:
    return F.month(_c(ts))


def to_day(ts: Column | str) -> Column:
    """Drop the time of day."""
    return _c(ts).cast("date")


def after_day(ts: Column | str, day: str | dt.date) -> Column:
    """Strictly later than midnight of a calendar day given as ``YYYY-MM-DD``."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return _c(ts) > F.lit(dt.datetime(d.year, d.month, d.day))


def in_years(ts: Column | str, years: tuple[int, ...] | list[int]) -> Column:
    """Membership in a set of calendar years, written as timestamp ranges so it is pushed down."""
    c = _c(ts)
    cond = None
    for y in sorted(set(years)):
        r = (c >= F.lit(dt.datetime(y, 1, 1))) & (c < F.lit(dt.datetime(y + 1, 1, 1)))
        cond = r if cond is None else cond | r
    return cond if cond is not None else F.lit(False)


def on_calendar_day(ts: Column | str, month: int, day: int) -> Column:
    """Same month and day of month, in any year."""
    c = _c(ts)
    return (F.month(c) == month) & (F.dayofmonth(c) == day)
