"""Date helpers: reporting parameters, day spines and hour-slot arithmetic.

Parameters such as the reporting date are plain Python values; helpers turn
them into literals so Catalyst folds them into the scan filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.policy import TEACHING_SLOTS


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


def next_week_monday(as_of) -> dt.date:
    """Monday of the (Monday-to-Sunday) week after the one holding ``as_of``."""
    d = as_date(as_of)
    return d + dt.timedelta(days=7 - d.weekday())


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def month_end(d: dt.date) -> dt.date:
    nxt = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clipping to the month's last day."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    first = dt.date(year, month + 1, 1)
    return min(d.replace(year=year, month=month + 1, day=1)
               + dt.timedelta(days=d.day - 1), month_end(first))


def days(start: dt.date, end: dt.date, weekdays_only: bool = False) -> list[dt.date]:
    """Every day from ``start`` to ``end``, both included; empty if reversed."""
    out = []
    d = start
    while d <= end:
        if not weekdays_only or d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def date_array(values: list[dt.date]) -> Column:
    """A literal array of dates, for exploding a bounded day spine per row."""
    return F.array(*[F.lit(v) for v in values]).cast("array<date>")


def slot_array() -> Column:
    """The teaching hour slots as a literal array<int>."""
    return F.array(*[F.lit(h) for h in TEACHING_SLOTS])


def is_weekday(col: Column) -> Column:
    """True Monday to Friday (``weekday`` is 0 for Monday)."""
    return F.weekday(col) < 5


def hour_of_day(ts) -> float:
    """Hour of the day as a decimal number: 12:30 is 12.5."""
    t = as_timestamp(ts)
    return t.hour + t.minute / 60 + t.second / 3600
