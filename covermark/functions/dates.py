"""Calendar expressions.

All stored times are UTC wall-clock ``timestamp_ntz`` values, so none of these
depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_timestamp(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from ISO text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def as_date(value: str | _dt.date) -> Column:
    """A ``date`` literal from ISO text or a date."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def midnights_crossed(start: Column, end: Column) -> Column:
    """Calendar days from ``start`` to ``end``: midnights crossed, not 24-hour spans.

    Negative when ``end`` precedes ``start``; NULL when either is NULL.
    """
    return F.datediff(F.to_date(end), F.to_date(start))


def local_time(utc_ts: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` of a UTC ``timestamp_ntz``, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_ts)


def days_in_year(day: Column) -> Column:
    """366 for a date in a leap year, else 365."""
    return F.dayofyear(F.make_date(F.year(day), F.lit(12), F.lit(31)))


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")


def quarter_end(day: Column) -> Column:
    """Last day of the calendar quarter of ``day``."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def month_label(day: Column) -> Column:
    """Month label such as ``'2024 - 03'``."""
    return F.date_format(day, "yyyy - MM")
