"""Calendar expressions: integer day keys and ISO calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar covers days from CALENDAR_START up to, but not including, CALENDAR_END.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` as an integer, e.g. 2024-06-01 -> 20240601."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_date_key(
    d: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> Column:
    """The calendar key of a date, NULL when the date is NULL or outside the calendar.

    Equivalent to looking the date up in the calendar dimension, without a join.
    """
    inside = (d >= F.lit(start)) & (d < F.lit(end))
    return F.when(inside, date_key(d))


def key_to_date(k: Column) -> Column:
    """Inverse of :func:`date_key`."""
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100).cast("int") % 100).cast("int"), (k % 100).cast("int")
    )


def key_year(k: Column) -> Column:
    return (k / 10000).cast("int")


def key_month(k: Column) -> Column:
    return ((k / 100).cast("int") % 100).cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday = 1 ... Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")
