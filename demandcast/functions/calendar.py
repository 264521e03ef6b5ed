"""Calendar expressions on Monday-based weeks; all built-in, so they stay in codegen."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(ts: Column) -> Column:
    """Monday on or before the calendar date of a date or zone-free timestamp.

    ``trunc`` on the date avoids ``date_trunc``, which would turn a zone-free
    timestamp into a session-zone one.
    """
    return F.trunc(F.to_date(ts), "week")


def iso_weekday(d: Column) -> Column:
    """ISO weekday, Monday = 1 (``dayofweek`` would give Monday = 2)."""
    return (F.weekday(d) + 1).cast("int")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number; the week-year is not reported."""
    return F.weekofyear(d).cast("int")


def day_of_month(d: Column) -> Column:
    return F.dayofmonth(d).cast("int")


def month(d: Column) -> Column:
    return F.month(d).cast("int")


def holiday_in_week(week: Column, holidays: Iterable[date]) -> Column:
    """True when some holiday h satisfies week <= h <= week + 6 days."""
    end = F.date_add(week, 6)
    conditions = [(F.lit(h) >= week) & (F.lit(h) <= end) for h in holidays]
    if not conditions:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, conditions), F.lit(False))


def calendar_columns(week: Column) -> dict[str, Column]:
    """The four calendar features of a week start."""
    return {
        "day_of_month": day_of_month(week),
        "day_of_week": iso_weekday(week),
        "week_of_year": iso_week(week),
        "month": month(week),
    }
