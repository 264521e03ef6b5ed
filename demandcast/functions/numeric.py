"""Numeric expressions: price rule, label transform, rounding and error measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_price(net_value: Column, qty: Column) -> Column:
    """Net value per unit; a zero or negative quantity divides by 1 instead."""
    return net_value / F.when(qty > 0, qty).otherwise(F.lit(1.0))


def floor_zero(c: Column) -> Column:
    """max(c, 0) that keeps null as null (``greatest`` alone would turn null into 0)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(c, F.lit(0.0)))


def log_label(qty: Column) -> Column:
    """Model label: ln(1 + max(qty, 0))."""
    return F.log1p(floor_zero(qty))


# Largest double below the range of a long.
MAX_UNITS = 9.2e18


def to_units(log_value: Column) -> Column:
    """Log-scale value back to whole units: expm1, then as ``round_units``."""
    return round_units(F.expm1(log_value))


def round_units(value: Column) -> Column:
    """A unit-scale value rounded half to even and floored at 0, as a long.

    NaN and values beyond a long have no unit count and give null.
    """
    # NaN compares as larger than any number.
    return F.when(value < MAX_UNITS, F.greatest(F.bround(value, 0), F.lit(0.0)).cast("long"))


def unit_prediction(log_value: Column) -> Column:
    """Unrounded non-negative prediction in units from a log-scale output."""
    return F.greatest(F.expm1(log_value), F.lit(0.0))


def wmape(actual: Column, predicted: Column) -> Column:
    """Aggregate: sum |y - p| / sum |y|, null when the denominator is 0."""
    return F.try_divide(F.sum(F.abs(actual - predicted)), F.sum(F.abs(actual)))
