"""Column expressions shared by the operators (calendar, price, label, metrics)."""

from demandcast.functions.calendar import (
    calendar_columns,
    day_of_month,
    holiday_in_week,
    iso_week,
    iso_weekday,
    month,
    week_start,
)
from demandcast.functions.numeric import (
    floor_zero,
    log_label,
    round_units,
    to_units,
    unit_prediction,
    unit_price,
    wmape,
)

__all__ = [
    "calendar_columns",
    "day_of_month",
    "floor_zero",
    "holiday_in_week",
    "iso_week",
    "iso_weekday",
    "log_label",
    "month",
    "round_units",
    "to_units",
    "unit_prediction",
    "unit_price",
    "week_start",
    "wmape",
]
