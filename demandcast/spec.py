"""Parameters shared by every job: business dates, windows, limits and model settings.

All of them are plain values on a frozen dataclass so a job can be rerun with
different dates or limits without touching code.  The defaults describe the
2022 point-of-sale feed and the January 2023 forecast.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, timedelta

# Key columns of a weekly series.
KEYS = ("store_id", "product_id")

# The 13 model features, in the fixed order the model reads them.
FEATURES = (
    "day_of_month",
    "day_of_week",
    "week_of_year",
    "month",
    "lag_1",
    "lag_2",
    "lag_4",
    "roll_mean_4",
    "roll_std_4",
    "roll_min_4",
    "roll_max_4",
    "has_holiday",
    "price_lag_1",
)

# Columns of the modelling table, in order.
FEATURE_TABLE_COLUMNS = (
    "week_start",
    "store_id",
    "product_id",
    "qty",
    "net_value",
    "unit_price",
    "price_lag_1",
    "day_of_month",
    "day_of_week",
    "week_of_year",
    "month",
    "lag_1",
    "lag_2",
    "lag_4",
    "roll_mean_4",
    "roll_std_4",
    "roll_min_4",
    "roll_max_4",
    "has_holiday",
)

# Public holidays of 2022 used for the holiday-week flag.
HOLIDAYS_2022 = (
    date(2022, 4, 21),
    date(2022, 9, 7),
    date(2022, 10, 12),
    date(2022, 11, 2),
    date(2022, 11, 15),
)


@dataclass(frozen=True)
class ModelSettings:
    """Boosted-tree settings; ranges describe the parameter search space."""

    max_trees: int = 2000
    patience: int = 100
    seed: int = 42
    trials: int = 50
    learning_rate: tuple[float, float] = (0.01, 0.05)
    num_leaves: tuple[int, int] = (10, 40)
    subsample: tuple[float, float] = (0.6, 0.9)
    colsample_bytree: tuple[float, float] = (0.6, 0.9)
    reg_alpha: tuple[float, float] = (0.0, 1.0)
    reg_lambda: tuple[float, float] = (0.0, 1.0)
    # Not read any more: fits end by themselves as soon as the patience rule is met.
    first_chunk: int = 150
    # Parameter-search trials grown side by side, which share every pass over the rows.
    parallelism: int = 50
    # The least number of partitions of the training rows; large tables get more.
    partitions: int = 4


@dataclass(frozen=True)
class ForecastSpec:
    """Dates, windows and limits of the training and forecast jobs."""

    outlier_week: date = date(2022, 9, 5)
    holidays: tuple[date, ...] = HOLIDAYS_2022
    lags: tuple[int, ...] = (1, 2, 4)
    rolling_size: int = 4
    validation_weeks: int = 4
    recent_from_month: int = 10
    # First and last day of the weeks that rank the pairs; None: the months from recent_from_month on.
    recent_weeks: tuple[date, date] | None = None
    pair_limit: int = 300_000
    seed_after: date = date(2022, 11, 28)
    horizon_start: date = date(2023, 1, 2)
    horizon_weeks: int = 5
    model: ModelSettings = field(default_factory=ModelSettings)

    @property
    def donor_week(self) -> date:
        """The week whose rows replace the outlier week."""
        return self.outlier_week - timedelta(days=7)

    @property
    def horizon(self) -> tuple[date, ...]:
        """Mondays of the forecast weeks."""
        return tuple(self.horizon_start + timedelta(days=7 * i) for i in range(self.horizon_weeks))

    def with_model(self, **changes) -> ForecastSpec:
        return replace(self, model=replace(self.model, **changes))


DEFAULT_SPEC = ForecastSpec()
