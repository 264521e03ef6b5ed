"""Series features over the weekly panel: price, calendar, lags, rolling statistics, holidays.

A series is one (store_id, product_id) ordered by week_start.  Every window
shares one partitioning and order, so Spark evaluates all of them in a single
Window operator after a single shuffle by series key.  Lags count observed
rows, not calendar weeks: missing weeks are never filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import calendar_columns, holiday_in_week
from demandcast.functions.numeric import unit_price
from demandcast.spec import DEFAULT_SPEC, FEATURE_TABLE_COLUMNS, KEYS, ForecastSpec


def series_window(keys=KEYS) -> Window:
    return Window.partitionBy(*keys).orderBy("week_start")


def with_unit_price(weekly: DataFrame) -> DataFrame:
    """Add unit_price = net_value / qty, or net_value itself when qty <= 0."""
    return weekly.withColumn("unit_price", unit_price(F.col("net_value"), F.col("qty")))


def lag_columns(lags=(1, 2, 4), keys=KEYS) -> dict[str, Column]:
    w = series_window(keys)
    return {f"lag_{k}": F.lag("qty", k).over(w) for k in lags}


def rolling_columns(size: int = 4, keys=KEYS) -> dict[str, Column]:
    """Mean, sample deviation, min and max of the ``size`` previous rows.

    Partial windows give null, so each statistic is guarded by the count of
    values in the frame.
    """
    frame = series_window(keys).rowsBetween(-size, -1)
    full = F.count("qty").over(frame) == size
    return {
        f"roll_mean_{size}": F.when(full, F.avg("qty").over(frame)),
        f"roll_std_{size}": F.when(full, F.stddev_samp("qty").over(frame)),
        f"roll_min_{size}": F.when(full, F.min("qty").over(frame)),
        f"roll_max_{size}": F.when(full, F.max("qty").over(frame)),
    }


def quantity_lags(weekly: DataFrame, lags=(1, 2, 4)) -> DataFrame:
    return weekly.select(*KEYS, "week_start", "qty", *[c.alias(n) for n, c in lag_columns(lags).items()])


def rolling_stats(weekly: DataFrame, size: int = 4) -> DataFrame:
    return weekly.select(*KEYS, "week_start", *[c.alias(n) for n, c in rolling_columns(size).items()])


def price_lag(weekly: DataFrame) -> DataFrame:
    """Each row's previous observed unit price (null on a series' first row)."""
    priced = with_unit_price(weekly)
    return priced.select(
        *KEYS, "week_start", "unit_price", F.lag("unit_price", 1).over(series_window()).alias("price_lag_1")
    )


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls of ``column`` with its mean over all rows that have a value.

    The mean is one global aggregate (partial per task, one value at the end),
    read back as a scalar, so no row ever leaves its partition.
    """
    mean = df.agg(F.avg(column)).first()[0]
    if mean is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(float(mean))))


def calendar_table(weekly: DataFrame) -> DataFrame:
    weeks = weekly.select("week_start").distinct()
    return weeks.select("week_start", *[c.alias(n) for n, c in calendar_columns(F.col("week_start")).items()])


def holiday_table(weekly: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    weeks = weekly.select("week_start").distinct()
    return weeks.select("week_start", holiday_in_week(F.col("week_start"), spec.holidays).alias("has_holiday"))


def warmup_rows(spec: ForecastSpec = DEFAULT_SPEC) -> int:
    """First rows of each series that the modelling table leaves out."""
    return max(spec.rolling_size, *spec.lags)


def feature_table(repaired: DataFrame, spec: ForecastSpec = DEFAULT_SPEC, keep_warmup: bool = False) -> DataFrame:
    """The 19-column modelling table from repaired weekly rows.

    All features are computed over the whole series first; then each series'
    first ``rolling_size`` rows (the warm-up, whose lags or windows are
    incomplete) are dropped, so no kept value is null.  The table-wide mean
    fill of ``price_lag_1`` would only touch first rows, which are always
    dropped, so it is skipped here.
    """
    w = series_window()
    size = spec.rolling_size
    priced = with_unit_price(repaired)
    columns = {
        "price_lag_1": F.lag("unit_price", 1).over(w),
        **calendar_columns(F.col("week_start")),
        **lag_columns(spec.lags),
        **rolling_columns(size),
        "has_holiday": holiday_in_week(F.col("week_start"), spec.holidays),
    }
    full = priced.select(
        "week_start",
        *KEYS,
        "qty",
        "net_value",
        "unit_price",
        *[c.alias(n) for n, c in columns.items()],
        F.row_number().over(w).alias("_position"),
    )
    if not keep_warmup:
        full = full.where(F.col("_position") > warmup_rows(spec))
    names = [c for c in FEATURE_TABLE_COLUMNS if c in full.columns]
    extra = [c for c in full.columns if c not in names and c != "_position"]
    return full.select(*names, *extra)
