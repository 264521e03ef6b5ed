"""Recursive multi-week forecast over per-series array state.

Each selected series carries its recent quantities as an array.  A forecast
step reads lags and rolling statistics from the tail of that array, scores
the row and appends the rounded forecast, so the next step sees it as its
lag.  Steps are plain projections of the same rows: no shuffle, no join and
no window is added per step, and the plan grows linearly with the horizon.

Two serving modes exist.  ``as_written`` builds forecast-time features the
way the established forecast rules do: history from the seed rows (recent
feature rows), one carried price for every series, day_of_month and
day_of_week left at 0 and no holiday flag.  ``consistent`` builds them the
way training does: history from each series' last weekly rows, its own last
unit price, and real calendar values and holiday flags.
"""

from __future__ import annotations

from collections.abc import Callable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import holiday_in_week
from demandcast.functions.numeric import round_units, to_units
from demandcast.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from demandcast.operators.timeline import last_rows
from demandcast.spec import DEFAULT_SPEC, FEATURES, KEYS, ForecastSpec

AS_WRITTEN = "as_written"
CONSISTENT = "consistent"
SERVING_MODES = (AS_WRITTEN, CONSISTENT)

SERVING_COLUMNS = (
    "store_id",
    "product_id",
    "week_start",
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

FORECAST_COLUMNS = ("week", "store_id", "product_id", "quantity")


def history_features(hist: Column, size: int = 4) -> dict[str, Column]:
    """Lags and rolling statistics of a quantity array whose last entry is the latest week.

    A missing lag is 0; the rolling statistics are 0 unless ``size`` values exist.
    """
    n = F.size(hist)

    def lag(k: int) -> Column:
        return F.coalesce(F.try_element_at(hist, F.lit(-k)), F.lit(0.0))

    tail = F.slice(hist, F.greatest(n - size + 1, F.lit(1)), size)
    full = n >= size
    mean = F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(size))
    var = F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / F.lit(float(size - 1))
    zero = F.lit(0.0)
    return {
        "lag_1": lag(1),
        "lag_2": lag(2),
        "lag_4": lag(4),
        f"roll_mean_{size}": F.when(full, mean).otherwise(zero),
        f"roll_std_{size}": F.when(full, F.sqrt(var)).otherwise(zero),
        f"roll_min_{size}": F.when(full, F.array_min(tail)).otherwise(zero),
        f"roll_max_{size}": F.when(full, F.array_max(tail)).otherwise(zero),
    }


def step_features(hist: Column, price: Column, week, mode: str, spec: ForecastSpec = DEFAULT_SPEC,
                  literal: bool = True) -> dict[str, Column]:
    """The 13 model features of one horizon week, in model order.

    ``week`` is a date, or a date Column when ``literal`` is false.
    """
    if mode not in SERVING_MODES:
        raise ValueError(f"unknown serving mode {mode!r}; use one of {SERVING_MODES}")
    w = F.lit(week) if literal else week
    hist_cols = history_features(hist, spec.rolling_size)
    if mode == AS_WRITTEN:
        dom, dow, holiday = F.lit(0), F.lit(0), F.lit(False)
    else:
        dom, dow = F.dayofmonth(w).cast("int"), (F.weekday(w) + 1).cast("int")
        holiday = holiday_in_week(w, spec.holidays)
    cols = {
        "day_of_month": dom.cast("int"),
        "day_of_week": dow.cast("int"),
        "week_of_year": F.weekofyear(w).cast("int"),
        "month": F.month(w).cast("int"),
        **hist_cols,
        "has_holiday": holiday,
        "price_lag_1": F.coalesce(price.cast("double"), F.lit(0.0)),
    }
    return {name: cols[name] for name in FEATURES}


def histories_as_written(seeds: DataFrame, pairs: DataFrame, carried_price: float,
                         broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per selected pair: its seed quantities in week order and the one carried price.

    The pair list is bounded by the pair limit; broadcasting it filters the
    seeds of all series without a shuffle, and only selected seeds are grouped.
    """
    selected = bounded_broadcast(pairs.select(*KEYS), broadcast_rows)
    mine = seeds.join(selected, list(KEYS), "left_semi")
    grouped = mine.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("week_start", "qty"))).alias("_s"))
    return pairs.select(*KEYS).join(grouped, list(KEYS), "left").select(
        *KEYS,
        F.coalesce(F.transform("_s", lambda s: s["qty"]), F.array().cast("array<double>")).alias("hist"),
        F.lit(float(carried_price)).alias("price"),
    )


def histories_consistent(weekly_priced: DataFrame, pairs: DataFrame, spec: ForecastSpec = DEFAULT_SPEC,
                         broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per selected pair: qty of its last weekly rows before the horizon and its last unit price."""
    last = last_rows(weekly_priced, pairs, spec.horizon_start, spec.rolling_size, broadcast_rows)
    return pairs.select(*KEYS).join(last, list(KEYS), "left").select(
        *KEYS,
        F.coalesce(F.transform("last", lambda s: s["qty"]), F.array().cast("array<double>")).alias("hist"),
        F.col("latest.unit_price").alias("price"),
    )


def serving_features(histories: DataFrame, mode: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """The first horizon week's features per selected pair."""
    week = spec.horizon_start
    feats = step_features(F.col("hist"), F.col("price"), week, mode, spec)
    return histories.select(*KEYS, F.lit(week).alias("week_start"), *[c.alias(n) for n, c in feats.items()]).select(
        *SERVING_COLUMNS
    )


class FixedFormula:
    """A fixed linear forecast used to test the recursion with exact answers.

    score = max(0.5 lag_1 + 0.25 lag_2 + 0.25 roll_mean_4 + 0.01, 0) in units;
    the 0.01 keeps results away from rounding ties.
    """

    def quantity(self, feats: dict[str, Column]) -> Column:
        s = F.lit(0.5) * feats["lag_1"] + F.lit(0.25) * feats["lag_2"] + F.lit(0.25) * feats["roll_mean_4"] + F.lit(0.01)
        return round_units(F.greatest(s, F.lit(0.0)))

    def score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_quantity", self.quantity({c: F.col(c) for c in FEATURES}))


class LogScaleModel:
    """A fitted model whose ``transform`` reads the 13 named features and writes a log-scale prediction.

    quantity = max(expm1(p) rounded half to even, 0).
    """

    def __init__(self, model, prediction_col: str = "prediction"):
        self.model = model
        self.prediction_col = prediction_col

    def score(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(df)
        out = out.withColumn("_quantity", to_units(F.col(self.prediction_col)))
        return out.drop(self.prediction_col, "features")


def _folded_steps(histories: DataFrame, scorer, mode: str, spec: ForecastSpec) -> DataFrame:
    """The whole recursion as one ``aggregate`` over the horizon weeks, for expression scorers.

    The accumulator carries the history and the forecasts; each fold step
    derives the features from the history, scores them and appends the
    result.  It is a single projection per row, with no write between steps.
    """
    weeks = F.array(*[F.lit(w) for w in spec.horizon])
    init = F.struct(
        F.col("hist").cast("array<double>").alias("hist"),
        F.array().cast("array<long>").alias("forecast"),
    )
    price = F.col("price")

    def step(acc: Column, week: Column) -> Column:
        feats = step_features(acc["hist"], price, week, mode, spec, literal=False)
        q = scorer.quantity(feats)
        return F.struct(
            F.concat(acc["hist"], F.array(q.cast("double"))).alias("hist"),
            F.concat(acc["forecast"], F.array(q)).alias("forecast"),
        )

    folded = histories.select(*KEYS, F.aggregate(weeks, init, step)["forecast"].alias("forecast"))
    exploded = folded.select(*KEYS, F.posexplode("forecast").alias("_i", "quantity"))
    return exploded.select(
        *KEYS,
        (F.col("_i") + 1).cast("int").alias("step"),
        F.date_add(F.lit(spec.horizon_start), (F.col("_i") * 7).cast("int")).alias("week_start"),
        F.col("quantity").cast("long").alias("quantity"),
    )


def checkpoint_step(state: DataFrame, step: int) -> DataFrame:
    """Write the recursion state after a step and continue from the written copy."""
    return state.checkpoint(eager=True)


def forecast_steps(histories: DataFrame, scorer, mode: str, spec: ForecastSpec = DEFAULT_SPEC,
                   on_step: Callable[[DataFrame, int], DataFrame] | None = None) -> DataFrame:
    """Forecast every horizon week per pair, feeding each forecast back as history.

    ``histories`` holds store_id, product_id, hist (quantities, oldest first)
    and price.  Returns one row per pair and step with the keys as given,
    step (1 = first horizon week), week_start and quantity.

    ``on_step`` runs on the state after every step; by default it writes the
    state to the checkpoint folder.  The state holds one row per selected
    pair (bounded by the pair limit), and the write keeps each step's plan
    small: without it the optimizer would inline every earlier step's
    history expressions into the next one.
    """
    if on_step is None and hasattr(scorer, "quantity"):
        return _folded_steps(histories, scorer, mode, spec)
    if on_step is None:
        on_step = checkpoint_step
    state = histories.select(*KEYS, F.col("hist").cast("array<double>").alias("hist"), "price",
                             F.array().cast("array<long>").alias("forecast"))
    for i, week in enumerate(spec.horizon):
        feats = step_features(F.col("hist"), F.col("price"), week, mode, spec)
        scored = scorer.score(state.select(*KEYS, "hist", "price", "forecast", *[c.alias(n) for n, c in feats.items()]))
        state = scored.select(
            *KEYS,
            F.concat("hist", F.array(F.col("_quantity").cast("double"))).alias("hist"),
            "price",
            F.concat("forecast", F.array(F.col("_quantity"))).alias("forecast"),
        )
        state = on_step(state, i)
    exploded = state.select(*KEYS, F.posexplode("forecast").alias("_i", "quantity"))
    return exploded.select(
        *KEYS,
        (F.col("_i") + 1).cast("int").alias("step"),
        F.date_add(F.lit(spec.horizon_start), (F.col("_i") * 7).cast("int")).alias("week_start"),
        F.col("quantity").cast("long").alias("quantity"),
    )


def delivery_format(steps: DataFrame) -> DataFrame:
    """Delivery columns: ISO week (no year), keys as long, quantity.

    Under ANSI evaluation a key that is not a whole number in long range
    makes the job fail rather than write a null.
    """
    return steps.select(
        F.weekofyear("week_start").cast("int").alias("week"),
        F.col("store_id").cast("long").alias("store_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("quantity").cast("long").alias("quantity"),
    )


def recursive_forecast(histories: DataFrame, scorer, mode: str, spec: ForecastSpec = DEFAULT_SPEC,
                       on_step: Callable[[DataFrame, int], DataFrame] | None = None) -> DataFrame:
    """The recursive forecast in delivery format."""
    return delivery_format(forecast_steps(histories, scorer, mode, spec, on_step))
