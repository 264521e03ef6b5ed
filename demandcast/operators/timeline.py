"""Forecast inputs: seed history, the future grid, the timeline and keyed updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import iso_week
from demandcast.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from demandcast.spec import DEFAULT_SPEC, KEYS, ForecastSpec

TIMELINE_COLUMNS = ("store_id", "product_id", "week_start", "qty", "price_lag_1", "is_future")


def seed_history(features: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Feature rows between the seed date and the horizon, for every series.

    seed_position ranks a series' seeds from the latest (1) backwards.
    """
    seeds = features.where(
        (F.col("week_start") > F.lit(spec.seed_after)) & (F.col("week_start") < F.lit(spec.horizon_start))
    )
    w = Window.partitionBy(*KEYS).orderBy(F.col("week_start").desc())
    return seeds.select(
        *KEYS, "week_start", "qty", "price_lag_1", F.row_number().over(w).cast("int").alias("seed_position")
    )


def future_grid(pairs: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per selected pair and horizon step, built per row with no join."""
    steps = F.sequence(F.lit(1), F.lit(spec.horizon_weeks))
    grid = pairs.select(*KEYS, F.explode(steps).alias("step"))
    week = F.date_add(F.lit(spec.horizon_start), (F.col("step") - 1) * 7)
    return grid.select(*KEYS, F.col("step").cast("int").alias("step"), week.alias("week_start")).withColumn(
        "week_of_year", iso_week(F.col("week_start"))
    )


def forecast_timeline(seeds: DataFrame, grid: DataFrame) -> DataFrame:
    """Seed rows (is_future false) stacked over the empty future rows (is_future true)."""
    past = seeds.select(*KEYS, "week_start", "qty", "price_lag_1", F.lit(False).alias("is_future"))
    future = grid.select(*KEYS, "week_start", F.lit(True).alias("is_future"))
    return past.unionByName(future, allowMissingColumns=True).select(*TIMELINE_COLUMNS)


def carried_price_as_written(seeds: DataFrame) -> float:
    """price_lag_1 of the last seed row in (week_start, store_id, product_id) order, or 0.

    One ``max_by`` aggregate, partial on every task; the single value is read
    back as a scalar.
    """
    value = seeds.agg(
        F.max_by("price_lag_1", F.struct("week_start", *KEYS)).alias("price"), F.count(F.lit(1)).alias("n")
    ).first()
    if value["n"] == 0 or value["price"] is None:
        return 0.0
    return float(value["price"])


def last_rows(weekly: DataFrame, pairs: DataFrame, before, n: int, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per selected pair, its weekly rows before ``before`` as an array sorted by week.

    The pair list is bounded by the pair limit, so the semi-join broadcasts
    it and filters the panel without shuffling it; only the selected series'
    rows are grouped.  ``last`` keeps the final ``n`` entries.
    """
    rows = weekly.where(F.col("week_start") < F.lit(before)).join(
        bounded_broadcast(pairs.select(*KEYS), broadcast_rows), list(KEYS), "left_semi"
    )
    grouped = rows.groupBy(*KEYS).agg(
        F.array_sort(F.collect_list(F.struct("week_start", "qty", "unit_price"))).alias("_rows")
    )
    size = F.size("_rows")
    return grouped.select(
        *KEYS,
        F.when(size > n, F.slice("_rows", size - n + 1, n)).otherwise(F.col("_rows")).alias("last"),
        F.element_at("_rows", -1).alias("latest"),
    )


def carried_price_per_series(weekly_priced: DataFrame, pairs: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Each selected pair's latest week before the horizon and its unit price."""
    last = last_rows(weekly_priced, pairs, spec.horizon_start, 1)
    return pairs.select(*KEYS).join(last, list(KEYS), "left").select(
        *KEYS, F.col("latest.week_start").alias("last_week"), F.col("latest.unit_price").alias("last_price")
    )


def keyed_update(timeline: DataFrame, updates: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Overwrite qty on timeline rows whose (week_start, store_id, product_id) has an update.

    Null update values and unknown keys change nothing; rows are never
    added or removed.  Updates are reduced to one per key first, so a
    repeated key cannot multiply timeline rows.
    """
    keys = ["week_start", *KEYS]
    upd = updates.groupBy(*keys).agg(F.first("qty", ignorenulls=True).alias("_new_qty"))
    joined = timeline.join(bounded_broadcast(upd, broadcast_rows), keys, "left")
    return joined.select(
        *KEYS,
        "week_start",
        F.coalesce(F.col("_new_qty"), F.col("qty")).alias("qty"),
        "price_lag_1",
        "is_future",
    )
