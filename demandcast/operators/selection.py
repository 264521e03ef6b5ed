"""Time split and choice of the series to forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.features import warmup_rows
from demandcast.operators.ranking import top_k
from demandcast.spec import DEFAULT_SPEC, KEYS, ForecastSpec


def validation_cutoff(weekly: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> date | None:
    """First validation week: ``validation_weeks`` before the latest week of the modelling table.

    It comes from the repaired weekly rows, without building any feature: a
    series reaches the modelling table with its latest week as soon as it has
    more rows than the warm-up takes.
    """
    series = weekly.groupBy(*KEYS).agg(F.count("*").alias("weeks"), F.max("week_start").alias("last_week"))
    last = series.where(F.col("weeks") > warmup_rows(spec)).agg(F.max("last_week")).first()[0]
    return None if last is None else last - timedelta(days=7 * spec.validation_weeks)


def split_by_time(features: DataFrame, cutoff: date | None) -> DataFrame:
    """Add is_validation = week_start on or after the cutoff; never random, never by series."""
    if cutoff is None:
        return features.withColumn("is_validation", F.lit(False))
    return features.withColumn("is_validation", F.col("week_start") >= F.lit(cutoff))


def recent_pair_totals(features: DataFrame, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Quantity per series over feature rows whose week starts in the recent months (or in ``recent_weeks``)."""
    if spec.recent_weeks is None:
        recent = features.where(F.month("week_start") >= spec.recent_from_month)
    else:
        recent = features.where(F.col("week_start").between(*[F.lit(day) for day in spec.recent_weeks]))
    return recent.groupBy(*KEYS).agg(F.sum("qty").alias("recent_qty"))


def top_recent_pairs(features: DataFrame, spec: ForecastSpec = DEFAULT_SPEC, materialize=None) -> DataFrame:
    """The ``pair_limit`` best-selling series of the recent months, ranked 1, 2, 3 ...

    Ties are broken by store_id, then product_id, ascending as text.
    ``materialize`` writes the per-series totals once when more series than
    the limit exist, since the exact threshold search reads them repeatedly.
    """
    totals = recent_pair_totals(features, spec)
    return top_k(totals, "recent_qty", KEYS, spec.pair_limit, materialize=materialize).select(*KEYS, "recent_qty", "rank")
