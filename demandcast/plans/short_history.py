"""Forecast for store-product pairs with too few weeks of sales for the model.

Such pairs sell seldom, so two things are estimated: how much a pair sells in
a week with sales, and what part of that it sells per week on average.  The
first joins the pair's own weeks with those of its product in other stores
and of its store's other products.  The second is measured on pairs that were
as new, and as long without a sale, at earlier cutoffs of the same history.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators.joins import bounded_broadcast
from demandcast.plans.inputs import open_tables, repaired_panel, stage
from demandcast.spec import DEFAULT_SPEC, KEYS, ForecastSpec

MOST_WEEKS = 4  # pairs with more weekly rows are in the modelling table
ACTIVE_WEEKS = 13  # pairs without a sale for longer are not forecast
REPLAYS = 4  # earlier cutoffs, one horizon apart, that the selling rates are measured at
TYPICAL_WEIGHT = 1.0  # weight of the typical quantity, in weeks of the pair's own sales
RATE_WEIGHT = 50.0  # weight of the overall selling rate, in pairs


def pair_levels(weekly: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Per cutoff, each short pair's ``rows``, ``idle`` weeks since its last row and usual quantity ``level``.

    Levels are means of log quantities, which single bulk orders hardly move.
    """
    cutoffs = [spec.horizon_start - timedelta(weeks=spec.horizon_weeks * i) for i in range(REPLAYS + 1)]
    sold = (F.col("qty") > 0) & (F.col("qty") < math.inf)  # NaN compares as larger than infinity
    rows = weekly.select(*KEYS, "week_start", F.when(sold, F.ln("qty")).alias("log_qty"),
                         F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff")).where("week_start < cutoff")
    pairs = rows.groupBy("cutoff", *KEYS).agg(
        F.count("*").alias("rows"), F.max("week_start").alias("last_week"),
        F.count("log_qty").alias("n"), F.coalesce(F.sum("log_qty"), F.lit(0.0)).alias("total"),
    )
    products = pairs.groupBy("cutoff", "product_id").agg(F.sum("n").alias("product_n"), F.sum("total").alias("product_total"))
    overall = products.groupBy("cutoff").agg(F.try_divide(F.sum("product_total"), F.sum("product_n")).alias("overall"))
    pairs = pairs.join(bounded_broadcast(products), ["cutoff", "product_id"]).join(F.broadcast(overall), "cutoff")
    # What the product sells in other stores; everything's mean where no other store has it.
    elsewhere = F.try_divide(F.col("product_total") - F.col("total"), F.col("product_n") - F.col("n"))
    pairs = pairs.withColumn("product_level", F.coalesce(elsewhere, "overall", F.lit(0.0)))
    pairs = stage(weekly.sparkSession, pairs.withColumn("excess", F.col("total") - F.col("n") * F.col("product_level")))
    stores = pairs.groupBy("cutoff", "store_id").agg(F.sum("n").alias("store_n"), F.sum("excess").alias("store_excess"))
    short = pairs.where((F.col("rows") <= MOST_WEEKS) & (F.datediff("cutoff", "last_week") <= 7 * ACTIVE_WEEKS))
    short = short.join(bounded_broadcast(stores), ["cutoff", "store_id"])
    store_effect = F.try_divide(F.col("store_excess") - F.col("excess"), F.col("store_n") - F.col("n"))
    typical = F.col("product_level") + F.coalesce(store_effect, F.lit(0.0))
    level = F.exp((F.col("total") + TYPICAL_WEIGHT * typical) / (F.col("n") + TYPICAL_WEIGHT))
    return short.select("cutoff", *KEYS, "rows", (F.datediff("cutoff", "last_week") / 7).cast("int").alias("idle"), level.alias("level"))


def selling_rates(levels: DataFrame, weekly: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Part of its level that a pair sells per week, by its number of rows and weeks without a sale."""
    past = levels.where(F.col("cutoff") < F.lit(spec.horizon_start))
    finite = weekly.where(F.abs("qty") < math.inf).select(*KEYS, "week_start", "qty")
    weeks = F.sequence(F.lit(0), F.lit(spec.horizon_weeks - 1))
    replayed = past.select("*", F.explode(F.transform(weeks, lambda i: F.date_add("cutoff", 7 * i))).alias("week_start"))
    sales = replayed.join(finite, [*KEYS, "week_start"], "left").groupBy("rows", "idle").agg(
        F.coalesce(F.sum("qty"), F.lit(0.0)).alias("sold"), F.sum("level").alias("expected"), F.count("*").alias("weeks")
    )
    sales = stage(weekly.sparkSession, sales)
    total = sales.agg((F.sum("sold") / F.sum("expected")).alias("rate"), (F.sum("expected") / F.sum("weeks")).alias("mean_level"))
    weight = RATE_WEIGHT * spec.horizon_weeks * F.col("mean_level")
    rate = (F.col("sold") + weight * F.col("rate")) / (F.col("expected") + weight)
    return sales.join(F.broadcast(total)).select("rows", "idle", F.greatest(rate, F.lit(0.0)).alias("rate"), "mean_level")


def short_history_forecast(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean weekly quantity, in each forecast week, of the pairs that the modelling table leaves out.

    A pair in a situation that no earlier cutoff has seen gets the rate of all
    pairs; without any earlier pair it is taken to sell its level every week.
    """
    weekly = stage(spark, repaired_panel(open_tables(spark, data_dir), spec))
    levels = stage(spark, pair_levels(weekly, spec))
    rates = stage(spark, selling_rates(levels, weekly, spec))
    overall = rates.agg(F.avg("rate").alias("overall_rate"))
    now = levels.where(F.col("cutoff") == F.lit(spec.horizon_start))
    served = now.join(F.broadcast(rates), ["rows", "idle"], "left").join(F.broadcast(overall))
    expected = F.col("level") * F.coalesce("rate", "overall_rate", F.lit(1.0))
    week = F.explode(F.array(*map(F.lit, spec.horizon))).alias("week_start")
    return served.select(week, *KEYS, expected.alias("expected_qty")).select(
        F.weekofyear("week_start").alias("week"), *KEYS, "expected_qty"
    )
