"""Weekly store-product panel: rollup of sale lines and repair of the outlier week."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import week_start
from demandcast.operators.enrich import fanout_factor, not_null_rule, repeated_keys
from demandcast.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from demandcast.sources.tables import SalesTables

WEEKLY_COLUMNS = ("week_start", "store_id", "product_id", "qty", "net_value")


def rollup_weekly(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum quantity and net value of cleaned lines per Monday-based week, store and product.

    ``by`` adds grouping columns in front, such as a load-batch id.
    """
    return lines.groupBy(
        *[F.col(c) for c in by],
        week_start(F.col("transaction_ts")).alias("week_start"),
        F.col("store_id"),
        F.col("product_id"),
    ).agg(F.sum("quantity").alias("qty"), F.sum("net_value").alias("net_value"))


def weekly_sales(tables: SalesTables, broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 weeks: tuple[date, date] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Weekly sums of the cleaned, enriched lines, aggregated before any join.

    Sale lines are rolled up first (map-side partial aggregation collapses
    hot stores and products before the shuffle); the dimension fan-out is
    then applied to the much smaller weekly rows by multiplying each sum by
    the number of store rows and product rows storing its keys, which equals
    summing every fanned-out line.  Only keys stored more than once are
    joined, a small table that broadcasts whatever the dimension sizes.

    ``weeks`` = (first, last) restricts the rollup to those week starts with
    a range filter on the raw sale time, which reaches the Parquet scan.
    ``by`` keeps extra columns of the sale lines as leading grouping keys.
    """
    raw = tables.transactions.where(not_null_rule())
    if weeks is not None:
        first, last = weeks
        raw = raw.where(
            (F.col("transaction_date") >= F.lit(datetime.combine(first, time())))
            & (F.col("transaction_date") < F.lit(datetime.combine(last + timedelta(days=7), time())))
        )
    lines = raw.select(
        *[F.col(c) for c in by],
        F.col("transaction_date").cast("timestamp_ntz").alias("transaction_ts"),
        F.col("internal_store_id").alias("store_id"),
        F.col("internal_product_id").alias("product_id"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("net_value").cast("double").alias("net_value"),
    )
    weekly = rollup_weekly(lines, by)
    stores = bounded_broadcast(repeated_keys(tables.stores, "pdv", "_store"), broadcast_rows)
    products = bounded_broadcast(repeated_keys(tables.products, "produto", "_product"), broadcast_rows)
    weekly = weekly.join(stores, F.col("store_id") == F.col("_store"), "left").join(
        products, F.col("product_id") == F.col("_product"), "left"
    )
    factor = fanout_factor()
    return weekly.select(
        *by,
        "week_start",
        "store_id",
        "product_id",
        F.when(factor == 1, F.col("qty")).otherwise(F.col("qty") * factor).alias("qty"),
        F.when(factor == 1, F.col("net_value")).otherwise(F.col("net_value") * factor).alias("net_value"),
    )


def repair_outlier_week(weekly: DataFrame, outlier_week: date, donor_week: date) -> DataFrame:
    """Replace the outlier week by a copy of the donor week, in one pass.

    Each row explodes into its own week, into nothing (outlier week rows) or
    into the donor week plus the outlier week (donor rows), so the input is
    read once and no union is needed.
    """
    week = F.col("week_start")
    targets = (
        F.when(week == F.lit(outlier_week), F.array().cast("array<date>"))
        .when(week == F.lit(donor_week), F.array(F.lit(donor_week), F.lit(outlier_week)))
        .otherwise(F.array(week))
    )
    return weekly.select(
        F.explode(targets).alias("week_start"), "store_id", "product_id", "qty", "net_value"
    )
