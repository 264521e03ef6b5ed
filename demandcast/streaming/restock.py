"""Alerts for pairs that outsell their weekly forecast, kept current from a stream of sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators import panel
from demandcast.sources.tables import SalesTables
from demandcast.spec import DEFAULT_SPEC, KEYS, ForecastSpec
from demandcast.streaming.store import VersionedTable, WeeklyDeltaStore

ALERT_SCHEMA = "week int, store_id bigint, product_id bigint, forecast bigint, sold double"

# Sums of doubles may exceed a whole number by rounding alone.
TOLERANCE = 0.000001


def current_alerts(sold: DataFrame, steps: DataFrame) -> DataFrame:
    """Forecast rows that ``sold`` exceeds; a NaN sum raises no alert."""
    both = steps.join(sold.select("week_start", *KEYS, "qty"), ["week_start", *KEYS])
    over = ~F.isnan("qty") & (F.col("qty") > F.col("quantity") + TOLERANCE)
    return both.where(over).select(
        F.weekofyear("week_start").alias("week"),
        *[F.col(key).cast("long").alias(key) for key in KEYS],
        F.col("quantity").alias("forecast"),
        F.col("qty").alias("sold"),
    )


def follow_sales(stream: DataFrame, dims: SalesTables, steps: DataFrame, store: WeeklyDeltaStore, alerts: VersionedTable,
                 checkpoint: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Add arriving lines to the weekly sums and write the alerts anew after each micro-batch.

    ``steps`` are the forecast's rows.  Late lines and returns change their
    old week, so an alert can appear late or be withdrawn.  A micro-batch that
    runs again after a stop counts once, as its sums are stored under its
    number; the alerts always follow from all stored sums.
    """
    weeks = (spec.horizon[0], spec.horizon[-1])

    def take_in(batch: DataFrame, number: int) -> None:
        lines = SalesTables(batch, dims.stores, dims.products)
        store.write_deltas(panel.weekly_sales(lines, weeks=weeks).withColumn("batch", F.lit(f"{number:012d}")))
        alerts.commit(current_alerts(store.merged(), steps), [])

    query = stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    found = alerts.read(ALERT_SCHEMA)
    return stream.sparkSession.createDataFrame([], ALERT_SCHEMA) if found is None else found
