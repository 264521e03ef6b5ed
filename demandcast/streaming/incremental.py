"""Daily incremental loads: merge each arrival day's weekly sums into stored tables.

A batch is every sale line with one ``reference_date`` (the day it reached
the feed).  Pending batches are rolled up in one pass grouped by batch, and
each batch's sums land in its own delta partition, so every batch is applied
exactly once however often the load is rerun.  Batch ids are ISO dates, so
their text order is their arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import panel as panel_ops
from demandcast.operators.features import feature_table
from demandcast.operators.joins import bounded_broadcast
from demandcast.plans.inputs import open_tables
from demandcast.session import run_dir
from demandcast.sources.tables import SalesTables
from demandcast.spec import DEFAULT_SPEC, FEATURE_TABLE_COLUMNS, KEYS, ForecastSpec
from demandcast.streaming.store import VersionedTable, WeeklyDeltaStore

FEATURE_SCHEMA = (
    "week_start date, store_id string, product_id string, qty double, net_value double, unit_price double, "
    "price_lag_1 double, day_of_month int, day_of_week int, week_of_year int, month int, lag_1 double, "
    "lag_2 double, lag_4 double, roll_mean_4 double, roll_std_4 double, roll_min_4 double, roll_max_4 double, "
    "has_holiday boolean"
)


def batch_id(column: str = "reference_date"):
    return F.date_format(F.col(column), "yyyy-MM-dd")


def apply_pending_batches(tables: SalesTables, store: WeeklyDeltaStore, through: str | None = None) -> None:
    """Roll up every not-yet-applied batch (up to ``through``) in one pass and store its weekly sums."""
    lines = tables.transactions
    if through is not None:
        lines = lines.where(F.col("reference_date") <= F.lit(through).cast("date"))
    # The filter is on the stored date column, so a daily load's scan can skip the files of other days.
    applied = store.applied().select(F.to_date("batch").alias("reference_date"))
    days = lines.select("reference_date").distinct().join(bounded_broadcast(applied), "reference_date", "left_anti")
    pending = [row["reference_date"] for row in days.collect()]
    lines = lines.where(F.col("reference_date").isin(pending)).withColumn("batch", batch_id())
    sums = panel_ops.weekly_sales(SalesTables(lines, tables.stores, tables.products), by=("batch",))
    store.write_deltas(sums)


def incremental_weekly_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all arrival days into a stored weekly table and return the table after the last one."""
    tables = open_tables(spark, data_dir)
    store = WeeklyDeltaStore(spark, root or run_dir(spark, "weekly_upsert"))
    apply_pending_batches(tables, store)
    return store.compact()


def refresh_features(store: WeeklyDeltaStore, features: VersionedTable, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Bring the modelling table up to date with every batch the store has applied; return it.

    What has changed is read from the batches that the modelling table itself
    has absorbed, so a refresh that stopped after the weekly sums were stored
    is made up for by the next one.  A series' features depend only on its
    own weekly rows, so rows of untouched series are carried over; touched
    series are rebuilt from the merged weekly table (repair included, so a
    donor-week change reaches its copy).
    """
    applied = [row["batch"] for row in store.applied().collect()]
    changed = store.missing_from(features)
    previous = features.read(FEATURE_SCHEMA)
    if previous is not None and (changed is None or changed.isEmpty()):
        return previous
    weekly = store.merged()
    if changed is not None:
        touched = changed.select(*KEYS).distinct()
        weekly = weekly.join(bounded_broadcast(touched), list(KEYS), "left_semi")
    table = feature_table(panel_ops.repair_outlier_week(weekly, spec.outlier_week, spec.donor_week), spec)
    if previous is not None:
        table = previous.join(bounded_broadcast(touched), list(KEYS), "left_anti").unionByName(table)
    features.commit(table.select(*FEATURE_TABLE_COLUMNS), applied)
    return features.read(FEATURE_SCHEMA)


def incremental_feature_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep a stored modelling table current as arrival days load; return it after the last day."""
    tables = open_tables(spark, data_dir)
    base = (root or run_dir(spark, "feature_refresh")).rstrip("/")
    store = WeeklyDeltaStore(spark, f"{base}/weekly")
    apply_pending_batches(tables, store)
    return refresh_features(store, VersionedTable(spark, f"{base}/features"))
