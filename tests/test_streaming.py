"""Restarts and reruns of the stream and daily loads neither lose nor repeat lines (made-up rows)."""

from __future__ import annotations

import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from demandcast.plans import panel
from demandcast.plans.inputs import open_tables
from demandcast.sources.tables import TRANSACTION_COLUMNS, SalesTables
from demandcast.streaming import incremental, ingest
from demandcast.streaming.store import VersionedTable, WeeklyDeltaStore
from tests.fixtures import GOLDEN_LINES, write_tables

# The golden lines, each arriving some days after its sale; two arrive weeks late.
LATE = {3: 30, 12: 45}
LINES = [(s, p, d, q, n, d + timedelta(days=LATE.get(i, i % 3))) for i, (s, p, d, q, n) in enumerate(GOLDEN_LINES)]
SPLIT_DAY = date(2022, 9, 1)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def feed(spark):
    folder = write_tables(spark, LINES)
    tables = open_tables(spark, folder)
    return folder, tables


def _land(tables, landing, cond):
    part = tables.transactions.where(cond).select(*TRANSACTION_COLUMNS)
    part.write.mode("append").partitionBy("reference_date").parquet(landing)


def test_clean_ingest_survives_restart(spark, feed):
    folder, tables = feed
    work = tempfile.mkdtemp(prefix="ingest-")
    landing, sink, ckpt = f"{work}/landing", f"{work}/sink", f"{work}/ckpt"
    schema = tables.transactions.select(*TRANSACTION_COLUMNS).schema
    _land(tables, landing, F.col("reference_date") < F.lit(SPLIT_DAY))
    ingest.clean_ingest(ingest.arrival_stream(spark, landing, schema), tables, sink, ckpt)
    _land(tables, landing, F.col("reference_date") >= F.lit(SPLIT_DAY))
    ingest.clean_ingest(ingest.arrival_stream(spark, landing, schema), tables, sink, ckpt)
    out = ingest.clean_ingest(ingest.arrival_stream(spark, landing, schema), tables, sink, ckpt)
    cols = ["transaction_ts", "store_id", "product_id", "quantity", "net_value"]
    assert _rows(out, cols) == _rows(panel.clean_transactions(spark, folder), cols)


def test_weekly_stream_survives_restart(spark, feed):
    folder, tables = feed
    work = tempfile.mkdtemp(prefix="rollup-")
    landing, ckpt = f"{work}/landing", f"{work}/ckpt"
    store = WeeklyDeltaStore(spark, f"{work}/weekly")
    schema = tables.transactions.select(*TRANSACTION_COLUMNS).schema
    _land(tables, landing, F.col("reference_date") < F.lit(SPLIT_DAY))
    ingest.weekly_rollup(ingest.arrival_stream(spark, landing, schema), tables, store, ckpt)
    _land(tables, landing, F.col("reference_date") >= F.lit(SPLIT_DAY))
    out = ingest.weekly_rollup(ingest.arrival_stream(spark, landing, schema), tables, store, ckpt)
    cols = ["week_start", "store_id", "product_id", "qty", "net_value"]
    assert _rows(out, cols) == _rows(panel.weekly_sales(spark, folder), cols)


def test_daily_upsert_reruns_change_nothing(spark, feed):
    folder, tables = feed
    store = WeeklyDeltaStore(spark, tempfile.mkdtemp(prefix="upsert-"))
    incremental.apply_pending_batches(tables, store, through=str(SPLIT_DAY))
    incremental.apply_pending_batches(tables, store, through=str(SPLIT_DAY))
    store.compact()
    incremental.apply_pending_batches(tables, store)
    incremental.apply_pending_batches(tables, store)
    out = store.compact()
    cols = ["week_start", "store_id", "product_id", "qty", "net_value"]
    assert _rows(out, cols) == _rows(panel.weekly_sales(spark, folder), cols)
    assert _rows(store.compact(), cols) == _rows(out, cols)


def test_feature_refresh_tracks_lines_so_far(spark, feed):
    folder, tables = feed
    root = tempfile.mkdtemp(prefix="refresh-")
    store = WeeklyDeltaStore(spark, f"{root}/weekly")
    features = VersionedTable(spark, f"{root}/features")
    cols = ["store_id", "product_id", "week_start", "qty", "lag_1", "roll_mean_4", "price_lag_1"]
    for through in ("2022-10-20", None):
        incremental.apply_pending_batches(tables, store, through=through)
        got = incremental.refresh_features(store, features)
        so_far = [r for r in LINES if through is None or r[5] <= date.fromisoformat(through)]
        expected = panel.feature_table(spark, write_tables(spark, so_far))
        assert _rows(got, cols) == _rows(expected, cols)


def test_day_that_lands_after_a_later_one_still_counts(spark, feed):
    folder, tables = feed
    store = WeeklyDeltaStore(spark, tempfile.mkdtemp(prefix="late-"))
    late = LINES[5][5]
    others = tables.transactions.where(F.col("reference_date") != F.lit(late))
    incremental.apply_pending_batches(SalesTables(others, tables.stores, tables.products), store)
    store.compact()
    incremental.apply_pending_batches(tables, store)
    cols = ["week_start", "store_id", "product_id", "qty", "net_value"]
    expected = _rows(panel.weekly_sales(spark, folder), cols)
    assert _rows(store.merged(), cols) == expected
    assert _rows(store.compact(), cols) == expected


def test_refresh_after_a_stop_between_its_two_writes(spark, feed):
    folder, tables = feed
    root = tempfile.mkdtemp(prefix="stopped-")
    incremental.apply_pending_batches(tables, WeeklyDeltaStore(spark, f"{root}/weekly"))
    got = incremental.incremental_feature_refresh(spark, folder, root)
    cols = ["store_id", "product_id", "week_start", "qty", "lag_1", "roll_mean_4", "price_lag_1"]
    expected = _rows(panel.feature_table(spark, folder), cols)
    assert expected and _rows(got, cols) == expected
    assert _rows(incremental.incremental_feature_refresh(spark, folder, root), cols) == expected
