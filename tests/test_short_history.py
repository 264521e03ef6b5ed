"""The forecast of rarely sold pairs covers exactly those pairs and comes close to what they sell."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from demandcast.operators.panel import weekly_sales
from demandcast.plans.inputs import open_tables, repaired_panel
from demandcast.plans.short_history import short_history_forecast
from demandcast.sources.tables import following_sales
from tests.fixtures import write_tables


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_pairs_and_total(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = open_tables(spark, data_dir)
    history = repaired_panel(sales).groupBy("store_id", "product_id").agg(
        F.count("*").alias("rows"), F.max("week_start").alias("last"), F.avg("qty").alias("mean")
    )
    pairs = {(r.store_id, r.product_id): r["mean"] for r in history.collect() if r.rows <= 4 and r["last"] >= date(2022, 10, 1)}
    forecast = {(r.week, r.store_id, r.product_id): r.expected_qty for r in short_history_forecast(spark, data_dir).collect()}
    assert forecast.keys() == {(week, *pair) for pair in pairs for week in range(1, 6)}
    assert all(math.isfinite(q) and q > 0 for q in forecast.values())
    later = weekly_sales(following_sales(spark, data_dir, sales)).where("week_start >= '2023-01-02' and not isnan(qty)")
    sold = sum(r.qty for r in later.collect() if (r.store_id, r.product_id) in pairs)
    repeated_mean = 5 * sum(m for m in pairs.values() if not math.isnan(m))
    assert abs(sum(forecast.values()) - sold) < abs(repeated_mean - sold) / 2


def test_single_pair_without_earlier_ones(spark):
    folder = write_tables(spark, [("1", "10", date(2022, 12, 27), 6, 60)])
    rows = short_history_forecast(spark, folder).collect()
    assert sorted(r.week for r in rows) == [1, 2, 3, 4, 5]
    assert all(math.isclose(r.expected_qty, 6) for r in rows)
