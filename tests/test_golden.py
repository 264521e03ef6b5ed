"""Exact answers on a 23-line hand-made case covering nulls, returns, gaps, the outlier week and unknown keys."""

from __future__ import annotations

from datetime import date

import pytest

from demandcast.plans import forecasting, panel, training
from tests.fixtures import GOLDEN_LINES, write_tables

# Expected modelling rows: store, product, week, qty, price_lag_1, lag_1, lag_2, lag_4,
# roll_mean_4, roll_std_4, roll_min_4, roll_max_4, day_of_month, week_of_year, month, has_holiday.
EXPECTED_FEATURES = [
    ("1", "10", date(2022, 8, 29), 20, 10, 14, 8, 10, 11, 2.582, 8, 14, 29, 35, 8, False),
    ("1", "10", date(2022, 9, 5), 20, 11, 20, 14, 12, 13.5, 5, 8, 20, 5, 36, 9, True),
    ("1", "10", date(2022, 9, 26), 0, 11, 20, 20, 8, 15.5, 5.7446, 8, 20, 26, 39, 9, False),
    ("1", "10", date(2022, 10, 10), -2, 5, 0, 20, 14, 13.5, 9.434, 0, 20, 10, 41, 10, True),
    ("1", "10", date(2022, 11, 28), 6, -20, -2, 0, 20, 9.5, 12.1518, -2, 20, 28, 48, 11, False),
    ("1", "10", date(2022, 12, 5), 10, 12, 6, -2, 20, 6, 9.9331, -2, 20, 5, 49, 12, False),
    ("1", "10", date(2022, 12, 12), 12, 10, 10, 6, 0, 3.5, 5.5076, -2, 10, 12, 50, 12, False),
    ("1", "10", date(2022, 12, 19), 14, 11, 12, 10, -2, 6.5, 6.1914, -2, 12, 19, 51, 12, False),
    ("1", "10", date(2022, 12, 26), 16, 12, 14, 12, 6, 10.5, 3.4157, 6, 14, 26, 52, 12, False),
    ("2", "10", date(2022, 11, 14), 5, 2, 4, 3, 1, 2.5, 1.291, 1, 4, 14, 46, 11, True),
    ("2", "10", date(2022, 12, 26), 8, 3, 5, 4, 2, 3.5, 1.291, 2, 5, 26, 52, 12, False),
]


@pytest.fixture(scope="module")
def golden_dir(spark):
    return write_tables(spark, GOLDEN_LINES)


def test_weekly_rows_before_and_after_repair(spark, golden_dir):
    assert panel.weekly_sales(spark, golden_dir).count() == 21
    assert panel.outlier_week_repair(spark, golden_dir).count() == 21


def test_feature_values(spark, golden_dir):
    rows = panel.feature_table(spark, golden_dir).orderBy("store_id", "week_start").collect()
    assert len(rows) == len(EXPECTED_FEATURES)
    for r, e in zip(rows, EXPECTED_FEATURES):
        assert (r.store_id, r.product_id, r.week_start) == e[:3]
        got = (r.qty, r.price_lag_1, r.lag_1, r.lag_2, r.lag_4, r.roll_mean_4, round(r.roll_std_4, 4),
               r.roll_min_4, r.roll_max_4, r.day_of_month, r.week_of_year, r.month, r.has_holiday)
        assert got == pytest.approx(e[3:]) or got == e[3:], (got, e)
        assert r.day_of_week == 1


def test_split_and_naive_score(spark, golden_dir):
    cut = training.latest_week_cutoff(spark, golden_dir).first()
    assert cut.cutoff == date(2022, 11, 28)
    assert (cut.training_rows, cut.validation_rows) == (5, 6)
    scores = training.validation_metrics(spark, golden_dir).first()
    assert scores.wmape == pytest.approx(19 / 66)
    assert scores.rows == 6


def test_recent_totals_and_carried_price(spark, golden_dir):
    totals = {(r.store_id, r.product_id): r.recent_qty for r in forecasting.top_recent_pairs(spark, golden_dir).collect()}
    assert totals == {("1", "10"): 56, ("2", "10"): 13}
    assert forecasting.carried_price_as_written(spark, golden_dir).first().carried_price == 3


def test_fixed_formula_forecast(spark, golden_dir):
    rows = forecasting.recursive_forecast(spark, golden_dir).collect()
    got = {}
    for r in rows:
        got.setdefault((r.store_id, r.product_id), {})[r.week] = r.quantity
    assert got[(1, 10)] == {1: 15, 2: 15, 3: 15, 4: 15, 5: 15}
    assert got[(2, 10)] == {1: 4, 2: 4, 3: 3, 4: 4, 5: 4}


def test_preview_is_first_five_in_order(spark, golden_dir):
    rows = forecasting.forecast_preview(spark, golden_dir).collect()
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]
    keys = [(r.week, r.store_id, r.product_id) for r in rows]
    assert keys == sorted(keys) and keys[0] == (1, 1, 10)
