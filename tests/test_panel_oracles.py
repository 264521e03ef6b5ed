"""Panel and feature jobs agree with their SQL statements, on clean and on odd rows."""

from __future__ import annotations

import pytest

from demandcast.plans import panel
from tests.oracle import assert_same_rows

JOBS = [
    (panel.sales_enriched, panel.SALES_ENRICHED_SQL),
    (panel.clean_transactions, panel.CLEAN_TRANSACTIONS_SQL),
    (panel.weekly_sales, panel.WEEKLY_SALES_SQL),
    (panel.outlier_week_repair, panel.OUTLIER_WEEK_REPAIR_SQL),
    (panel.unit_price, panel.UNIT_PRICE_SQL),
    (panel.price_lag_imputed, panel.PRICE_LAG_IMPUTED_SQL),
    (panel.calendar_features, panel.CALENDAR_FEATURES_SQL),
    (panel.quantity_lags, panel.QUANTITY_LAGS_SQL),
    (panel.rolling_stats, panel.ROLLING_STATS_SQL),
    (panel.holiday_weeks, panel.HOLIDAY_WEEKS_SQL),
    (panel.feature_table, panel.FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_small_scale(spark, small_dir, job, sql):
    assert_same_rows(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)
