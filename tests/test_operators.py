"""Operator checks against brute force and hand-computed cases (all input rows are made up)."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from demandcast.functions.calendar import holiday_in_week
from demandcast.functions.numeric import log_label, round_units, to_units
from demandcast.operators import forecast as fc
from demandcast.operators import timeline as tl
from demandcast.operators.ranking import exact_median, top_k
from demandcast.plans import panel, quality, training
from demandcast.sources.tables import SchemaError
from demandcast.spec import DEFAULT_SPEC
from tests.fixtures import write_tables


def test_top_k_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(f"s{rng.randint(0, 30)}", f"p{i}", float(rng.randint(0, 9))) for i in range(3000)]
    df = spark.createDataFrame(rows, "store_id string, product_id string, recent_qty double")
    for k in (1, 17, 400, 2999, 5000):
        got = [(r.store_id, r.product_id, r.rank) for r in top_k(df, "recent_qty", ("store_id", "product_id"), k).collect()]
        want = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[:k]
        assert got == [(s, p, i + 1) for i, (s, p, _) in enumerate(want)]


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median(spark, n):
    rng = random.Random(n)
    values = [float(rng.randint(-5, 40)) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "qty double")
    assert exact_median(df, "qty") == pytest.approx(float(np.median(values)))


def test_exact_median_of_nothing(spark):
    assert exact_median(spark.createDataFrame([], "qty double"), "qty") is None


def test_units_round_half_to_even_and_floor(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-3.0,), (7.0,)], "u double")
    assert [r[0] for r in df.select(round_units(F.col("u"))).collect()] == [0, 2, 2, 0, 7]
    logs = spark.createDataFrame([(0.0,), (7.0,), (-2.0,)], "qty double").select(to_units(log_label(F.col("qty"))))
    assert [r[0] for r in logs.collect()] == [0, 7, 0]


def test_holiday_week_edges(spark):
    # 2022-04-21 is a Thursday: its own week flags, the week starting the Monday after does not.
    weeks = [date(2022, 4, 18), date(2022, 4, 15), date(2022, 4, 25), date(2022, 4, 21)]
    df = spark.createDataFrame([(w,) for w in weeks], "week_start date")
    got = [r[0] for r in df.select(holiday_in_week(F.col("week_start"), DEFAULT_SPEC.holidays)).collect()]
    assert got == [True, True, False, True]


def test_keyed_update_ignores_null_and_unknown(spark):
    timeline = spark.createDataFrame(
        [("1", "10", date(2023, 1, 2), None, 3.0, True), ("1", "10", date(2022, 12, 26), 5.0, 2.0, False),
         ("2", "10", date(2023, 1, 2), 1.0, 3.0, True)],
        "store_id string, product_id string, week_start date, qty double, price_lag_1 double, is_future boolean",
    )
    updates = spark.createDataFrame(
        [("1", "10", date(2023, 1, 2), 7.0), ("2", "10", date(2023, 1, 2), None), ("3", "10", date(2023, 1, 2), 9.0)],
        "store_id string, product_id string, week_start date, qty double",
    )
    got = {(r.store_id, r.week_start): r.qty for r in tl.keyed_update(timeline, updates).collect()}
    assert got == {("1", date(2023, 1, 2)): 7.0, ("1", date(2022, 12, 26)): 5.0, ("2", date(2023, 1, 2)): 1.0}


def test_non_numeric_key_fails_delivery(spark):
    steps = spark.createDataFrame([("A1", "10", 1, date(2023, 1, 2), 3)],
                                  "store_id string, product_id string, step int, week_start date, quantity long")
    with pytest.raises((NumberFormatException, ArithmeticException, Exception)):
        fc.delivery_format(steps).collect()


def test_pair_without_seed_gets_five_zero_started_rows(spark):
    hist = spark.createDataFrame([("5", "50", [], 0.0)], "store_id string, product_id string, hist array<double>, price double")
    rows = fc.recursive_forecast(hist, fc.FixedFormula(), fc.AS_WRITTEN).collect()
    assert sorted((r.week, r.quantity) for r in rows) == [(w, 0) for w in range(1, 6)]


def test_schema_check_names_missing_column(spark, tmp_path):
    folder = write_tables(spark, [("1", "10", date(2022, 8, 1), 1, 1)])
    spark.read.parquet(f"{folder}/stores.parquet").withColumnRenamed("pdv", "store").write.parquet(str(tmp_path / "stores.parquet"))
    for t in ("pos_transactions", "products"):
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(str(tmp_path / f"{t}.parquet"))
    with pytest.raises(SchemaError, match="stores.pdv"):
        quality.raw_schema_check(spark, str(tmp_path))


def test_series_warmup_rows(spark):
    four = [("1", "10", date(2022, 6, 6 + 7 * i), 1, 1) for i in range(4)]
    five = [("2", "10", date(2022, 6, 6 + 7 * i), 1, 1) for i in range(4)] + [("2", "10", date(2022, 7, 4), 2, 2)]
    folder = write_tables(spark, four + five)
    rows = panel.feature_table(spark, folder).collect()
    assert [(r.store_id, r.week_start) for r in rows] == [("2", date(2022, 7, 4))]


def test_repeated_dimension_key_doubles_sales_and_nan_survives(spark):
    lines = [("1", "10", date(2022, 8, 1), 2, 4), ("1", "10", date(2022, 8, 2), float("nan"), 1)]
    folder = write_tables(spark, lines, stores=("1", "1", "2"))
    weekly = panel.weekly_sales(spark, folder).first()
    assert np.isnan(weekly.qty) and weekly.net_value == 10.0
    clean = panel.clean_transactions(spark, folder).count()
    assert clean == 4
    audit = quality.cleaning_audit(spark, folder).first()
    assert (audit.rows_in, audit.rows_kept, audit.nan_kept) == (4, 4, 2)


def test_rollup_conserves_quantity(spark, small_dir):
    lines = panel.clean_transactions(spark, small_dir).agg(F.sum("quantity")).first()[0]
    weekly = panel.weekly_sales(spark, small_dir).agg(F.sum("qty")).first()[0]
    assert weekly == pytest.approx(lines)


def test_sketch_median_rank_bound(spark, small_dir):
    split = training.split_table(spark, small_dir)
    est = training.approx_median_baseline(spark, small_dir).first()
    train = [r.qty for r in split.where(~F.col("is_validation")).select("qty").collect()]
    n = len(train)
    below = sum(1 for q in train if q < est.median_estimate)
    at = sum(1 for q in train if q == est.median_estimate)
    assert est.training_rows == n
    # Some rank r in [below + 1, below + at] must lie within 1% of n/2.
    assert below + 1 - 0.01 * n <= n / 2 <= below + at + 0.01 * n


def test_series_estimate_within_two_percent(spark, small_dir):
    est = quality.approx_series_count(spark, small_dir).first()
    exact = panel.clean_transactions(spark, small_dir).select("store_id", "product_id").distinct().count()
    assert abs(est.series_estimate - exact) <= 0.02 * exact
    assert est.rows == panel.clean_transactions(spark, small_dir).count()


def test_pair_limit_binds_with_ties(spark, small_dir):
    from dataclasses import replace

    from demandcast.operators.selection import top_recent_pairs
    from demandcast.plans.forecasting import TOP_RECENT_PAIRS_SQL
    from demandcast.plans.inputs import modelling_table, open_tables
    from tests.oracle import assert_same_rows

    spec = replace(DEFAULT_SPEC, pair_limit=25)
    got = top_recent_pairs(modelling_table(open_tables(spark, small_dir)), spec)
    assert assert_same_rows(got, small_dir, f"SELECT * FROM ({TOP_RECENT_PAIRS_SQL}) WHERE rank <= 25") == 25
