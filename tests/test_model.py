"""Model mechanics on a planted signal, with small tree counts so the tests stay quick.

The sales series are made up: 60 series with steady levels from 5 to 200
and 10% seeded noise, so past weeks predict the next one well.
"""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from demandcast.operators import model as m
from demandcast.operators.ranking import exact_median
from demandcast.plans.training import split_table
from demandcast.functions.numeric import round_units, to_units
from demandcast.spec import ModelSettings
from tests.fixtures import  write_tables

SMALL = ModelSettings(max_trees=30, patience=4, first_chunk=8, trials=2, parallelism=2)


@pytest.fixture(scope="module")
def planted_dir(spark):
    rng = random.Random(11)
    lines = []
    for s in range(60):
        level = 5 + (195 * s) / 59
        store, product = str(100 + s), str(500 + s % 7)
        monday = date(2022, 1, 3)
        for w in range(52):
            day = monday + timedelta(days=7 * w)
            qty = max(0.0, round(level * (1 + rng.uniform(-0.1, 0.1))))
            lines.append((store, product, day, qty, qty * 3.0))
    stores = tuple(str(100 + s) for s in range(60))
    products = tuple(str(500 + p) for p in range(7))
    return write_tables(spark, lines, stores=stores, products=products)


@pytest.fixture(scope="module")
def frames(spark, planted_dir):
    split = split_table(spark, planted_dir)
    train, valid = m.split_frames(split)
    return split, train.cache(), valid.cache()


def test_trees_beat_the_median(frames):
    split, train, valid = frames
    params = m.middle_params(SMALL)
    fit = m.fit_early_stopping(train, valid, params, SMALL)
    model_wmape = m.score_trial(fit, valid)
    median = exact_median(split.where(~F.col("is_validation")), "qty")
    baseline = valid.agg(F.sum(F.abs(F.col("qty") - F.lit(median))) / F.sum(F.abs("qty"))).first()[0]
    assert model_wmape < baseline


def test_stopping_law(frames):
    _, train, valid = frames
    fit = m.fit_early_stopping(train, valid, m.TreeParams(0.05, 16, 0.8, 0.8), SMALL)
    curve = fit.curve
    best = min(range(len(curve)), key=lambda i: (curve[i], i)) + 1
    assert fit.best_round == best == fit.model.getNumTrees
    assert len(curve) == min(best + SMALL.patience, SMALL.max_trees)
    longer = m.TreeParams(0.05, 16, 0.8, 0.8).estimator(len(curve) + 3, SMALL.seed).fit(train)
    assert longer.evaluateEachIteration(valid, "absolute")[: len(curve)] == pytest.approx(curve, abs=1e-12)


def test_patience_ends_the_search_before_a_later_low():
    # A made-up curve: lowest at round 10, then flat, then lower still at round 150.
    curve = [1.0 - 0.01 * i for i in range(10)] + [0.95] * 139 + [0.5] * 50
    for built in (110, 120, 199):
        assert m.stopping_round(curve[:built], 100) == (10, 110)
    assert m.stopping_round(curve[:50], 100) == (10, 50)


def test_prefix_prediction_equals_prefix_fit(frames):
    _, train, valid = frames
    params = m.TreeParams(0.04, 12, 0.7, 0.9)
    full = params.estimator(12, SMALL.seed).fit(train)
    summed = m.first_trees(full, 7).transform(valid).select("prediction").collect()
    direct = params.estimator(7, SMALL.seed).fit(train).transform(valid).select("prediction").collect()
    assert [r[0] for r in summed] == pytest.approx([r[0] for r in direct], rel=1e-9, abs=1e-9)


def test_save_and_load_predict_the_same(frames, tmp_path):
    _, train, valid = frames
    model = m.middle_params(SMALL).estimator(6, SMALL.seed).fit(train)
    model.write().save(str(tmp_path / "m"))
    loaded = GBTRegressionModel.load(str(tmp_path / "m"))
    a = [r[0] for r in model.transform(valid).select("prediction").collect()]
    b = [r[0] for r in loaded.transform(valid).select("prediction").collect()]
    assert a == b


def test_trials_pick_lowest_score(frames):
    _, train, valid = frames
    results = m.run_trials(train, valid, SMALL, trials=2, parallelism=2)
    rows = m.trial_rows(results)
    assert [r["trial"] for r in rows] == [1, 2]
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["wmape"] == min(r["wmape"] for r in rows)
    assert all(0.01 <= r["learning_rate"] <= 0.05 and 10 <= r["num_leaves"] <= 40 for r in rows)


@pytest.mark.parametrize("partitions", [1, 3])
def test_trees_do_not_depend_on_how_the_table_is_cut(spark, planted_dir, partitions):
    settings = replace(SMALL, partitions=partitions)
    split = split_table(spark, planted_dir)
    trees = [
        m.middle_params(settings).estimator(5, settings.seed).fit(m.split_frames(split.repartition(n), settings)[0]).toDebugString
        for n in (1, 7)
    ]
    assert trees[0].partition("\n")[2] == trees[1].partition("\n")[2]


def test_nan_has_no_unit_count(spark):
    row = spark.sql("select double('NaN') as x").select(round_units(F.col("x")).alias("r"), to_units(F.col("x")).alias("t"))
    assert row.first() == (None, None)


def test_trials_resume_without_refitting(frames):
    _, train, valid = frames
    first = m.run_trials(train, valid, SMALL, trials=2, parallelism=1)
    seen = []
    again = m.run_trials(train, valid, SMALL, trials=2, parallelism=1, done={1: first[0], 2: first[1]},
                         on_result=seen.append)
    assert seen == [] and [r.wmape for r in again] == [r.wmape for r in first]
