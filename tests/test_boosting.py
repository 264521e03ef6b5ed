"""Boosted trees on small made-up rows: what they depend on, and what several fits share."""

from __future__ import annotations

import pickle
import re
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from demandcast.operators import boosting
from demandcast.operators import model as m
from demandcast.spec import ModelSettings

SETTINGS = ModelSettings(max_trees=12, patience=3)
PARAMS = [m.TreeParams(0.05, 16, 0.8, 0.7), m.TreeParams(0.02, 4, 0.6, 0.9)]


@pytest.fixture(scope="module")
def rows(spark):
    made = spark.range(3000).select(
        F.col("id").cast("string").alias("store_id"), F.lit("10").alias("product_id"), F.lit(date(2022, 3, 7)).alias("week_start"),
        array_to_vector(F.array(*[F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1000)) / 100.0 for i in range(3)])).alias("features"),
    )
    at = F.udf(lambda v: float((v[0] > 4) * 3 + (v[1] > 7) + v[2] / 20), "double")
    return made.withColumn("label", at("features")).withColumn("draw", boosting.row_draw()).cache()


def test_trees_do_not_depend_on_partitions(rows):
    few, many = (PARAMS[0].estimator(4, 42).fit(rows.repartition(n)) for n in (1, 6))
    for a, b in zip(few.transform(rows).sort("store_id").collect(), many.transform(rows).sort("store_id").collect(), strict=True):
        assert a.prediction == pytest.approx(b.prediction, abs=1e-9)


def test_first_tree_finds_the_steps(rows):
    tree = m.TreeParams(0.05, 4, 1.0, 1.0).estimator(1, 42).fit(rows)
    root = re.search(r"If \(feature (\d) <= ([\d.]+)\)", tree.toDebugString)
    # The limits between bins lie about 0.3 apart.
    assert root[1] == "0" and float(root[2]) == pytest.approx(4, abs=0.3) and tree.numFeatures == 3


def test_fits_side_by_side_equal_fits_alone(spark, rows):
    train, valid = rows.where("store_id % 4 > 0"), rows.where("store_id % 4 = 0")
    together = {}
    context = spark.sparkContext
    context.setJobGroup("together", "two fits")
    m.fit_side_by_side(train, valid, PARAMS, SETTINGS, lambda i, fit: together.update({i: fit}))
    context.setJobGroup("alone", "one fit")
    alone = [m.fit_early_stopping(train, valid, p, SETTINGS) for p in PARAMS]
    for i, fit in enumerate(alone):
        assert together[i].curve == pytest.approx(fit.curve, abs=1e-9)
        assert together[i].best_round == fit.best_round == fit.model.getNumTrees
        assert fit.curve[fit.best_round - 1] == pytest.approx(fit.model.evaluateEachIteration(valid, "absolute")[-1], abs=1e-9)
    context.setJobGroup("", "")
    jobs = {g: len(context.statusTracker().getJobIdsForGroup(g)) for g in ("together", "alone")}
    assert jobs["together"] < 0.8 * jobs["alone"]


def test_large_tables_keep_all_cores_equally_busy():
    assert boosting.partitions(4, 190_000, 12) == 4
    assert boosting.partitions(4, 1_900_000, 12) == 12
    for rows in (22_000_000, 120_000_000):
        parts = boosting.partitions(4, rows, 12)
        assert parts % 12 == 0 and rows / parts <= boosting.PARTITION_ROWS


@pytest.mark.parametrize("number", [0, 3])
def test_features_counted_together_give_the_sums_of_each(number):
    rng, sizes, rows = np.random.default_rng(5), [31, 1, 32, 12, 2, 32], 5000
    values = np.stack([rng.integers(0, size, rows) for size in sizes]).astype(np.uint8)
    bins = boosting.Bins([np.arange(size - 1.0) for size in sizes], rows)
    assert len(bins.groups) < len(sizes)
    block = boosting.Block(values, rng.integers(2**32, size=rows, dtype=np.uint32), rng.random(rows) < 0.1, rng.normal(size=(1, rows)))
    tree = boosting.Tree(3)
    tree.feature[:3], tree.cut[:3] = [2, 0, 3], [10, 20, boosting.ALL_LEFT]
    node = np.where(values[2] > 10, 2, np.where(values[0] > 20, 1, 0))
    rules = boosting.Rules(3, 0.05, 0.8, 1.0, 42)
    found = boosting.level_sums(boosting.histogram(block, 0, rules, number, tree, 2, bins, bins.combined(values)), number, 2, bins)
    used = boosting.sampled(block.draw, 42, number, 0.8) & ~block.valid
    target = np.where(block.error[0] >= 0, 1.0, -1.0) if number else block.error[0]
    for f, column in enumerate(values):
        place = (node * boosting.BINS + column)[used]
        assert (found[0, f] == np.bincount(place, minlength=4 * boosting.BINS)).all()
        assert found[1, f] == pytest.approx(np.bincount(place, target[used], 4 * boosting.BINS), abs=1e-6)


@pytest.mark.parametrize("number", [0, 3])
def test_a_level_is_known_from_the_smaller_children(number):
    rng, rows = np.random.default_rng(7), 4000
    values = rng.integers(0, 32, (3, rows)).astype(np.uint8)
    bins = boosting.Bins([np.arange(31.0)] * 3, rows)
    block = boosting.Block(values, rng.integers(2**32, size=rows, dtype=np.uint32), rng.random(rows) < 0.1, rng.normal(size=(1, rows)))
    tree, rules = boosting.Tree(3), boosting.Rules(3, 0.05, 0.8, 1.0, 42)
    # The node on the right of the first cut stays whole.
    tree.feature[:2], tree.cut[:2], tree.rows[1:5] = [2, 0], [10, 25], [1000, 1900, 800, 200]

    def sums(level, counted=None):
        found = boosting.histogram(block, 0, rules, number, tree, level, bins, bins.combined(values), counted)
        return boosting.level_sums(found, number, level - (counted is not None), bins)

    assert tree.smaller(1).tolist() == [True, False] and tree.smaller(2).tolist() == [False, True, False, True]
    for level in (1, 2):
        counted = tree.smaller(level)
        assert (boosting.with_siblings(sums(level, counted), sums(level - 1), counted) == sums(level)).all()


def test_later_trees_count_the_same_from_fewer_bytes():
    rng, rows = np.random.default_rng(9), 6000
    values = rng.integers(0, 32, (13, rows)).astype(np.uint8)
    bins = boosting.Bins([np.arange(31.0)] * 13, rows)
    block = boosting.Block(values, rng.integers(2**32, size=rows, dtype=np.uint32), rng.random(rows) < 0.1, rng.normal(size=(2, rows)))
    fits, tree = [boosting.Rules(3, 0.05, 0.6, 1.0, 42), boosting.Rules(3, 0.05, 0.9, 1.0, 42)], boosting.Tree(3)
    tree.feature[0], tree.cut[0] = 2, 10
    found = boosting.drawn(block, fits, 3)
    for i, rules in enumerate(fits):
        whole = boosting.histogram(block, i, rules, 3, tree, 1, bins, bins.combined(values))
        assert (boosting.histogram(found, i, rules, 3, tree, 1, bins, bins.combined(found.bins)) == whole).all()
        assert found.missed[i] == np.abs(block.error[i][block.valid]).sum()
    assert len(pickle.dumps(found, 5)) < len(pickle.dumps(block, 5)) / 2


def test_predictions_added_up_later_are_the_same(rows, monkeypatch):
    train, valid = rows.where("store_id % 4 > 0"), rows.where("store_id % 4 = 0")
    curves = []
    for trees in (1, 4):
        monkeypatch.setattr(boosting, "WRITTEN_AFTER", trees)
        curves.append(m.fit_early_stopping(train, valid, PARAMS[0], ModelSettings(max_trees=6, patience=6)).curve)
    assert len(curves[0]) == 6 and curves[0] == pytest.approx(curves[1], abs=1e-12)


def test_tasks_or_the_driver_add_up_the_same_histograms(rows, monkeypatch):
    train, valid = rows.where("store_id % 4 > 0"), rows.where("store_id % 4 = 0")
    curves = []
    for most in (0, 256):
        monkeypatch.setattr(boosting, "DRIVER_HISTOGRAMS", most)
        found = {}
        m.fit_side_by_side(train, valid, PARAMS, ModelSettings(max_trees=3, patience=3), lambda i, fit, found=found: found.update({i: fit.curve}))
        curves.append(found)
    assert curves[0].keys() == curves[1].keys() == {0, 1}
    for i in range(2):
        assert curves[0][i] == pytest.approx(curves[1][i], abs=1e-12)
