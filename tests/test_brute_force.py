"""The modelling table against a plain-Python recomputation on random made-up sales."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest

from demandcast.plans import panel
from demandcast.spec import DEFAULT_SPEC
from tests.fixtures import write_tables

MONDAYS = [date(2022, 1, 3) + timedelta(days=7 * i) for i in range(52)]


def random_lines(seed: int):
    rng = random.Random(seed)
    lines = []
    for s in range(12):
        for p in range(3):
            weeks = sorted(rng.sample(range(52), rng.randint(1, 30)))
            for w in weeks:
                for _ in range(rng.randint(1, 3)):
                    day = MONDAYS[w] + timedelta(days=rng.randint(0, 6))
                    qty = rng.choice([0, -1, 1, 2, 5, 12, 0.5])
                    lines.append((str(s), str(10 + p), day, qty, round(qty * rng.uniform(1, 9), 2)))
    lines += lines[:5]  # repeated lines count again
    return lines


def expected_features(lines):
    weekly = defaultdict(lambda: [0.0, 0.0])
    for s, p, day, qty, net in lines:
        week = day - timedelta(days=day.weekday())
        weekly[(s, p, week)][0] += qty
        weekly[(s, p, week)][1] += net
    out, donor, outlier = {}, DEFAULT_SPEC.donor_week, DEFAULT_SPEC.outlier_week
    repaired = {k: v for k, v in weekly.items() if k[2] != outlier}
    repaired.update({(s, p, outlier): v for (s, p, w), v in weekly.items() if w == donor})
    series = defaultdict(list)
    for (s, p, w), (q, n) in repaired.items():
        series[(s, p)].append((w, q, n / (q if q > 0 else 1)))
    for key, rows in series.items():
        rows.sort()
        for i in range(4, len(rows)):
            prev = [r[1] for r in rows[i - 4:i]]
            out[(*key, rows[i][0])] = {
                "qty": rows[i][1], "lag_1": rows[i - 1][1], "lag_2": rows[i - 2][1], "lag_4": rows[i - 4][1],
                "roll_mean_4": sum(prev) / 4, "roll_std_4": statistics.stdev(prev), "roll_min_4": min(prev),
                "roll_max_4": max(prev), "price_lag_1": rows[i - 1][2],
            }
    return out


def spark_features(spark, lines):
    folder = write_tables(spark, lines, stores=tuple(str(s) for s in range(12)), products=("10", "11", "12"))
    rows = panel.feature_table(spark, folder).collect()
    return {(r.store_id, r.product_id, r.week_start): r.asDict() for r in rows}


@pytest.mark.parametrize("seed", [3, 8])
def test_features_match_brute_force(spark, seed):
    lines = random_lines(seed)
    want, got = expected_features(lines), spark_features(spark, lines)
    assert set(got) == set(want)
    for key, values in want.items():
        for name, v in values.items():
            assert math.isclose(got[key][name], v, rel_tol=1e-9, abs_tol=1e-9), (key, name, got[key][name], v)


def test_later_week_never_changes_earlier_rows(spark):
    lines = random_lines(5)
    cut = date(2022, 7, 4)
    changed = [(s, p, d, q * 7 + 3 if d >= cut else q, n) for s, p, d, q, n in lines]
    before, after = spark_features(spark, lines), spark_features(spark, changed)
    earlier = {k for k in before if k[2] < cut}
    assert earlier and all(before[k] == after[k] for k in earlier)
