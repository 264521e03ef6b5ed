"""Forecast-time features read from a history array, checked against plain Python on generated histories."""

from __future__ import annotations

import math
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.operators import forecast as fc

histories = st.lists(
    st.lists(st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda x: round(x, 2)), max_size=9),
    min_size=1,
    max_size=40,
)


def expected(hist):
    def lag(k):
        return hist[-k] if len(hist) >= k else 0.0

    tail = hist[-4:]
    full = len(hist) >= 4
    return {
        "lag_1": lag(1),
        "lag_2": lag(2),
        "lag_4": lag(4),
        "roll_mean_4": sum(tail) / 4 if full else 0.0,
        "roll_std_4": statistics.stdev(tail) if full else 0.0,
        "roll_min_4": min(tail) if full else 0.0,
        "roll_max_4": max(tail) if full else 0.0,
    }


@settings(max_examples=5, deadline=None)
@given(histories)
def test_history_features_match_python(spark, batch):
    df = spark.createDataFrame([(i, h) for i, h in enumerate(batch)], "id int, hist array<double>")
    cols = fc.history_features(df["hist"])
    rows = df.select("id", *[c.alias(n) for n, c in cols.items()]).orderBy("id").collect()
    for row, hist in zip(rows, batch):
        for name, value in expected([float(x) for x in hist]).items():
            assert math.isclose(row[name], value, rel_tol=1e-9, abs_tol=1e-9), (hist, name, row[name], value)
