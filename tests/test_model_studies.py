"""Calendar-week lags and shuffled features on small made-up series."""

from __future__ import annotations

from demandcast.operators.ranking import grouped_median


def test_median_of_each_group(spark):
    rows = [("even", float(x)) for x in (4, 1, 3, 2)] + [("odd", float(x)) for x in (9, 5, 5)] + [("one", 7.0)]
    rows += [("many", float(x % 1000)) for x in range(50_000)]
    out = grouped_median(spark.createDataFrame(rows, "name string, value double"), "name", "value")
    assert {r["name"]: r["median"] for r in out.collect()} == {"even": 2.5, "odd": 5.0, "one": 7.0, "many": 499.5}
