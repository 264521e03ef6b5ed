"""Physical-plan checks: work stays in the JVM, windows share one stage, the recursion adds no shuffle."""

from __future__ import annotations

from demandcast.operators import forecast as fc
from demandcast.plans import forecasting, panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line
               or "Exchange SinglePartition" in line)


def test_feature_table_has_no_python_and_one_window(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(panel.feature_table(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window", "+- Window", ":- Window"))]
    assert len(windows) == 1
    # Rollup shuffle, series shuffle, and the two small dimension-key shuffles.
    assert _exchanges(plan) == 4
    assert "PushedFilters: [IsNotNull(transaction_date)" in plan


def test_recursion_adds_no_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ctx = forecasting.context(spark, small_dir)
        histories = ctx.histories(fc.AS_WRITTEN)
        steps = fc.forecast_steps(histories, fc.FixedFormula(), fc.AS_WRITTEN)
        before, after = _plan(histories), _plan(steps)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert _exchanges(after) == _exchanges(before)
    assert "EvalPython" not in after
