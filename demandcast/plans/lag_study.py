"""Lags over calendar weeks beside the observed-row lags the model uses.

The modelling table's lags count observed rows, so a week without sales is
skipped rather than counted as zero.  This study fills each series' span
(first to last observed week) with zero-sale weeks and reports, per observed
weekly row, the quantities one, two and four calendar weeks earlier and the
mean of the four calendar weeks before, next to the observed-row lag_1.
Comparing the two shows how much the observed-row rule changes the inputs.

Per series, the weekly rows become a week -> quantity map inside the same
aggregate that finds the span, and the gap-filled weeks come from exploding
a date sequence, so no join is needed; the window that follows reuses the
aggregate's partitioning by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.plans.inputs import open_tables, repaired_panel
from demandcast.plans.panel import PANEL_CTES
from demandcast.spec import KEYS


def calendar_lags(repaired: DataFrame) -> DataFrame:
    """Per repaired weekly row: observed lag_1 and lags over calendar weeks (missing weeks as 0)."""
    spans = repaired.groupBy(*KEYS).agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.map_from_entries(F.collect_list(F.struct("week_start", "qty"))).alias("sales"),
    )
    weeks = spans.select(
        *KEYS, "sales", F.explode(F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    filled = weeks.select(
        *KEYS,
        "week_start",
        F.col("sales")[F.col("week_start")].alias("observed_qty"),
        F.map_contains_key("sales", F.col("week_start")).alias("observed"),
    ).withColumn("calendar_qty", F.coalesce("observed_qty", F.lit(0.0)))
    w = Window.partitionBy(*KEYS).orderBy("week_start")
    before = w.rowsBetween(-4, -1)
    full = F.count(F.lit(1)).over(before) == 4
    out = filled.select(
        *KEYS,
        "week_start",
        "observed",
        F.col("observed_qty").alias("qty"),
        F.last("observed_qty", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("lag_1"),
        F.lag("calendar_qty", 1).over(w).alias("calendar_lag_1"),
        F.lag("calendar_qty", 2).over(w).alias("calendar_lag_2"),
        F.lag("calendar_qty", 4).over(w).alias("calendar_lag_4"),
        F.when(full, F.avg("calendar_qty").over(before)).alias("calendar_roll_mean_4"),
    )
    return out.where("observed").drop("observed")


def calendar_week_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-week lags beside the observed-row lag for every repaired weekly row."""
    return calendar_lags(repaired_panel(open_tables(spark, data_dir)))


CALENDAR_WEEK_LAGS_SQL = (
    PANEL_CTES
    + """
, spans AS (SELECT store_id, product_id, MIN(week_start) AS f, MAX(week_start) AS l FROM repaired GROUP BY 1, 2)
, grid AS (
  SELECT s.store_id, s.product_id, CAST(g.w AS DATE) AS week_start
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.f, s.l, INTERVAL 7 DAY)) AS w) g
)
, cal AS (
  SELECT g.store_id, g.product_id, g.week_start, r.qty AS observed_qty, r.week_start IS NOT NULL AS observed,
         COALESCE(r.qty, 0.0) AS calendar_qty
  FROM grid g LEFT JOIN repaired r
    ON r.store_id = g.store_id AND r.product_id = g.product_id AND r.week_start = g.week_start
)
, lagged AS (
  SELECT store_id, product_id, week_start, observed, observed_qty AS qty,
         LAST_VALUE(observed_qty IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lag_1,
         LAG(calendar_qty, 1) OVER w AS calendar_lag_1,
         LAG(calendar_qty, 2) OVER w AS calendar_lag_2,
         LAG(calendar_qty, 4) OVER w AS calendar_lag_4,
         CASE WHEN COUNT(*) OVER w4 = 4 THEN AVG(calendar_qty) OVER w4 END AS calendar_roll_mean_4
  FROM cal
  WINDOW w AS (PARTITION BY store_id, product_id ORDER BY week_start),
         w4 AS (PARTITION BY store_id, product_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, product_id, week_start, qty, lag_1, calendar_lag_1, calendar_lag_2, calendar_lag_4,
       calendar_roll_mean_4
FROM lagged WHERE observed
"""
)
