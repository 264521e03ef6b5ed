"""What the sales history does not show by itself: lost sales, late lines and the response to prices."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import week_start
from demandcast.operators.enrich import fanout_factor, not_null_rule, repeated_keys
from demandcast.operators.joins import bounded_broadcast
from demandcast.plans.inputs import open_tables, priced_panel, stage
from demandcast.plans.panel import PANEL_CTES
from demandcast.sources.tables import SalesTables
from demandcast.spec import DEFAULT_SPEC, KEYS, ForecastSpec

STEADY_WEEKS = 4  # a product sells steadily in a store after this many weeks in a row with sales
RECENT_WEEKS = 13  # weeks before the forecast that may still grow through late lines


def stockouts(priced: DataFrame) -> DataFrame:
    """Gaps in the weekly rows of a series that follow ``STEADY_WEEKS`` calendar weeks of sales in a row.

    A gap ends before the series' next row or, without one, with the latest
    week of the table.  The usual quantity is the mean of the steady weeks.
    """
    series = Window.partitionBy(*KEYS).orderBy("week_start")
    steady = series.rowsBetween(1 - STEADY_WEEKS, 0)
    sold = (F.col("qty") > 0) & ~F.isnan("qty")
    rows = priced.select(
        *KEYS,
        "week_start",
        "unit_price",
        F.lead("week_start").over(series).alias("next_week"),
        # Weeks occur once per series, so this many rows this far apart have no week missing between them.
        F.lag("week_start", STEADY_WEEKS - 1).over(series).alias("steady_since"),
        F.min(sold).over(steady).alias("all_sold"),
        F.avg("qty").over(steady).alias("usual_qty"),
    )
    rows = rows.where(F.col("all_sold") & (F.datediff("week_start", "steady_since") == 7 * (STEADY_WEEKS - 1)))
    rows = rows.join(F.broadcast(priced.agg(F.max("week_start").alias("latest"))))
    last_missing = F.coalesce(F.date_sub("next_week", 7), "latest")
    rows = rows.withColumn("weeks", (F.datediff(last_missing, "week_start") / 7).cast("int")).where("weeks > 0")
    lost = F.col("usual_qty") * F.col("weeks")
    return rows.select(
        *KEYS,
        F.date_add("week_start", 7).alias("gap_start"),
        "weeks",
        "usual_qty",
        lost.alias("lost_qty"),
        (lost * F.col("unit_price")).alias("lost_value"),
        F.col("next_week").isNotNull().alias("resumed"),
    )


def likely_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a steadily selling product vanished from a store, with the quantity and value lost meanwhile."""
    return stockouts(stage(spark, priced_panel(open_tables(spark, data_dir))))


LIKELY_STOCKOUTS_SQL = (
    PANEL_CTES
    + """
, gaps AS (
  SELECT p.*, (SELECT MIN(n.week_start) FROM priced n WHERE n.store_id = p.store_id
               AND n.product_id = p.product_id AND n.week_start > p.week_start) AS next_week
  FROM priced p
)
, sized AS (
  SELECT *, (COALESCE(next_week, (SELECT MAX(week_start) + 7 FROM priced)) - week_start) // 7 - 1 AS weeks FROM gaps
)
, steady AS (
  SELECT g.store_id, g.product_id, g.week_start, AVG(b.qty) AS usual_qty
  FROM sized g JOIN priced b ON b.store_id = g.store_id AND b.product_id = g.product_id
    AND b.week_start BETWEEN g.week_start - 21 AND g.week_start AND b.qty > 0 AND NOT isnan(b.qty)
  WHERE g.weeks > 0 GROUP BY ALL HAVING COUNT(*) = 4
)
SELECT g.store_id, g.product_id, CAST(g.week_start + 7 AS DATE) AS gap_start, CAST(g.weeks AS INTEGER) AS weeks,
       s.usual_qty, s.usual_qty * g.weeks AS lost_qty, s.usual_qty * g.weeks * g.unit_price AS lost_value,
       g.next_week IS NOT NULL AS resumed
FROM sized g JOIN steady s USING (store_id, product_id, week_start)
"""
)


def arrivals_by_week(tables: SalesTables) -> DataFrame:
    """Quantity of the cleaned lines by sale week and arrival date.

    The lines are summed before the shuffle, so a few rows per task travel.
    """
    lines = tables.transactions.where(not_null_rule())
    lines = lines.join(
        bounded_broadcast(repeated_keys(tables.stores, "pdv", "_store")), F.col("internal_store_id") == F.col("_store"), "left"
    ).join(
        bounded_broadcast(repeated_keys(tables.products, "produto", "_product")),
        F.col("internal_product_id") == F.col("_product"),
        "left",
    )
    week = week_start(F.col("transaction_date").cast("timestamp_ntz")).alias("week_start")
    return lines.groupBy(week, "reference_date").agg(F.sum(F.col("quantity").cast("double") * fanout_factor()).alias("qty"))


def recent_week_completion(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """How far the weeks before the forecast will still grow, from how late the lines of older weeks came.

    ``estimated_qty`` uses only what has arrived the day before the forecast
    starts; ``final_qty`` shows what the weeks came to.
    """
    today = spec.horizon_start - timedelta(days=1)
    first_recent = spec.horizon_start - timedelta(weeks=RECENT_WEEKS)
    sums = stage(spark, arrivals_by_week(open_tables(spark, data_dir)))
    arrived = F.col("reference_date") <= F.lit(today)

    older = sums.where(arrived & (F.col("week_start") < F.lit(first_recent)) & (F.col("week_start") != F.lit(spec.outlier_week)))
    days_late = F.datediff("reference_date", "week_start") - 6
    by_age = older.select("qty", days_late.alias("days_late"), F.explode(F.sequence(F.lit(0), F.lit(RECENT_WEEKS - 1))).alias("age"))
    in_time = F.sum(F.when(F.col("days_late") <= 7 * F.col("age"), F.col("qty")).otherwise(0.0))
    shares = by_age.groupBy("age").agg(F.try_divide(in_time, F.sum("qty")).alias("usual_share"))

    recent = sums.groupBy("week_start").agg(
        F.sum(F.when(arrived, F.col("qty"))).alias("arrived_qty"), F.sum("qty").alias("final_qty")
    )
    ages = spark.range(RECENT_WEEKS).select(F.col("id").cast("int").alias("age"))
    weeks = ages.withColumn("week_start", F.date_sub(F.lit(spec.horizon_start), 7 * (F.col("age") + 1)))
    table = weeks.join(recent, "week_start", "left").join(shares, "age", "left").na.fill(0.0, ["final_qty"])
    arrived_qty = F.coalesce("arrived_qty", F.lit(0.0))
    return table.select(
        "week_start",
        "age",
        arrived_qty.alias("arrived_qty"),
        "usual_share",
        F.try_divide(arrived_qty, F.col("usual_share")).alias("estimated_qty"),
        "final_qty",
    )


RECENT_WEEK_COMPLETION_SQL = (
    PANEL_CTES.replace("AS net_value\n  FROM enriched", "AS net_value, reference_date\n  FROM enriched")
    + f"""
, dated AS (
  SELECT CAST(date_trunc('week', transaction_ts) AS DATE) AS week_start, quantity, reference_date,
         reference_date <= DATE '2023-01-01' AS arrived
  FROM clean
)
, recent AS (SELECT DATE '2022-12-26' - 7 * a AS week_start, a AS age FROM (SELECT CAST(unnest(range(13)) AS INTEGER) AS a))
, shares AS (
  SELECT r.age, SUM(CASE WHEN d.reference_date - (d.week_start + 6) <= 7 * r.age THEN d.quantity ELSE 0 END)
                / NULLIF(SUM(d.quantity), 0) AS usual_share
  FROM recent r, dated d
  WHERE d.arrived AND d.week_start <= DATE '2022-09-26' AND d.week_start <> DATE '{DEFAULT_SPEC.outlier_week}'
  GROUP BY r.age
)
, sums AS (
  SELECT r.week_start, r.age, COALESCE(SUM(d.quantity) FILTER (d.arrived), 0) AS arrived_qty,
         COALESCE(SUM(d.quantity), 0) AS final_qty
  FROM recent r LEFT JOIN dated d ON d.week_start = r.week_start GROUP BY ALL
)
SELECT s.week_start, s.age, s.arrived_qty, h.usual_share, s.arrived_qty / NULLIF(h.usual_share, 0) AS estimated_qty, s.final_qty
FROM sums s LEFT JOIN shares h ON h.age = s.age
"""
)


# Rows of one product that a task takes at once; a product with more is spread over several, by store.
ROWS_PER_PART = 200_000
# Numbers of the two regressed columns in the normal equations, beside the week numbers from 0 on.
PRICE, QUANTITY = -2, -1
# With less variation left in the log prices than this, they say nothing about the response.
LEAST_VARIATION = 1e-6


def _positive(column: str) -> Column:
    """True for finite values above 0; NaN compares as larger than infinity."""
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def elasticities(spark: SparkSession, priced: DataFrame) -> DataFrame:
    """Response of log quantity to log price per product, beside one constant per store and one per week.

    Taking each store's mean from its rows removes the store constants.  What
    is left are normal equations in the price and the weeks, which add up over
    any split of the stores.  So a product sold in millions of stores is never
    held by one task, and each final system is only as large as the calendar.
    """
    rows = priced.where(_positive("qty") & _positive("unit_price"))
    week = F.floor(F.datediff("week_start", F.lit("1970-01-05")) / 7).cast("long")
    rows = rows.select(*KEYS, week.alias("week"), F.ln("unit_price").alias("x"), F.ln("qty").alias("y"))
    rows = stage(spark, rows)
    per_store = rows.groupBy(*KEYS).agg(F.count("*").alias("n"))
    totals = stage(spark, per_store.groupBy("product_id").agg(F.sum("n").alias("weekly_rows"), F.count("*").alias("stores")))
    parts = F.ceil(F.col("weekly_rows") / ROWS_PER_PART)
    split = rows.join(bounded_broadcast(totals), "product_id").withColumn("part", F.pmod(F.xxhash64("store_id"), parts))
    split = split.select("product_id", "part", "store_id", "week", "x", "y")
    terms = split.groupBy("product_id", "part").applyInArrow(_normal_terms, "product_id string, i long, j long, value double")
    terms = terms.groupBy("product_id", "i", "j").agg(F.sum("value").alias("value"))
    fits = terms.groupBy("product_id").applyInArrow(_price_response, "product_id string, elasticity double")
    return totals.join(fits, "product_id", "left").select("product_id", "weekly_rows", "stores", "elasticity")


def _normal_terms(rows: pa.Table) -> pa.Table:
    """Upper half of the normal equations of some stores of one product, after taking out store means."""
    _, store = np.unique(rows["store_id"].to_numpy(), return_inverse=True)
    weeks, week = np.unique(rows["week"].to_numpy(), return_inverse=True)
    count = np.bincount(store)
    columns = np.stack([rows[c].to_numpy() for c in ("x", "y")])
    columns = np.stack([c - (np.bincount(store, c) / count)[store] for c in columns])
    sold = np.zeros((len(count), len(weeks)))
    sold[store, week] = 1
    size = len(weeks) + 2
    matrix = np.zeros((size, size))
    matrix[:2, :2] = columns @ columns.T
    matrix[:2, 2:] = [np.bincount(week, c, len(weeks)) for c in columns]
    matrix[2:, 2:] = np.diag(sold.sum(0)) - (sold / count[:, None]).T @ sold
    i, j = np.nonzero(np.triu(matrix))
    names = np.concatenate([[PRICE, QUANTITY], weeks])
    product = pa.array([rows["product_id"][0].as_py()] * len(i), pa.string())
    return pa.table({"product_id": product, "i": names[i], "j": names[j], "value": matrix[i, j]})


def _price_response(terms: pa.Table) -> pa.Table:
    """Solve one product's normal equations for the price; null where stores and weeks explain all prices."""
    names, at = np.unique(np.concatenate([[PRICE, QUANTITY], terms["i"].to_numpy(), terms["j"].to_numpy()]), return_inverse=True)
    i, j = np.split(at[2:], 2)
    matrix = np.zeros((len(names), len(names)))
    matrix[i, j] = matrix[j, i] = terms["value"].to_numpy()
    by_week = matrix[:2, 2:]
    # Week constants are only fixed up to one number per group of connected stores, hence the pseudo-inverse.
    left = matrix[:2, :2] - by_week @ np.linalg.pinv(matrix[2:, 2:], rcond=1e-11, hermitian=True) @ by_week.T
    elasticity = left[0, 1] / left[0, 0] if left[0, 0] >= LEAST_VARIATION else None
    return pa.table({"product_id": terms["product_id"][:1].cast(pa.string()), "elasticity": pa.array([elasticity], pa.float64())})


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many percent more or fewer units of each product sell when its price rises by one percent."""
    return elasticities(spark, priced_panel(open_tables(spark, data_dir)))
