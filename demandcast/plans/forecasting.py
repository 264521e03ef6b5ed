"""Forecast-side jobs: series selection, seeds, the future grid, serving features and the recursion.

The recursion here uses the fixed test formula (see ``FixedFormula``) so its
results are exact and can be stated in SQL; the model-driven forecast job in
``demandcast.plans.jobs`` runs the same recursion with a fitted model.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.operators import forecast as fc
from demandcast.operators import timeline as tl
from demandcast.operators.selection import top_recent_pairs as select_pairs
from demandcast.operators.features import feature_table, with_unit_price
from demandcast.plans.inputs import modelling_table, open_tables, repaired_panel, stage
from demandcast.plans.panel import PANEL_CTES
from demandcast.session import run_dir
from demandcast.sources.tables import SalesTables
from demandcast.spec import DEFAULT_SPEC, KEYS, ForecastSpec

log = logging.getLogger(__name__)


@dataclass
class ForecastContext:
    """The staged tables a forecast job reads more than once."""

    spark: SparkSession
    tables: SalesTables
    spec: ForecastSpec = DEFAULT_SPEC

    @cached_property
    def panel(self) -> DataFrame:
        """The repaired weekly panel, written once; features and prices both read it."""
        return stage(self.spark, repaired_panel(self.tables, self.spec))

    @cached_property
    def features(self) -> DataFrame:
        return stage(self.spark, feature_table(self.panel, self.spec))

    @property
    def priced(self) -> DataFrame:
        return with_unit_price(self.panel)

    @cached_property
    def pairs(self) -> DataFrame:
        """Selected pairs; at most ``pair_limit`` rows, written once."""
        return stage(self.spark, select_pairs(self.features, self.spec, lambda df: stage(self.spark, df)))

    @cached_property
    def seeds(self) -> DataFrame:
        return tl.seed_history(self.features, self.spec)

    @cached_property
    def carried_price(self) -> float:
        return tl.carried_price_as_written(self.seeds)

    def histories(self, mode: str) -> DataFrame:
        if mode == fc.AS_WRITTEN:
            return fc.histories_as_written(self.seeds, self.pairs, self.carried_price)
        return fc.histories_consistent(self.priced, self.pairs, self.spec)

    def steps(self, scorer, mode: str) -> DataFrame:
        return fc.forecast_steps(self.histories(mode), scorer, mode, self.spec)


def context(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> ForecastContext:
    return ForecastContext(spark, open_tables(spark, data_dir), spec)


_S = DEFAULT_SPEC

# SQL stages after the modelling table: selected pairs, seeds, histories.
FORECAST_CTES = (
    PANEL_CTES
    + f"""
, totals AS (
  SELECT store_id, product_id, SUM(qty) AS recent_qty FROM features
  WHERE month(week_start) >= {_S.recent_from_month} GROUP BY store_id, product_id
)
, ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY recent_qty DESC, store_id, product_id) AS INTEGER) AS rank
  FROM totals
)
, pairs AS (SELECT store_id, product_id, recent_qty, rank FROM ranked WHERE rank <= {_S.pair_limit})
, seeds AS (
  SELECT store_id, product_id, week_start, qty, price_lag_1,
         CAST(ROW_NUMBER() OVER (PARTITION BY store_id, product_id ORDER BY week_start DESC) AS INTEGER)
           AS seed_position
  FROM features
  WHERE week_start > DATE '{_S.seed_after}' AND week_start < DATE '{_S.horizon_start}'
)
, steps AS (SELECT CAST(unnest(range(1, {_S.horizon_weeks + 1})) AS INTEGER) AS step)
, grid AS (
  SELECT p.store_id, p.product_id, s.step,
         CAST(DATE '{_S.horizon_start}' + 7 * (s.step - 1) AS DATE) AS week_start
  FROM pairs p, steps s
)
, carried AS (
  SELECT COALESCE((SELECT price_lag_1 FROM seeds
                   ORDER BY week_start DESC, store_id DESC, product_id DESC LIMIT 1), 0.0) AS carried_price
)
, seed_hist AS (
  SELECT p.store_id, p.product_id,
         MAX(sd.qty) FILTER (WHERE sd.seed_position = 1) AS h1,
         MAX(sd.qty) FILTER (WHERE sd.seed_position = 2) AS h2,
         MAX(sd.qty) FILTER (WHERE sd.seed_position = 3) AS h3,
         MAX(sd.qty) FILTER (WHERE sd.seed_position = 4) AS h4,
         COUNT(sd.qty) AS n
  FROM pairs p LEFT JOIN seeds sd ON sd.store_id = p.store_id AND sd.product_id = p.product_id
  GROUP BY p.store_id, p.product_id
)
, recent_rows AS (
  SELECT r.store_id, r.product_id, r.week_start, r.qty, r.unit_price,
         ROW_NUMBER() OVER (PARTITION BY r.store_id, r.product_id ORDER BY r.week_start DESC) AS back
  FROM priced r JOIN pairs p ON r.store_id = p.store_id AND r.product_id = p.product_id
  WHERE r.week_start < DATE '{_S.horizon_start}'
)
, last_hist AS (
  SELECT store_id, product_id,
         MAX(qty) FILTER (WHERE back = 1) AS h1, MAX(qty) FILTER (WHERE back = 2) AS h2,
         MAX(qty) FILTER (WHERE back = 3) AS h3, MAX(qty) FILTER (WHERE back = 4) AS h4,
         LEAST(COUNT(*), 4) AS n,
         MAX(week_start) AS last_week,
         MAX(unit_price) FILTER (WHERE back = 1) AS last_price
  FROM recent_rows GROUP BY store_id, product_id
)
"""
)


def _serving_sql(source: str, dom: str, dow: str, holiday: str, price: str) -> str:
    return f"""
, base AS (SELECT * FROM {source})
, stats AS (
  SELECT *, CASE WHEN n >= 4 THEN (((h4 + h3) + h2) + h1) / 4 END AS m FROM base
)
SELECT store_id, product_id, DATE '{_S.horizon_start}' AS week_start,
       CAST({dom} AS INTEGER) AS day_of_month, CAST({dow} AS INTEGER) AS day_of_week,
       CAST(weekofyear(DATE '{_S.horizon_start}') AS INTEGER) AS week_of_year,
       CAST(month(DATE '{_S.horizon_start}') AS INTEGER) AS month,
       COALESCE(h1, 0.0) AS lag_1, COALESCE(h2, 0.0) AS lag_2, COALESCE(h4, 0.0) AS lag_4,
       CASE WHEN n >= 4 THEN m ELSE 0.0 END AS roll_mean_4,
       CASE WHEN n >= 4 THEN sqrt(((((h4 - m) * (h4 - m) + (h3 - m) * (h3 - m)) + (h2 - m) * (h2 - m))
                                  + (h1 - m) * (h1 - m)) / 3) ELSE 0.0 END AS roll_std_4,
       CASE WHEN n >= 4 THEN least(h1, h2, h3, h4) ELSE 0.0 END AS roll_min_4,
       CASE WHEN n >= 4 THEN greatest(h1, h2, h3, h4) ELSE 0.0 END AS roll_max_4,
       {holiday} AS has_holiday,
       CAST({price} AS DOUBLE) AS price_lag_1
FROM stats
"""


def _recursion_sql(source: str) -> str:
    """Five chained steps of the fixed formula over the latest-first history h1..h4."""
    parts = [f", r0 AS (SELECT store_id, product_id, h1 AS a1, h2 AS a2, h3 AS a3, h4 AS a4, n FROM {source})"]
    for t in range(1, _S.horizon_weeks + 1):
        prev = f"r{t - 1}"
        parts.append(
            f""", q{t} AS (
  SELECT *, CAST(greatest(round_even(greatest(0.5 * COALESCE(a1, 0.0) + 0.25 * COALESCE(a2, 0.0)
         + 0.25 * (CASE WHEN n >= 4 THEN (((a4 + a3) + a2) + a1) / 4 ELSE 0.0 END) + 0.01, 0.0), 0), 0) AS BIGINT)
         AS quantity
  FROM {prev})
, r{t} AS (SELECT store_id, product_id, CAST(quantity AS DOUBLE) AS a1, a1 AS a2, a2 AS a3, a3 AS a4, n + 1 AS n
          FROM q{t})"""
        )
    unions = "\nUNION ALL ".join(
        f"SELECT CAST(weekofyear(DATE '{w}') AS INTEGER) AS week, CAST(store_id AS BIGINT) AS store_id, "
        f"CAST(product_id AS BIGINT) AS product_id, quantity FROM q{t}"
        for t, w in enumerate(_S.horizon, start=1)
    )
    return "\n".join(parts) + f"\n, forecast AS ({unions})\n"


def top_recent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling store-product pairs of October to December, ranked without gaps."""
    return context(spark, data_dir).pairs


TOP_RECENT_PAIRS_SQL = FORECAST_CTES + "SELECT * FROM pairs"


def seed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent modelling rows of every series that seed the forecast's lags and price."""
    return tl.seed_history(modelling_table(open_tables(spark, data_dir)))


SEED_HISTORY_SQL = FORECAST_CTES + "SELECT * FROM seeds"


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five January 2023 weeks for every selected pair."""
    return tl.future_grid(context(spark, data_dir).pairs)


FUTURE_GRID_SQL = (
    FORECAST_CTES
    + "SELECT store_id, product_id, step, week_start, CAST(weekofyear(week_start) AS INTEGER) AS week_of_year FROM grid"
)


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed rows of every series stacked with the empty future weeks of the selected pairs."""
    ctx = context(spark, data_dir)
    return tl.forecast_timeline(ctx.seeds, tl.future_grid(ctx.pairs))


_TIMELINE_CTE = """
, timeline AS (
  SELECT store_id, product_id, week_start, qty, price_lag_1, FALSE AS is_future FROM seeds
  UNION ALL
  SELECT store_id, product_id, week_start, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), TRUE FROM grid
)
"""

FORECAST_TIMELINE_SQL = FORECAST_CTES + _TIMELINE_CTE + "SELECT * FROM timeline"


def carried_price_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one price the established forecast rules carry into every future week."""
    seeds = tl.seed_history(modelling_table(open_tables(spark, data_dir)))
    agg = seeds.agg(F.max_by("price_lag_1", F.struct("week_start", *KEYS)).alias("p"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("p")).cast("double").alias("carried_price"))


CARRIED_PRICE_AS_WRITTEN_SQL = FORECAST_CTES + "SELECT CAST(carried_price AS DOUBLE) AS carried_price FROM carried"


def carried_price_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected pair's latest week before the horizon and its unit price."""
    ctx = context(spark, data_dir)
    return tl.carried_price_per_series(ctx.priced, ctx.pairs)


CARRIED_PRICE_PER_SERIES_SQL = FORECAST_CTES + "SELECT store_id, product_id, last_week, last_price FROM last_hist"


def serving_features_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """First forecast week's features per selected pair, under the established forecast rules."""
    ctx = context(spark, data_dir)
    return fc.serving_features(ctx.histories(fc.AS_WRITTEN), fc.AS_WRITTEN)


SERVING_FEATURES_AS_WRITTEN_SQL = FORECAST_CTES + _serving_sql(
    "seed_hist, carried", "0", "0", "FALSE", "carried_price"
)


def serving_features_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """First forecast week's features per selected pair, computed as in training."""
    ctx = context(spark, data_dir)
    return fc.serving_features(ctx.histories(fc.CONSISTENT), fc.CONSISTENT)


SERVING_FEATURES_CONSISTENT_SQL = FORECAST_CTES + _serving_sql(
    "last_hist",
    f"dayofmonth(DATE '{_S.horizon_start}')",
    f"isodow(DATE '{_S.horizon_start}')",
    "FALSE",
    "last_price",
)


def seed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected pairs by their number of seed weeks (0 to 4), with shares."""
    ctx = context(spark, data_dir)
    per_pair = ctx.pairs.select(*KEYS).join(
        ctx.seeds.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("seeds")), list(KEYS), "left"
    ).select(F.coalesce(F.col("seeds"), F.lit(0)).cast("int").alias("seeds"))
    counts = per_pair.groupBy("seeds").agg(F.count(F.lit(1)).alias("pairs"))
    levels = spark.range(0, DEFAULT_SPEC.rolling_size + 1).select(F.col("id").cast("int").alias("seeds"))
    table = levels.join(counts, "seeds", "full").select(
        "seeds", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs")
    )
    total = F.sum("pairs").over(Window.partitionBy())
    return table.select("seeds", "pairs", F.try_divide(F.col("pairs").cast("double"), total).alias("share"))


SEED_COVERAGE_SQL = (
    FORECAST_CTES
    + """
, levels AS (SELECT CAST(unnest(range(0, 5)) AS INTEGER) AS seeds)
, per_pair AS (SELECT CAST(n AS INTEGER) AS seeds FROM seed_hist)
, counts AS (SELECT seeds, COUNT(*) AS pairs FROM per_pair GROUP BY seeds)
, tbl AS (SELECT COALESCE(l.seeds, c.seeds) AS seeds, CAST(COALESCE(c.pairs, 0) AS BIGINT) AS pairs
          FROM levels l FULL JOIN counts c ON l.seeds = c.seeds)
SELECT seeds, pairs, CASE WHEN SUM(pairs) OVER () = 0 THEN NULL
                          ELSE pairs / SUM(pairs) OVER () END AS share
FROM tbl
"""
)


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast timeline with the first forecast week's quantities written back by key."""
    ctx = context(spark, data_dir)
    timeline = tl.forecast_timeline(ctx.seeds, tl.future_grid(ctx.pairs))
    first = ctx.steps(fc.FixedFormula(), fc.AS_WRITTEN).where(F.col("step") == 1)
    updates = first.select(*KEYS, "week_start", F.col("quantity").cast("double").alias("qty"))
    return tl.keyed_update(timeline, updates)


KEYED_UPDATE_SQL = (
    FORECAST_CTES
    + _TIMELINE_CTE
    + _recursion_sql("seed_hist")
    + f"""
SELECT t.store_id, t.product_id, t.week_start,
       COALESCE(CASE WHEN t.week_start = DATE '{_S.horizon_start}' THEN CAST(q.quantity AS DOUBLE) END, t.qty) AS qty,
       t.price_lag_1, t.is_future
FROM timeline t LEFT JOIN q1 q ON t.store_id = q.store_id AND t.product_id = q.product_id
"""
)


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five January 2023 weeks per selected pair with the fixed formula, fed back week by week."""
    return fc.delivery_format(context(spark, data_dir).steps(fc.FixedFormula(), fc.AS_WRITTEN))


RECURSIVE_FORECAST_SQL = FORECAST_CTES + _recursion_sql("seed_hist") + "SELECT * FROM forecast"


def recursive_forecast_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same recursion with histories and prices computed as in training."""
    return fc.delivery_format(context(spark, data_dir).steps(fc.FixedFormula(), fc.CONSISTENT))


RECURSIVE_FORECAST_CONSISTENT_SQL = FORECAST_CTES + _recursion_sql("last_hist") + "SELECT * FROM forecast"


def write_forecast(forecast: DataFrame, path: str) -> DataFrame:
    """Write the forecast as Parquet, replacing the folder, and return the written rows.

    Rows are counted while they are written (an observed metric), so the
    count needs no second pass.
    """
    seen = Observation(f"forecast_rows_{uuid.uuid4().hex}")
    observed = forecast.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").parquet(path)
    log.info("wrote %s forecast rows to %s", seen.get.get("rows"), path)
    return forecast.sparkSession.read.parquet(path)


def forecast_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The fixed-formula forecast written as Parquet in the delivery format and read back."""
    ctx = context(spark, data_dir)
    log.info("selected %s pairs", ctx.pairs.count())
    target = output or run_dir(spark, "forecast_export")
    return write_forecast(fc.delivery_format(ctx.steps(fc.FixedFormula(), fc.AS_WRITTEN)), target)


FORECAST_EXPORT_SQL = RECURSIVE_FORECAST_SQL


def preview(forecast: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows by week, store and product, numbered from 1 (an ordered take of ``rows``)."""
    order = [F.col("week"), F.col("store_id"), F.col("product_id")]
    first = forecast.orderBy(*order).limit(rows)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *forecast.columns)


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the exported forecast."""
    return preview(forecast_export(spark, data_dir))


FORECAST_PREVIEW_SQL = (
    FORECAST_CTES
    + _recursion_sql("seed_hist")
    + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY week, store_id, product_id) AS INTEGER) AS position, *
FROM forecast ORDER BY week, store_id, product_id LIMIT 5
"""
)
