"""Jobs on the modelling table before any model: time split, label, baselines, model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandcast.functions.numeric import log_label, to_units
from demandcast.operators import metrics
from demandcast.operators.features import feature_table
from demandcast.operators.selection import split_by_time, validation_cutoff
from demandcast.plans.inputs import modelling_table, open_tables, repaired_panel, stage
from demandcast.plans.panel import PANEL_CTES
from demandcast.spec import DEFAULT_SPEC, FEATURES, KEYS, ForecastSpec


def split_table(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """The modelling table with its is_validation flag, written once for jobs that read it several times."""
    return stage(spark, time_split(spark, data_dir, spec))


def time_split(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """The modelling table with its is_validation flag; only the cutoff is computed before it is used."""
    weekly = repaired_panel(open_tables(spark, data_dir), spec)
    return split_by_time(feature_table(weekly, spec), validation_cutoff(weekly, spec))


def latest_week_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest modelling week, the validation cutoff four weeks earlier, and rows on each side.

    The modelling table is first reduced to one row per week (a partial
    aggregate on every task), so the cutoff and both counts come from a table
    bounded by the number of calendar weeks.
    """
    features = modelling_table(open_tables(spark, data_dir))
    weeks = features.groupBy("week_start").agg(F.count(F.lit(1)).alias("rows"))
    days = 7 * DEFAULT_SPEC.validation_weeks
    everything = Window.partitionBy()
    marked = weeks.withColumn("last_week", F.max("week_start").over(everything)).withColumn(
        "cutoff", F.date_sub("last_week", days)
    )
    return marked.groupBy("last_week", "cutoff").agg(
        F.sum(F.when(F.col("week_start") < F.col("cutoff"), F.col("rows")).otherwise(0)).cast("long").alias("training_rows"),
        F.sum(F.when(F.col("week_start") >= F.col("cutoff"), F.col("rows")).otherwise(0)).cast("long").alias("validation_rows"),
    )


_CUTOFF_CTE = f"""
, bounds AS (SELECT MAX(week_start) AS last_week, MAX(week_start) - {7 * DEFAULT_SPEC.validation_weeks} AS cutoff FROM features)
, split AS (SELECT f.*, f.week_start >= b.cutoff AS is_validation FROM features f, bounds b)
"""

LATEST_WEEK_CUTOFF_SQL = (
    PANEL_CTES
    + _CUTOFF_CTE
    + """
SELECT b.last_week, CAST(b.cutoff AS DATE) AS cutoff,
       CAST(COUNT(*) FILTER (WHERE f.week_start < b.cutoff) AS BIGINT) AS training_rows,
       CAST(COUNT(*) FILTER (WHERE f.week_start >= b.cutoff) AS BIGINT) AS validation_rows
FROM bounds b JOIN features f ON TRUE
GROUP BY b.last_week, b.cutoff
"""
)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling row labelled training or validation by its week alone."""
    return time_split(spark, data_dir).select(*KEYS, "week_start", "qty", "is_validation")


TEMPORAL_SPLIT_SQL = PANEL_CTES + _CUTOFF_CTE + "SELECT store_id, product_id, week_start, qty, is_validation FROM split"


def target_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale label of each weekly quantity and its back-transform to whole units."""
    features = modelling_table(open_tables(spark, data_dir))
    labelled = features.select(*KEYS, "week_start", "qty", log_label(F.col("qty")).alias("label"))
    return labelled.withColumn("units", to_units(F.col("label")))


TARGET_TRANSFORM_SQL = (
    PANEL_CTES
    + """
, labelled AS (SELECT store_id, product_id, week_start, qty, ln(1 + greatest(qty, 0)) AS label FROM features)
SELECT store_id, product_id, week_start, qty, label,
       CAST(greatest(round_even(exp(label) - 1, 0), 0) AS BIGINT) AS units
FROM labelled
"""
)


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """WMAPE and log-scale MAE of the previous-week forecast on the validation weeks."""
    return metrics.naive_metrics(time_split(spark, data_dir))


VALIDATION_METRICS_SQL = (
    PANEL_CTES
    + _CUTOFF_CTE
    + """
, v AS (SELECT qty, greatest(lag_1, 0) AS p FROM split WHERE is_validation)
SELECT CASE WHEN SUM(abs(qty)) = 0 THEN NULL ELSE SUM(abs(qty - p)) / SUM(abs(qty)) END AS wmape,
       AVG(abs(ln(1 + greatest(qty, 0)) - ln(1 + p))) AS mae_log,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM v
"""
)


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """WMAPE of the previous-week, four-week-mean and training-median forecasts."""
    return metrics.baseline_scores(split_table(spark, data_dir))


BASELINE_SCORES_SQL = (
    PANEL_CTES
    + _CUTOFF_CTE
    + """
, m AS (SELECT median(qty) AS med FROM split WHERE NOT is_validation)
, v AS (SELECT s.qty, greatest(s.lag_1, 0) AS p1, greatest(s.roll_mean_4, 0) AS p2, greatest(m.med, 0) AS p3
        FROM split s, m WHERE s.is_validation)
, scores AS (
  SELECT CASE WHEN SUM(abs(qty)) = 0 THEN NULL ELSE SUM(abs(qty - p1)) / SUM(abs(qty)) END AS lag_1,
         CASE WHEN SUM(abs(qty)) = 0 THEN NULL ELSE SUM(abs(qty - p2)) / SUM(abs(qty)) END AS roll_mean_4,
         CASE WHEN SUM(abs(qty)) = 0 THEN NULL ELSE SUM(abs(qty - p3)) / SUM(abs(qty)) END AS train_median,
         CAST(COUNT(*) AS BIGINT) AS rows
  FROM v)
SELECT 'lag_1' AS baseline, lag_1 AS wmape, rows FROM scores
UNION ALL SELECT 'roll_mean_4', roll_mean_4, rows FROM scores
UNION ALL SELECT 'train_median', train_median, rows FROM scores
"""
)


def approx_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training median from a mergeable sketch (no full sort) and its exact validation WMAPE."""
    return metrics.approx_median_baseline(split_table(spark, data_dir))


def model_matrix(split: DataFrame) -> DataFrame:
    """The exact model input: 13 features in fixed order as doubles, label, split flag, NaN flag."""
    values = [F.col(c).cast("double") for c in FEATURES]
    label = log_label(F.col("qty"))
    nan = F.isnan(label)
    for v in values:
        nan = nan | F.isnan(v)
    return split.select(
        *KEYS,
        "week_start",
        F.array(*values).alias("features"),
        label.alias("label"),
        "is_validation",
        F.coalesce(nan, F.lit(False)).alias("has_nan"),
    )


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modelling row: the feature array the model reads, its label and flags."""
    return model_matrix(time_split(spark, data_dir))


_FEATURE_LIST_SQL = ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)
_NAN_SQL = " OR ".join(f"isnan(CAST({c} AS DOUBLE))" for c in FEATURES)

MODEL_INPUT_MATRIX_SQL = (
    PANEL_CTES
    + _CUTOFF_CTE
    + f"""
SELECT store_id, product_id, week_start, [{_FEATURE_LIST_SQL}] AS features,
       ln(1 + greatest(qty, 0)) AS label, is_validation,
       (isnan(ln(1 + greatest(qty, 0))) OR {_NAN_SQL}) AS has_nan
FROM split
"""
)
