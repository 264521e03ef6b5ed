"""Model jobs: early-stopped fit, its validation curve, the parameter search, refit and scoring.

Fits are stored in the shared folder under a key made of the data folder and
the settings, so jobs that need "a fitted model" reuse one fit instead of
growing the same trees again.
"""

from __future__ import annotations

import logging
import threading
import uuid
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.numeric import round_units, unit_prediction
from demandcast.operators import metrics
from demandcast.operators import model as m
from demandcast.operators import model_store as store
from demandcast.plans.inputs import stage
from demandcast.plans.training import split_table
from demandcast.session import run_dir
from demandcast.sources.optional import unless_missing
from demandcast.spec import DEFAULT_SPEC, KEYS, ForecastSpec

log = logging.getLogger(__name__)


def _data_key(spark: SparkSession, data_dir: str) -> str:
    """Names the input by its files' paths, sizes and times, so new data never gets an old model."""
    tables = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ("pos_transactions", "stores", "products")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    sums = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(tuple(files.agg(F.count("*"), sums).first()))


def validation_path(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> str:
    params = m.middle_params(spec.model)
    return store.store_path(spark, "validation", store.model_key(_data_key(spark, data_dir), params, spec))


def validation_fit(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC,
                   split: DataFrame | None = None) -> tuple[m.EarlyStoppedFit, DataFrame, DataFrame]:
    """The early-stopped fit at the centre of the search ranges, from the store or fitted now.

    Returns the fit, the training frame and the validation frame.
    """
    split = split if split is not None else split_table(spark, data_dir, spec)
    train, valid = m.split_frames(split, spec.model)
    params = m.middle_params(spec.model)
    path = validation_path(spark, data_dir, spec)
    fit = store.load_fit(spark, path)
    if fit is None:
        fit = m.fit_early_stopping(stage(spark, train), valid, params, spec.model)
        store.save_fit(spark, path, fit)
    return fit, train, valid


def gbt_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation-week predictions of the early-stopped absolute-error boosted trees."""
    fit, _, valid = validation_fit(spark, data_dir)
    scored = fit.model.transform(valid)
    return scored.select(*KEYS, "week_start", "qty", unit_prediction(F.col("prediction")).alias("prediction"))


_CURVE_SCHEMA = T.StructType(
    [
        T.StructField("round", T.IntegerType(), False),
        T.StructField("val_mae_log", T.DoubleType(), True),
        T.StructField("is_best", T.BooleanType(), False),
    ]
)


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log-scale MAE after every boosting round built, and the best round."""
    fit, _, _ = validation_fit(spark, data_dir)
    rows = [(i + 1, float(v), i + 1 == fit.best_round) for i, v in enumerate(fit.curve)]
    return spark.createDataFrame(rows, _CURVE_SCHEMA)


_TRIAL_SCHEMA = T.StructType(
    [
        T.StructField("trial", T.IntegerType(), False),
        T.StructField("learning_rate", T.DoubleType(), True),
        T.StructField("num_leaves", T.IntegerType(), True),
        T.StructField("subsample", T.DoubleType(), True),
        T.StructField("colsample_bytree", T.DoubleType(), True),
        T.StructField("reg_alpha", T.DoubleType(), True),
        T.StructField("reg_lambda", T.DoubleType(), True),
        T.StructField("best_round", T.IntegerType(), True),
        T.StructField("wmape", T.DoubleType(), True),
        T.StructField("is_best", T.BooleanType(), False),
    ]
)


def _trial_record(r: m.TrialResult) -> dict:
    return {"trial": r.trial, "params": asdict(r.params), "best_round": r.best_round, "wmape": r.wmape}


def _trial_from(record: dict) -> m.TrialResult:
    return m.TrialResult(record["trial"], m.TreeParams(**record["params"]), record["best_round"], record["wmape"])


def search(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC,
           split: DataFrame | None = None) -> list[m.TrialResult]:
    """Run (or resume, or reload) the parameter search for this data folder and settings.

    Each finished trial is appended to the search's trial log at once, so a
    search stopped part-way resumes with the remaining trials only.
    """
    path = store.store_path(spark, "search", store.model_key(_data_key(spark, data_dir), spec))
    facts = store.read_facts(spark, path)
    if facts is not None:
        return [_trial_from(r) for r in facts["trials"]]
    done = {r["trial"]: _trial_from(r) for r in store.read_all_facts(spark, f"{path}-trials")}
    split = split if split is not None else split_table(spark, data_dir, spec)
    train, valid = m.split_frames(split, spec.model)
    lock = threading.Lock()

    def record(result: m.TrialResult) -> None:
        with lock:
            store.write_facts(spark, f"{path}-trials", _trial_record(result))

    results = m.run_trials(stage(spark, train), stage(spark, valid), spec.model,
                           parallelism=spec.model.parallelism, done=done, on_result=record)
    store.write_facts(spark, path, {"trials": [_trial_record(r) for r in results]})
    return results


def tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameter search: one row per trial with its parameters, best round and WMAPE."""
    return spark.createDataFrame([tuple(r.values()) for r in m.trial_rows(search(spark, data_dir))], _TRIAL_SCHEMA)


def final_model_path(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> str:
    return store.store_path(spark, "final", store.model_key(_data_key(spark, data_dir), spec))


def refit(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC, path: str | None = None) -> str:
    """Fit all modelling rows with the best trial's parameters and ``max_trees`` trees; save it.

    Returns the saved model's folder (an earlier complete save is reused).
    The forecast jobs use it from then on.
    """
    path = path or final_model_path(spark, data_dir, spec)
    facts = store.read_facts(spark, f"{path}/facts")
    if facts is not None:
        serve_model(spark, data_dir, facts["model"])
        return facts["model"]
    split = split_table(spark, data_dir, spec)
    best = m.best_trial(search(spark, data_dir, spec, split))
    model = m.fit_final(split, best.params, spec.model)
    folder = f"{path}/model-{uuid.uuid4().hex}"
    model.write().save(folder)
    store.write_facts(spark, f"{path}/facts",
                      {"model": folder, "trial": best.trial, "wmape": best.wmape, "trees": spec.model.max_trees})
    serve_model(spark, data_dir, folder)
    return folder


def _serving_log(spark: SparkSession, data_dir: str) -> str:
    """The log of models in service for a data folder, whatever files it holds by now."""
    return store.store_path(spark, "serving", store.model_key(data_dir.rstrip("/")))


def serve_model(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Make the forecast jobs of this data folder use the model saved at ``folder``, also after more sales arrive."""
    store.write_facts(spark, _serving_log(spark, data_dir), {"model": folder})


def saved_model(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model in service for this data folder; an error when there is none."""
    log_path = _serving_log(spark, data_dir)
    served = store.read_all_facts(spark, log_path)
    if not served:
        raise FileNotFoundError(f"no saved model for {data_dir} in {log_path}; run the training job first")
    return served[-1]["model"]


def final_refit(spark: SparkSession, data_dir: str, spec: ForecastSpec = DEFAULT_SPEC) -> DataFrame:
    """Refit on every modelling row with the best parameters and save the model; reports what was saved."""
    folder = refit(spark, data_dir, spec)
    facts = store.read_facts(spark, f"{final_model_path(spark, data_dir, spec)}/facts")
    gbt = PipelineModel.load(folder).stages[-1]
    return spark.createDataFrame(
        [(folder, int(facts["trial"]), facts["wmape"], int(gbt.getNumTrees))],
        "model_path string, best_trial int, search_wmape double, trees int",
    )


def load_model(path: str) -> PipelineModel:
    """Load a saved model, failing with a clear message when it is missing."""
    if unless_missing(lambda: SparkSession.active().read.text(f"{path}/metadata")) is None:
        raise FileNotFoundError(f"no saved model at {path}; run the training job first")
    return PipelineModel.load(path)


def score_rows(model, features: DataFrame) -> DataFrame:
    """Non-negative unit predictions and their rounded units for modelling rows."""
    scored = model.transform(features.withColumn("features", m.feature_vector()))
    prediction = unit_prediction(F.col("prediction"))
    return scored.select(*KEYS, "week_start", prediction.alias("prediction"), round_units(prediction).alias("units"))


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every modelling row with the saved validation model."""
    split = split_table(spark, data_dir)
    validation_fit(spark, data_dir, split=split)
    facts = store.read_facts(spark, f"{validation_path(spark, data_dir)}/facts")
    return score_rows(GBTRegressionModel.load(facts["model"]), split)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model, load it back, and compare both copies' validation outputs."""
    fit, _, valid = validation_fit(spark, data_dir)
    target = run_dir(spark, "model_roundtrip")
    fit.model.write().save(target)
    loaded = GBTRegressionModel.load(target)
    before = fit.model.setPredictionCol("before").transform(valid)
    both = loaded.setPredictionCol("after").transform(before)
    return both.select(*KEYS, "week_start", "before", "after", (F.col("before") == F.col("after")).alias("same"))


def model_vs_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned model's validation WMAPE beside the three simple baselines.

    The three baseline scores are one aggregate (three rows), read back to
    decide whether the model beats all of them.
    """
    split = split_table(spark, data_dir)
    best = m.best_trial(search(spark, data_dir, DEFAULT_SPEC, split))
    baselines = metrics.baseline_scores(split).collect()
    rows = baselines[0]["rows"] if baselines else 0
    scores = [b["wmape"] for b in baselines]
    beats = best.wmape is not None and all(s is not None and best.wmape < s for s in scores) and len(scores) == 3
    table = [("model", best.wmape, rows, bool(beats))]
    table += [(b["baseline"], b["wmape"], b["rows"], None) for b in baselines]
    return spark.createDataFrame(table, "method string, wmape double, rows bigint, beats_all_baselines boolean")
