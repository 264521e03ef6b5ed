"""Boosted-tree demand model on MLlib: inputs, early stopping, parameter search, scoring.

The model is MLlib's ``GBTRegressor`` with absolute-error loss on the label
ln(1 + max(qty, 0)).  ``boosting`` grows its trees by distributed passes over
the modelling rows; only parameters, per-round errors and fitted models reach
the driver.
"""

from __future__ import annotations

import logging
import math
import random
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.numeric import log_label, to_units, unit_prediction, wmape
from demandcast.operators import boosting
from demandcast.spec import DEFAULT_SPEC, FEATURES, KEYS, ModelSettings

log = logging.getLogger(__name__)

# Trees route NaN to the right child at every split, exactly like the
# largest finite double (every split threshold is finite); MLlib refuses NaN
# in vectors, so NaN features are passed as this value instead.
NAN_STANDIN = sys.float_info.max


def feature_vector(columns=FEATURES) -> Column:
    """The model's feature vector: the features in fixed order as doubles."""
    values = []
    for c in columns:
        v = F.col(c).cast("double")
        values.append(F.when(F.isnan(v), F.lit(NAN_STANDIN)).otherwise(v))
    return array_to_vector(F.array(*values))


def nan_flag(columns=FEATURES) -> Column:
    flag = F.isnan(log_label(F.col("qty")))
    for c in columns:
        flag = flag | F.isnan(F.col(c).cast("double"))
    return F.coalesce(flag, F.lit(False))


def model_frame(rows: DataFrame) -> DataFrame:
    """Rows with ``features`` (vector), ``label`` and ``has_nan`` added."""
    return rows.withColumn("features", feature_vector()).withColumn("label", log_label(F.col("qty"))).withColumn(
        "has_nan", nan_flag()
    )


@dataclass(frozen=True)
class TreeParams:
    """One point of the search space (learning rate, leaves, row and column sampling, leaf penalties)."""

    learning_rate: float
    num_leaves: int
    subsample: float
    colsample_bytree: float
    reg_alpha: float | None = None
    reg_lambda: float | None = None

    @property
    def max_depth(self) -> int:
        """Depth of a balanced tree with at least ``num_leaves`` leaves."""
        return max(1, math.ceil(math.log2(max(2, self.num_leaves))))

    def rules(self, seed: int) -> boosting.Rules:
        return boosting.Rules(self.max_depth, self.learning_rate, self.subsample, self.colsample_bytree, seed)

    def estimator(self, trees: int, seed: int) -> TreeEstimator:
        return TreeEstimator(self, trees, seed)


@dataclass(frozen=True)
class TreeEstimator:
    """Fits a fixed number of trees, without early stopping."""

    params: TreeParams
    trees: int
    seed: int

    def fit(self, train: DataFrame) -> GBTRegressionModel:
        models = []

        def finished(_, fit, limits):
            models.append(boosting.to_model(train.sparkSession, fit, self.trees, limits))

        boosting.boost(train, None, [boosting.Boosting(self.params.rules(self.seed))], self.trees, lambda _: False, finished)
        return models[0]


def draw_params(settings: ModelSettings, trials: int) -> list[TreeParams]:
    """Seeded random draws from the search ranges.

    L1 and L2 leaf penalties have no MLlib counterpart, so they are not
    drawn and stay null.
    """
    rng = random.Random(settings.seed)
    out = []
    for _ in range(trials):
        out.append(
            TreeParams(
                learning_rate=rng.uniform(*settings.learning_rate),
                num_leaves=rng.randint(*settings.num_leaves),
                subsample=rng.uniform(*settings.subsample),
                colsample_bytree=rng.uniform(*settings.colsample_bytree),
            )
        )
    return out


def middle_params(settings: ModelSettings) -> TreeParams:
    """The centre of every search range: a fixed, in-range setting for single fits."""
    def mid(r):
        return (r[0] + r[1]) / 2.0

    return TreeParams(
        learning_rate=mid(settings.learning_rate),
        num_leaves=int(round(mid(settings.num_leaves))),
        subsample=mid(settings.subsample),
        colsample_bytree=mid(settings.colsample_bytree),
    )


@dataclass
class EarlyStoppedFit:
    """The model of the best round, and the validation error of every round until the fit stopped."""

    model: GBTRegressionModel
    curve: list[float]
    best_round: int
    params: TreeParams

    @property
    def rounds(self) -> int:
        return len(self.curve)


def stopping_round(curve: list[float], patience: int) -> tuple[int, int]:
    """Best round and last round of a validation curve, read in order.

    The last round is the first that lies ``patience`` rounds behind the
    lowest error so far; a lower error after it no longer counts.
    """
    best = 0
    for i, error in enumerate(curve):
        if error < curve[best]:
            best = i
        elif i - best >= patience:
            return best + 1, i + 1
    return best + 1, len(curve)


def fit_side_by_side(train: DataFrame, valid: DataFrame, params: list[TreeParams], settings: ModelSettings,
                     on_fit: Callable[[int, EarlyStoppedFit], None]) -> None:
    """Grow one early-stopped fit per parameter set, all in the same passes over the rows.

    A fit ends once ``patience`` rounds pass without a lower validation
    error, or at the cap, and goes to ``on_fit`` with its index while the
    others grow on.
    """
    def stops(curve: list[float]) -> bool:
        best, last = stopping_round(curve, settings.patience)
        return last - best >= settings.patience

    def hand_over(i: int, fit: boosting.Boosting, limits: list) -> None:
        best, _ = stopping_round(fit.curve, settings.patience)
        on_fit(i, EarlyStoppedFit(boosting.to_model(train.sparkSession, fit, best, limits), fit.curve, best, params[i]))

    with ThreadPoolExecutor(max_workers=4) as pool:
        ended = []
        boosting.boost(train, valid, [boosting.Boosting(p.rules(settings.seed)) for p in params], settings.max_trees, stops,
                       lambda *fit: ended.append(pool.submit(hand_over, *fit)))
        for future in ended:
            future.result()


def fit_early_stopping(train: DataFrame, valid: DataFrame, params: TreeParams, settings: ModelSettings) -> EarlyStoppedFit:
    """Grow trees until ``patience`` rounds pass without a lower validation error, or to the cap."""
    fits = []
    fit_side_by_side(train, valid, [params], settings, lambda _, fit: fits.append(fit))
    return fits[0]


def first_trees(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after ``rounds`` rounds."""
    if rounds >= model.getNumTrees:
        return model
    context = SparkContext._active_spark_context
    regression = context._jvm.org.apache.spark.ml.regression
    trees = context._gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model._java_obj.trees()[:rounds], model.treeWeights[:rounds], strict=True)):
        trees[i], weights[i] = tree, float(weight)
    return GBTRegressionModel(regression.GBTRegressionModel(f"{model.uid}_first_{rounds}", trees, weights))


def training_rows(rows: DataFrame, settings: ModelSettings) -> DataFrame:
    """Features and label of the rows without NaN (the fit leaves them out), and what decides their sampling.

    Trees sample a row by its series and week, so they depend on the rows and
    the settings alone, not on files, cores or partitions.
    """
    dealt = model_frame(rows).where(~F.col("has_nan")).repartition(settings.partitions, *KEYS)
    return dealt.select("features", "label", boosting.row_draw())


def split_frames(split: DataFrame, settings: ModelSettings = DEFAULT_SPEC.model) -> tuple[DataFrame, DataFrame]:
    """The rows to fit on and all validation rows."""
    return training_rows(split.where(~F.col("is_validation")), settings), model_frame(split.where("is_validation"))


@dataclass
class TrialResult:
    trial: int
    params: TreeParams
    best_round: int
    wmape: float | None


def score_trial(fit: EarlyStoppedFit, valid: DataFrame) -> float | None:
    """Validation WMAPE of the best round's unrounded, non-negative predictions."""
    scored = fit.model.transform(valid)
    return scored.agg(wmape(F.col("qty"), unit_prediction(F.col("prediction")))).first()[0]


def run_trials(train: DataFrame, valid: DataFrame, settings: ModelSettings, trials: int | None = None,
               parallelism: int = 4, done: dict[int, TrialResult] | None = None,
               on_result: Callable[[TrialResult], None] | None = None) -> list[TrialResult]:
    """Fit and score every drawn parameter set, ``parallelism`` of them side by side.

    Draws are seeded, so trial i has the same parameters on every run:
    ``done`` holds results of an earlier, interrupted run, which are not
    fitted again, and ``on_result`` is called as each new trial finishes (for
    example to record it).
    """
    params = draw_params(settings, trials or settings.trials)
    results = {i: r for i, r in (done or {}).items() if i <= len(params)}
    missing = [i for i in range(1, len(params) + 1) if i not in results]
    for start in range(0, len(missing), max(1, parallelism)):
        group = missing[start : start + max(1, parallelism)]

        def score(at: int, fit: EarlyStoppedFit, group=group) -> None:
            result = TrialResult(group[at], fit.params, fit.best_round, score_trial(fit, valid))
            log.info("trial %d: best round %d of %d, wmape %s", result.trial, fit.best_round, fit.rounds, result.wmape)
            results[result.trial] = result
            if on_result is not None:
                on_result(result)

        fit_side_by_side(train, valid, [params[i - 1] for i in group], settings, score)
    return [results[i + 1] for i in range(len(params))]


def best_trial(results: list[TrialResult]) -> TrialResult:
    """Lowest WMAPE, earliest trial on ties; trials without a score rank last."""
    return min(results, key=lambda r: (r.wmape is None, r.wmape if r.wmape is not None else 0.0, r.trial))


def trial_rows(results: list[TrialResult]) -> list[dict]:
    best = best_trial(results).trial if results else None
    rows = []
    for r in results:
        p = asdict(r.params)
        rows.append(
            {
                "trial": r.trial,
                "learning_rate": p["learning_rate"],
                "num_leaves": p["num_leaves"],
                "subsample": p["subsample"],
                "colsample_bytree": p["colsample_bytree"],
                "reg_alpha": p["reg_alpha"],
                "reg_lambda": p["reg_lambda"],
                "best_round": r.best_round,
                "wmape": r.wmape,
                "is_best": r.trial == best,
            }
        )
    return rows


def fit_final(rows: DataFrame, params: TreeParams, settings: ModelSettings) -> PipelineModel:
    """Fit all modelling rows (NaN rows left out) with ``max_trees`` trees and no early stopping.

    The result is a ``PipelineModel`` holding only the fitted trees; it reads
    the ``features`` vector built by ``model_frame``.
    """
    # Written once, as the fit also reads them to count them and to place the bins.
    fitted = params.estimator(settings.max_trees, settings.seed).fit(training_rows(rows, settings).checkpoint())
    return PipelineModel([fitted])


class SavedModelScorer:
    """Adapter for the recursive forecast: builds the feature vector, then applies the model."""

    def __init__(self, model):
        self.model = model

    def score(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(df.withColumn("features", feature_vector()))
        return out.withColumn("_quantity", to_units(F.col("prediction"))).drop("prediction", "features")
