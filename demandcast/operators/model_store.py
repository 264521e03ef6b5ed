"""Fitted models kept in the shared folder, with the facts of their fit beside them."""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import asdict

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from demandcast.operators.model import EarlyStoppedFit, TreeParams
from demandcast.session import models_dir
from demandcast.sources.optional import unless_missing


def model_key(*parts) -> str:
    """A stable name for a model from what determines it (data folder, parameters, settings)."""
    text = json.dumps([repr(p) for p in parts], sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def store_path(spark: SparkSession, kind: str, key: str) -> str:
    return f"{models_dir(spark)}/{kind}-{key}"


def write_facts(spark: SparkSession, path: str, facts: dict) -> None:
    """Append a small JSON record, written with Spark so it lands wherever the models do.

    Records are only ever appended; a reader takes the earliest one.
    """
    record = spark.createDataFrame([(time.time_ns(), json.dumps(facts))], "seq long, facts string")
    record.coalesce(1).write.mode("append").json(path)


def read_facts(spark: SparkSession, path: str) -> dict | None:
    facts = read_all_facts(spark, path)
    return facts[0] if facts else None


def read_all_facts(spark: SparkSession, path: str) -> list[dict]:
    """Every record appended at ``path``, oldest first (empty when none)."""
    records = unless_missing(lambda: spark.read.schema("seq long, facts string").json(path))
    return [] if records is None else [json.loads(r["facts"]) for r in records.orderBy("seq").collect()]


def save_fit(spark: SparkSession, path: str, fit: EarlyStoppedFit) -> None:
    """Save the model in a new folder, then record it; facts exist only for a complete save."""
    folder = f"{path}/model-{uuid.uuid4().hex}"
    fit.model.write().save(folder)
    write_facts(spark, f"{path}/facts", {"model": folder, "curve": fit.curve, "best_round": fit.best_round,
                                         "params": asdict(fit.params)})


def load_fit(spark: SparkSession, path: str) -> EarlyStoppedFit | None:
    facts = read_facts(spark, f"{path}/facts")
    if facts is None:
        return None
    model = GBTRegressionModel.load(facts["model"])
    return EarlyStoppedFit(model, facts["curve"], facts["best_round"], TreeParams(**facts["params"]))
