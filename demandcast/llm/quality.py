"""Document quality by kernel ridge regression on random Fourier features.

A document is described by statistics of its whole text.  Random Fourier
features turn them into a space where a linear model acts like a Gaussian
kernel.  Every partition sums up its own part of the normal equations, Spark
adds the parts, and the driver solves one small system.  Isotonic regression
then turns the scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import in_arrow, in_training_part, read_table, staged

FEATURES = 256  # random Fourier features
WIDTH = 4.0  # of the Gaussian kernel, in standard deviations of a statistic
RIDGE = 1e-3
BINS = 1000  # scores are counted in this many steps for the calibration
LONGEST_WORD = 30

# Groups of ASCII characters whose shares of a text are statistics.
CHARACTERS = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " ",
    "\n",
    ".",
    ",",
    "!?",
    "#$%&*@^~",
    "|<>{}[]=+_\\/",
    "\"'():;-",
)
GROUP_OF = np.full(256, len(CHARACTERS))
for _group, _characters in enumerate(CHARACTERS):
    GROUP_OF[list(_characters.encode())] = _group


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text; those of a null or empty one are all zero."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(len(CHARACTERS) + 11)
    shares = np.bincount(GROUP_OF, np.bincount(np.frombuffer(data, np.uint8), minlength=256)) / len(data)
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.concatenate(
        [
            np.sqrt(shares),
            [
                np.log1p(len(words)),
                np.log1p(lengths.mean()),
                np.log1p(lengths.std()),
                (lengths > LONGEST_WORD).mean(),
                len(counts) / len(words),
                np.log(len(counts)) / np.log(len(words) + 1),
                counts.most_common(1)[0][1] / len(words),
                len(set(lines)) / len(lines),
                np.log1p(len(words) / len(lines)),
                sum(n for n in counts.values() if n > 1) / len(words),
            ],
        ]
    )


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # calibrated probability of each score bin

    @classmethod
    def untrained(cls, mean: np.ndarray, scale: np.ndarray, seed: int = 11) -> QualityModel:
        rng = np.random.default_rng(seed)
        directions = rng.normal(0, 1 / WIDTH, (len(mean), FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        return cls(mean, scale, directions, phases, np.zeros(FEATURES + 1), np.linspace(0, 1, BINS))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        inside = (statistics - self.mean) / self.scale
        waves = np.cos(inside @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def bins(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        return np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.steps[self.bins(statistics)]


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Non-decreasing shares of positives that fit the bins best, by pooling neighbours that violate the order."""
    blocks: list[list[float]] = []
    for positive, total in zip(positives, totals, strict=True):
        blocks.append([float(positive), float(total), 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p, n, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p, blocks[-1][1] + n, blocks[-1][2] + width]
    return np.concatenate([np.full(int(width), p / n if n else 0.5) for p, n, width in blocks])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, held_out and the statistics of every row's whole text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            values = [text_statistics(text).tolist() for text in batch.column(2).to_pylist()]
            yield {"doc_id": batch.column(0), "held_out": batch.column(1), "statistics": values}

    source = docs.select(F.col("doc_id").cast("long"), (~in_training_part(F.col("doc_id"))).alias("held_out"), "text")
    return in_arrow(source, "doc_id long, held_out boolean, statistics array<double>", rows)


def train_quality_model(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled rows that are not held out; without such rows every score is 0.5."""
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = staged(statistics.where("not held_out").join(known, "doc_id").select("statistics", "quality"), "labelled")
    width = len(text_statistics(None))
    values = [F.element_at("statistics", i + 1) for i in range(width)]
    moments = rows.agg(F.count("*"), *map(F.mean, values), *map(F.stddev_pop, values)).first()
    if not moments[0]:
        model = QualityModel.untrained(np.zeros(width), np.ones(width))
        model.steps = np.full(BINS, 0.5)
        return model
    scale = np.array(moments[1 + width :], float)
    model = QualityModel.untrained(np.array(moments[1 : 1 + width], float), np.where(scale > 1e-9, scale, 1.0))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = model.features(np.array(batch.column(0).to_pylist()))
                total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        yield {"row": range(len(total)), "sums": total.tolist()}

    parts = in_arrow(rows.select("statistics", F.col("quality").cast("double")), "row int, sums array<double>", equations)

    def added(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": group["row"].iloc[:1], "sums": [np.sum(np.stack(group["sums"]), axis=0)]})

    system = parts.groupBy("row").applyInPandas(added, "row int, sums array<double>").orderBy("row").collect()
    system = np.array([row["sums"] for row in system])
    ridge = RIDGE * moments[0] * np.eye(FEATURES + 1) / FEATURES
    model.weights = np.linalg.solve(system[:, :-1] + ridge, system[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if batch.num_rows:
                yield {"bin": model.bins(np.array(batch.column(0).to_pylist())), "quality": batch.column(1)}

    counts = in_arrow(rows.select("statistics", F.col("quality").cast("int")), "bin int, quality int", binned)
    positives, totals = np.zeros(BINS), np.zeros(BINS)
    for row in counts.groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n")).collect():
        positives[row["bin"]], totals[row["bin"]] = row["good"], row["n"]
    filled = np.nonzero(totals)[0]
    model.steps = np.interp(np.arange(BINS), filled, isotonic(positives[filled], totals[filled]))
    return model


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) per row of ``statistics``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if batch.num_rows:
                scores = model.scores(np.array(batch.column(2).to_pylist()))
                predicted = (scores >= 0.5).astype(np.int32)
                yield {"doc_id": batch.column(0), "held_out": batch.column(1), "score": scores, "predicted": predicted}

    return in_arrow(statistics, "doc_id long, held_out boolean, score double, predicted int", rows)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    statistics = staged(document_statistics(read_table(spark, data_dir, "documents")), "statistics")
    return score_quality(statistics, train_quality_model(statistics, read_table(spark, data_dir, "labels")))
