"""Language identification by averaged subword embeddings.

Every three-byte piece of the lower-cased letters of a text is hashed to an
embedding; a linear softmax reads the average.  The model is small enough for
stochastic gradient descent in numpy on a bounded sample.  As the softmax is
linear, its weights are multiplied into the embeddings once, and scoring a
text only adds up one row of language scores per piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import in_arrow, in_training_part, read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and chr(c) not in " \n")


@dataclass(frozen=True)
class TrainingSample:
    """Bounds of the labelled rows that the model is fitted on."""

    per_language: int = 1000
    max_chars: int = 20_000  # longer documents are not sampled, so a sample stays below 100 MB
    seed: int = 7


def pieces(text: str) -> np.ndarray:
    """Buckets of the text's three-byte pieces; digits and ASCII punctuation are left out."""
    letters = b" " + text.encode("utf-8", "surrogatepass").lower().translate(None, NOT_LETTERS) + b" "
    a = np.frombuffer(letters.replace(b"\n", b" "), np.uint8).astype(np.uint32)
    if len(a) < 3:
        return np.zeros(0, np.int64)
    code = a[:-2] | (a[1:-1] << np.uint32(8)) | (a[2:] << np.uint32(16))
    return ((code * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # one row of language scores per bucket
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.5

    def raw(self, buckets: np.ndarray) -> np.ndarray:
        return self.scores[buckets].mean(0) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability and whether the text is accepted."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        buckets = pieces(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0, False
        p = softmax(self.raw(buckets) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.reject_below)


def fit(texts: list[str], labels: list[str], dimensions: int = 16, epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the rows, then set temperature and rejection on the rest.

    Each document is also shown as a short run of its words, so that the model
    learns texts of a few words too.  A text is rejected when no language is
    likelier than all others together, or below a higher limit if it takes one
    to have 99% of the accepted validation documents right.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    examples = []
    for text, label in zip(texts, labels, strict=True):
        words = text.split(" ")
        start, length = int(rng.integers(0, len(words))), int(rng.integers(2, 12))
        for whole, part in ((True, text), (False, " ".join(words[start : start + length]))):
            buckets, counts = np.unique(pieces(part), return_counts=True)
            if len(buckets):
                examples.append((buckets, (counts / counts.sum()).astype(np.float32), languages.index(label), whole))
    # Neighbours in the list come from one document, so they stay on one side.
    train = [e for i, e in enumerate(examples) if i // 2 % 5] or examples
    held_out = [e for i, e in enumerate(examples) if not i // 2 % 5]
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = epochs * len(train), 0
    for _ in range(epochs):
        for i in rng.permutation(len(train)):
            buckets, share, label, _ = train[i]
            rate = 1.0 * (1 - step / steps) + 0.01
            step += 1
            average = share @ embeddings[buckets]
            error = softmax(average @ weights + bias)
            error[label] -= 1
            towards = weights @ error
            weights -= rate * np.outer(average, error)
            bias -= rate * 0.1 * error
            # Pieces of long texts have tiny shares; the root keeps their steps useful.
            embeddings[buckets] -= rate * np.outer(np.sqrt(share) * 0.3, towards)
    model = LanguageModel(languages, embeddings @ weights, bias)
    _calibrate(model, held_out)
    return model


def _calibrate(model: LanguageModel, held_out: list[tuple]) -> None:
    if not held_out:
        return
    raw = np.stack([share @ model.scores[buckets] + model.bias for buckets, share, _, _ in held_out])
    truth = np.array([label for _, _, label, _ in held_out])
    temperatures = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in temperatures]
    model.temperature = float(temperatures[int(np.argmin(losses))])
    whole = np.array([is_whole for _, _, _, is_whole in held_out])
    p, truth = softmax(raw[whole] / model.temperature), truth[whole]
    best, right = p.max(1), p.argmax(1) == truth
    order = np.argsort(-best)
    accurate = np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= 0.99
    if accurate.any() and not accurate[-1]:
        model.reject_below = max(model.reject_below, float(best[order][np.nonzero(accurate)[0][-1]]))


def train_language_model(docs: DataFrame, sample: TrainingSample = TrainingSample()) -> LanguageModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text, lang) that leaves held-out ids aside."""
    usable = docs.where(
        in_training_part(F.col("doc_id"))
        & F.col("lang").isNotNull()
        & (F.length("text").between(1, sample.max_chars))
    )
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    shares = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(sample.per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(sample.seed)), F.lit(1_000_000)) / 1e6
    rows = usable.where(draw < shares[F.col("lang")]).select("doc_id", "text", "lang").toPandas()
    rows = rows.sort_values(["doc_id", "text"])
    return fit(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per input row: doc_id, held_out, lang_pred, score and ``accepted``.

    Texts that are null or hold no letter get ``und`` with score 0 and are not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(2).to_pylist()]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield {
                "doc_id": batch.column(0),
                "held_out": batch.column(1),
                "lang_pred": columns[0],
                "score": columns[1],
                "accepted": columns[2],
            }

    source = docs.select(F.col("doc_id").cast("long"), (~in_training_part(F.col("doc_id"))).alias("held_out"), "text")
    return in_arrow(source, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean", rows)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language the model is sure enough about, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def accepted(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.predict(text)[2] for text in texts], dtype=bool)

    return docs.where(accepted(docs["text"]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, train_language_model(docs))
