"""What each filter of a cleaning chain removes, in every order of the filters.

A document passes or fails each filter, whatever the others do.  Counts per
combination of the five outcomes, a 2 x 2 x 2 x 2 x 2 tensor, therefore hold
all that any order of the filters can show.  One contraction picks pass, fail
or all along each axis for every step of every order.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_table, to_arrow

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
MARKS = "[#$%&*|]"

COUNTS = ("documents", "good", "toxic")
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_outcome(text: Column) -> Column:
    """Four digits, 1 for failed: too few words, too few different ones, too many capitals, marks of markup."""

    def of_words(words: Column) -> Column:
        few_different = 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words)
        return F.concat(_digit(F.size(words) < MIN_WORDS), _digit(few_different))

    words = F.array(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text)
    # The one-element array lets both conditions read words that are split once.
    return F.concat(F.get(F.transform(words, of_words), F.lit(0)), _digit(capitals), _digit(text.rlike(MARKS)))


def _digit(failed: Column) -> Column:
    return failed.cast("int").cast("string")


def outcome_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and outcome of the filters A to E (0 passes, 1 fails), and how many are good and toxic.

    The filters are those of ``text_outcome`` and E, which keeps one document
    of each text: that with the smallest id, one row of it if it is repeated.
    Null texts count as empty and a null language as the part ''.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    rows = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs["lang"].cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("text"),
        text_outcome(text).alias("outcome"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Equal texts share the other outcomes, so copies are counted before they meet, however many there are.
    alike = rows.groupBy("text", "outcome", "part", "good", "toxic").agg(
        F.count("*").alias("n"), F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first")
    )
    groups = alike.groupBy("text", "outcome").agg(F.collect_list(F.struct("first", "part", "good", "toxic", "n")).alias("alike"))
    groups = groups.select("outcome", F.array_min("alike").alias("kept"), F.explode("alike").alias("own"))
    stays = (F.col("own") == F.col("kept")).cast("long")
    copies = F.array(F.struct(F.lit("0").alias("copy"), stays.alias("n")), F.struct(F.lit("1").alias("copy"), (F.col("own.n") - stays).alias("n")))
    cells = groups.select("outcome", "own.part", "own.good", "own.toxic", F.explode(copies).alias("c"))
    return cells.groupBy("part", F.concat("outcome", "c.copy").alias("outcome")).agg(
        F.sum("c.n").alias("documents"),
        F.sum(F.col("c.n") * F.col("good")).alias("good"),
        F.sum(F.col("c.n") * F.col("toxic")).alias("toxic"),
    )


def order_report(tensor: np.ndarray, filters: str) -> list[tuple]:
    """Rows of ``REPORT`` without the part, from counts of shape (3, 2, 2, ...) with one axis per filter."""
    places = {name: axis for axis, name in enumerate(filters)}
    orders = ["".join(order) for order in permutations(filters)]
    steps = [(order, step, places[name]) for order in orders for step, name in enumerate(order)]

    def contracted(own: tuple[int, int], earlier: tuple[int, int], later: tuple[int, int]) -> np.ndarray:
        """The counts of every step, with one choice for its filter, for those before it and for those after it."""
        choices = np.empty((len(steps), len(filters), 2), np.int64)
        for row, (order, step, axis) in zip(choices, steps, strict=True):
            row[:] = later
            row[[places[name] for name in order[:step]]] = earlier
            row[axis] = own
        axes = list(range(2, 2 + len(filters)))
        operands = [x for i, axis in enumerate(axes) for x in (choices[:, i], [0, axis])]
        return np.einsum(tensor, [1, *axes], *operands, [1, 0])

    kept = contracted(PASS, PASS, ALL)[0]
    removed, good, toxic = contracted(FAIL, PASS, ALL)
    failing, alone = contracted(FAIL, ALL, ALL)[0], contracted(FAIL, PASS, PASS)[0]
    axes = np.array([axis for _, _, axis in steps])
    shapley = np.bincount(axes, removed, len(filters)).astype(np.int64)[axes]
    columns = (kept, removed, failing - removed, alone, good, toxic, shapley)
    return [(order, step + 1, *values) for (order, step, _), *values in zip(steps, *(c.tolist() for c in columns), strict=True)]


def filter_interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step: what the step keeps, removes, and would remove elsewhere.

    ``counts`` has the columns of ``outcome_counts``; each outcome is a string
    of one digit per filter.  ``redundant`` documents fail the step's filter
    but are gone already, ``unique_fails`` fail no other filter, ``good_lost``
    and ``toxic_lost`` are removed here, and ``shapley`` adds up what the
    filter removes in all orders.
    """
    schema = to_arrow(REPORT)

    def report(group: pa.Table) -> pa.Table:
        tensor = np.zeros((len(COUNTS), *[2] * len(filters)), np.int64)
        for row in group.to_pylist():
            tensor[(slice(None), *map(int, row["outcome"]))] += [row[name] for name in COUNTS]
        part = group["part"][0].as_py()
        rows = [(part, *row) for row in order_report(tensor, filters)]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return counts.groupBy("part").applyInArrow(report, REPORT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All orders of the five text filters over all documents, per language."""
    counts = outcome_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_interactions(counts)
