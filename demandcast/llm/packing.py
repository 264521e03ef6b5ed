"""Pack tokenized documents into training sequences by the minimum-bin-slack rule.

Only the number of pieces of each length matters for the plan, and there are
no more lengths than tokens in a sequence.  The driver therefore plans on this
small table: for each sequence it takes the longest piece left and finds, by a
bitset of reachable sums, the lengths that fill the rest as far as possible.
A combination is used as often as its lengths last.  The pieces then look up
their places by length and rank, on all executors.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.common import in_arrow, read_table, small, staged
from demandcast.llm.token_ids import VOCABULARY, batch_encoder

SEQUENCE = 4096


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document, with its length, checksum and rank among its task's pieces of that length."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder, ranks, task = batch_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            ids, starts = encoder.batch(batch.column(1))
            places, out = starts.tolist(), []
            for doc_id, a, b in zip(batch.column(0).to_pylist(), places, places[1:], strict=False):
                for piece, start in enumerate(range(a, b, sequence)):
                    part = ids[start : min(start + sequence, b)]
                    out.append((doc_id, piece, start - a, len(part), zlib.crc32(part), task, ranks[len(part)]))
                    ranks[len(part)] += 1
            yield dict(zip(PIECE_COLUMNS, zip(*out, strict=True) if out else [[]] * 7, strict=True))

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long"
    return in_arrow(source, schema, rows)


PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32", "task", "rank")


def fullest_combination(counts: np.ndarray, room: int) -> list[int]:
    """Lengths from ``counts`` whose sum comes closest to ``room`` without exceeding it."""
    reachable, steps, full = 1, [], 1 << room
    mask = (full << 1) - 1
    for length in np.nonzero(counts[: room + 1])[0][::-1].tolist():
        if not length:
            continue
        for _ in range(min(int(counts[length]), room // length)):
            grown = (reachable | (reachable << length)) & mask
            if grown == reachable:
                break
            steps.append((length, reachable))
            reachable = grown
            if reachable & full:
                break
        if reachable & full:
            break
    total, chosen = reachable.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths as (how many sequences, {length: pieces in each}) that use up ``counts``."""
    left = np.zeros(sequence + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    longest = sequence
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        left[longest] -= 1
        chosen = Counter(fullest_combination(left, sequence - longest))
        left[longest] += 1
        chosen[longest] += 1
        times = min(int(left[length]) // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= n * times
        plan.append((times, dict(chosen)))


def pack(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Place every document's tokens in sequences of at most ``sequence`` tokens.

    A document is its token ids followed by the end-of-document id; null and
    empty texts are that id alone.  Only documents longer than a sequence are
    cut.  Returns doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, one row per piece; rows with equal or null ids are packed like any
    others.
    """
    spark = docs.sparkSession
    pieces = staged(tokenized_pieces(docs, tokenizer, sequence), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task")
    first_ranks = staged(
        by_task.select("length", "task", (F.sum("n").over(earlier) - F.col("n")).alias("first"), "n"), "ranks"
    )
    counts = {r["length"]: r["n"] for r in first_ranks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    # A range of ranks of one length goes to one combination: ``each`` of them per sequence, from ``place`` on.
    ranges, used, sequences = [], Counter(), 0
    for times, lengths in plan_sequences(counts, sequence):
        place = 0
        for length in sorted(lengths, reverse=True):
            each = lengths[length]
            ranges.append((length, used[length], used[length] + each * times, each, sequences, place))
            used[length] += each * times
            place += length * each
        sequences += times
    schema = "length long, low long, high long, each long, first_sequence long, place long"
    plan = spark.createDataFrame(ranges, schema).groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("low", "high", "each", "first_sequence", "place"))).alias("ranges")
    )
    placed = (
        pieces.join(small(first_ranks.drop("n")), ["length", "task"])
        .join(F.broadcast(plan), "length")
        .withColumn("rank", F.col("rank") + F.col("first"))
        .withColumn("own", F.filter("ranges", lambda r: (r["low"] <= F.col("rank")) & (F.col("rank") < r["high"]))[0])
        .withColumn("at", F.col("rank") - F.col("own.low"))
    )
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("own.first_sequence") + F.floor(F.col("at") / F.col("own.each"))).alias("sequence_id"),
        (F.col("own.place") + F.col("at") % F.col("own.each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
