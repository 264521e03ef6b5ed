"""Benchmark passages inside documents, also with small edits.

A passage of m characters with at most k edits still shares m + 1 - q - kq of
its q-grams with the original, on diagonals (position in the document minus
position in the passage) that differ by at most 2k.  Shared q-grams are
therefore counted in overlapping bands of diagonals; only bands that reach the
bound are aligned, and the alignment stays inside the band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import bound_batches, in_arrow, read_table, release_memory

Q = 8
EDIT_SHARE = 0.1  # edits allowed per character of a passage
# Longer benchmark items are searched as overlapping passages, one every half
# passage.  A document that quotes at least one and a half passages of an item
# in a row holds one of them whole, wherever the quote begins.
PASSAGE = 80
ITEMS_AT_ONCE = 20_000  # benchmark items in one broadcast index, about 100 MB
TABLE_BITS = 22
# White space beyond ASCII: next line, no-break, en quad to hair, line and paragraph separators, and the other wide ones.
WIDE_SPACES = np.array([0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000], np.uint32)


def characters(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased text with any white space as one space, and the place of each in the text."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    space = codes < 33
    wide = np.nonzero(codes > 0x7F)[0]
    space[wide] = np.isin(codes[wide], WIDE_SPACES)
    # Only the first of several white-space characters stays.
    places = np.nonzero(~(space & np.append(False, space[:-1])))[0]
    return np.where(space, np.uint32(32), codes)[places], places


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each run of ``Q`` characters, from hashes of runs half as long."""
    h, length = codes * np.uint32(0x9E3779B1), 1
    h ^= h >> np.uint32(15)
    while length < Q:
        if len(h) <= length:
            return np.zeros(0, np.uint32)
        h = (h[:-length] * np.uint32(0x85EBCA77 + 2 * length)) ^ h[length:]
        length *= 2
    h *= np.uint32(0xC2B2AE3D)
    return h ^ (h >> np.uint32(16))


class PassageIndex:
    """The q-grams of all passages, and the search for passages in a text."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: list[int] = []
        self.passages: list[np.ndarray] = []
        for item, text in items:
            codes = characters((text or "").strip())[0]
            last = max(0, len(codes) - PASSAGE)
            for start in sorted({*range(0, last, PASSAGE // 2), last}):
                if len(codes) >= Q:
                    self.items.append(item)
                    self.passages.append(codes[start : start + PASSAGE])
        sizes = np.array([len(p) for p in self.passages], np.int64)
        # Short passages allow as many edits as leave one q-gram whole.
        self.budgets = np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - Q) // Q)
        self.needed = sizes + 1 - Q - self.budgets * Q
        grams = [gram_hashes(p) for p in self.passages]
        hashes = np.concatenate([*grams, np.zeros(0, np.uint32)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.places = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.hashes >> np.uint32(32 - TABLE_BITS)] = True

    def search(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item, end of the passage in the text, edits) of each item found, at its best place."""
        codes, origins = characters(text)
        grams = gram_hashes(codes)
        at = np.nonzero(self.known[grams >> np.uint32(32 - TABLE_BITS)])[0]
        if not len(at):
            return []
        low = np.searchsorted(self.hashes, grams[at])
        counts = np.searchsorted(self.hashes, grams[at], "right") - low
        ends = np.cumsum(counts)
        hits = np.arange(ends[-1]) + np.repeat(low - ends + counts, counts)
        owners = self.owners[hits]
        # Most passages share fewer different q-grams with the whole text than one band would need.
        likely = (np.bincount(self.owners[np.unique(hits)], minlength=len(self.needed)) >= self.needed)[owners]
        if not likely.any():
            return []
        hits, owners = hits[likely], owners[likely]
        diagonals = np.repeat(at, counts)[likely] - self.places[hits] + PASSAGE
        # Bands are 4k + 2 diagonals wide and start every 2k + 1, so any 2k + 1 diagonals lie inside one.
        step = 2 * self.budgets[owners] + 1
        span = len(codes) + 2 * PASSAGE
        band = diagonals // step
        keys, shared = np.unique(np.concatenate([owners * span + band, owners * span + band - 1]), return_counts=True)
        found: dict[int, tuple[int, int]] = {}
        for key in keys[shared >= self.needed[keys // span]].tolist():
            owner, first_band = divmod(key + 1, span)  # band -1 belongs to the passage it was made for
            budget, passage = int(self.budgets[owner]), self.passages[owner]
            inside = np.nonzero((owners == owner) & ((band == first_band) | (band == first_band - 1)))[0]
            # A repeated q-gram makes many pairs, but each place in the passage counts once.
            if len(np.unique(self.places[hits[inside]])) < self.needed[owner]:
                continue
            first = (first_band - 1) * (2 * budget + 1) - PASSAGE
            usual = int(np.bincount(diagonals[inside]).argmax()) - PASSAGE
            if usual >= 0 and np.array_equal(codes[usual : usual + len(passage)], passage):
                edits, end = 0, usual + len(passage)
            else:
                edits, end = align(passage, codes, first - budget, first + 5 * budget + 1)
            item = self.items[owner]
            if edits <= budget and (item not in found or (edits, end) < found[item]):
                found[item] = (edits, end)
        return [(item, int(origins[min(end, len(codes)) - 1]) + 1, edits) for item, (edits, end) in found.items()]


def align(passage: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Fewest edits between the passage and any part of the text on diagonals ``first`` to ``last``, and that part's end."""
    width = last - first + 1
    padded = np.full(len(passage) + width, 0xFFFFFFFF, np.uint32)
    start, stop = max(0, first), min(len(text), first + len(padded))
    if start < stop:
        padded[start - first : stop - first] = text[start:stop]
    steps = np.arange(width)
    costs = np.zeros(width, np.int64)
    for i, character in enumerate(passage):
        changed = costs + (padded[i : i + width] != character)
        changed[:-1] = np.minimum(changed[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(changed - steps) + steps
    best = int(costs.argmin())
    return int(costs[best]), len(passage) + first + best


def passage_indexes(benchmark: DataFrame) -> list[Broadcast]:
    """Broadcast indexes over all items, as many as needed to keep each one small."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    parts = -(-items.count() // ITEMS_AT_ONCE) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast(PassageIndex(sorted((r[0] if r[0] is not None else -1, r[1]) for r in rows)))
        for rows in (items.where(part == i).collect() for i in range(parts))
    ]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item found in it: doc_id, item_id, passage_end and edits.

    ``passage_end`` is the offset in the text after the best matching passage.
    Quotes of 120 characters and more are found wherever they begin.  Null and
    empty texts hold nothing, items of fewer than ``Q`` characters are not
    searched, and items with a null id count as item -1.
    """
    found = None
    for index in passage_indexes(benchmark):

        def rows(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[dict]:
            for batch in batches:
                hits = [
                    (doc_id, *hit)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    for hit in index.value.search(text)
                ]
                if hits:
                    yield dict(zip(("doc_id", "item_id", "passage_end", "edits"), zip(*hits, strict=True), strict=True))

        source = docs.select(F.col("doc_id").cast("long"), "text")
        part = in_arrow(source, "doc_id long, item_id long, passage_end long, edits int", rows)
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, all columns unchanged."""
    bound_batches(docs.sparkSession)
    for index in passage_indexes(benchmark):
        docs = docs.where(_holds_none_of(index)(docs["text"]))
    return docs


def _holds_none_of(index: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([not index.value.search(text) for text in part], dtype=bool)
        release_memory()

    return clean


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
