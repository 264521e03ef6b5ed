"""Near-duplicate embeddings by spherical k-means cells.

Vectors are assigned to their nearest centroids on the unit sphere, and only
vectors of one cell are compared, as blocked matrix products.  A pair close to
a border could end up in two cells, so every vector enters its ``PROBES``
nearest cells; a pair that meets more than once counts in the first common
cell only.  Large cells are cut into blocks, and each pair of blocks is a task
of its own.  Tasks return the number of links per vector and enough links to
span the groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import blocks, in_arrow, read_table, small, staged, to_arrow
from demandcast.llm.components import connected_components

CELL = 128  # different vectors per centroid
MAX_CENTROIDS = 2048
SAMPLE = 20_000  # vectors that the centroids are fitted on
PROBES = 5
BLOCK = 1024


def unit_vector(values: list[float | None] | None) -> bytes | None:
    """The vector at length 1 as doubles; None if it is null, empty, zero or not finite throughout."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    largest = np.abs(vector).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    vector /= largest  # keeps the squares of very large or small components in range
    return (vector / np.sqrt(vector @ vector)).tobytes()


def spherical_k_means(vectors: np.ndarray, k: int, rounds: int = 6, seed: int = 3) -> np.ndarray:
    """``k`` unit centroids; an empty cell keeps its last centroid."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        cells = (vectors @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cells, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centroids)
    return centroids


def fitted(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components, cut or filled with zeros where their own number differs."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        values = np.frombuffer(vector)[:width]
        row[: len(values)] = values
    return out


def near_vectors(
    embeddings: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    Returns one row per input row: ``id_column``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable over links,
    itself included) and ``kept`` (the id is its component's smallest).
    Vectors that are null, empty, zero or hold null or non-finite components,
    and rows with a null id, link with nothing; so do vectors of different
    length with each other.
    """
    source = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            vectors = [unit_vector(values) for values in batch.column(1).to_pylist()]
            keys = [None if v is None else blake2b(v, digest_size=16).digest() for v in vectors]
            yield {"id": batch.column(0), "key": keys, "unit": vectors}

    rows = staged(in_arrow(source, "id long, key binary, unit binary", units), "units")
    usable = rows.where("id is not null and key is not null")
    # Equal vectors are compared once and count as many links as they have rows.
    different = usable.groupBy("key").agg(F.min(F.struct("id", "unit")).alias("v"), F.count("*").alias("weight"))
    different = staged(different.select("key", "v.id", "v.unit", "weight"), "different")
    found = staged(_compare_cells(different, threshold), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = different.select("key", "id", "weight").join(counts, "id", "left").join(groups, "id", "left")
    classes = classes.select(
        "key",
        (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    matched = F.when(F.col("id").isNotNull(), F.col("key"))
    result = rows.select("id", matched.alias("key")).join(classes, "key", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _compare_cells(different: DataFrame, threshold: float) -> DataFrame:
    count = different.count()
    share = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1e6
    sample = [row["unit"] for row in different.where(share < SAMPLE / max(count, 1)).select("key", "unit").orderBy("key").collect()]
    width = max((len(v) // 8 for v in sample), default=1)
    k = min(MAX_CENTROIDS, -(-count // CELL))
    centroids = spherical_k_means(fitted(sample, width), k) if sample else np.zeros((1, width))
    shared = different.sparkSession.sparkContext.broadcast(centroids)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            vectors = batch.column(1).to_pylist()
            cosines = fitted(vectors, width) @ shared.value.T
            probes = min(PROBES, cosines.shape[1])
            cells = np.sort(np.argpartition(-cosines, probes - 1, axis=1)[:, :probes], axis=1).astype(np.int32)
            yield {
                "id": batch.column(0),
                "unit": vectors,
                "weight": batch.column(2),
                "size": [len(v) // 8 for v in vectors],
                "cells": [row.tobytes() for row in cells],
                "cell": cells.tolist(),
            }

    schema = "id long, unit binary, weight long, size int, cells binary, cell array<int>"
    rows = in_arrow(different.select("id", "unit", "weight"), schema, nearest)
    rows = staged(rows.withColumn("cell", F.explode("cell")), "cells")
    members = rows.groupBy("size", "cell").agg(F.count("*").alias("members")).where("members > 1")
    rows = rows.join(small(staged(members, "members")), ["size", "cell"])
    n = blocks(F.col("members"), BLOCK)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), n.cast("long")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    output = to_arrow("id long, links long, root long")

    def compare(group: pa.Table) -> pa.Table:
        ids, weights = group["id"].to_numpy(), group["weight"].to_numpy()
        vectors = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(len(ids), -1)
        cells = np.frombuffer(b"".join(group["cells"].to_pylist()), np.int32).reshape(len(ids), -1)
        own = np.nonzero(group["block"].to_numpy() == group["low"][0].as_py())[0]
        others = np.nonzero(group["block"].to_numpy() == group["high"][0].as_py())[0]
        links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
        cell = group["cell"][0].as_py()
        a, b = np.nonzero(vectors[own] @ vectors[others].T >= threshold)
        a, b = own[a], others[b]
        if len(own) == len(ids):
            a, b = a[a < b], b[a < b]
        # Cells are sorted, so the pair belongs here if no earlier cell holds both.
        first = np.full(len(a), True)
        for i in range(cells.shape[1]):
            for j in range(cells.shape[1]):
                first &= (cells[a, i] != cells[b, j]) | (cells[a, i] >= cell)
        a, b = a[first], b[first]
        np.add.at(links, a, weights[b])
        np.add.at(links, b, weights[a])
        # Every vector points to the smallest position it can reach here.
        while True:
            before = roots.copy()
            np.minimum.at(roots, a, roots[b])
            np.minimum.at(roots, b, roots[a])
            roots = roots[roots]
            if (roots == before).all():
                break
        linked = links > 0
        return pa.table([ids[linked], links[linked], ids[roots[linked]]], schema=output)

    keys = ["size", "cell", "low", "high"]
    columns = [*keys, "id", "unit", "weight", "cells", "block"]
    return rows.select(columns).groupBy(*keys).applyInArrow(compare, "id long, links long, root long")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.9)
