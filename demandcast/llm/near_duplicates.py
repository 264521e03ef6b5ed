"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each distinct shingle set gets one label per tree of the forest: a sequence of
minimum hashes.  Sorting a tree's labels puts the sets with the longest common
prefix next to each other, however deep that prefix is in a crowded or an
empty region, so no fixed depth has to be chosen.  Neighbours whose sketches
agree on about half their hashes join one cluster.  Two documents that are
both similar to a third are at least half as far from each other as a sketch
can tell, so a cluster holds whole groups.

Inside the clusters links are confirmed on full shingle sets.  A cluster of up
to ``BLOCK`` sets is compared completely.  In a larger one, ``BLOCK`` of its
sets are compared with all the others, block by block; of the sets that are
still outside the cluster's largest group, a new draw of ``BLOCK`` follows in
each pass, until every one of them has been compared with the whole cluster.  A missed link would need both ends inside
one group, so the groups are complete without comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import blocks, in_arrow, read_table, small, staged, to_arrow
from demandcast.llm.components import connected_components
from demandcast.llm.shingles import MinHash, shingle_set

TREES = 20
DEPTH = 6  # minimum hashes per label
SKETCH = TREES * DEPTH  # hashes, one byte each, that travel with a label
# Sets of similarity 0.6 agree on fewer once in 18 cases, sets of similarity 0.35 on as many once in 10,000:
# documents that only share a passage seldom form one large cluster.
SKETCH_MATCHES = 64
NEIGHBOURS = 4  # rows before each row of a sorted tree that are looked at
BLOCK = 512
SET_SHINGLES = 1000  # a larger set counts as several, so that a block of long texts takes no more memory


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: ``id_column``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (the id is its component's smallest).  Texts that are null or
    hold no word have no shingles and stay alone, as do rows with a null id
    (component null, kept true).  Rows that share an id count as one document.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = staged(_fingerprints(source, words), "prints")
    named = prints.where("id is not null and n_shingles > 0")
    sets = staged(named.groupBy("set_key").agg(F.min(F.struct("id", "signature")).alias("s")), "sets")
    sets = sets.select("set_key", F.col("s.id").alias("representative"), "s.signature")
    clusters = connected_components(_forest_neighbours(sets))
    links = _confirmed_links(source, staged(clusters, "clusters"), words, threshold)
    groups = connected_components(links).select(F.col("id").alias("representative"), "component")
    classes = sets.drop("signature").join(groups, "representative", "left")
    classes = staged(classes.select("set_key", F.coalesce("component", "representative").alias("component")), "classes")
    result = prints.drop("signature").join(classes, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return result.select(
        F.col("id").alias(id_column),
        F.col("n_shingles").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _fingerprints(source: DataFrame, words: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        minhash = MinHash(TREES * DEPTH)
        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, words)
                counts.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(minhash.of(shingles).astype(np.uint16).tobytes() if len(shingles) else None)
            yield {"id": batch.column(0), "n_shingles": counts, "set_key": keys, "signature": signatures}

    return in_arrow(source, "id long, n_shingles int, set_key binary, signature binary", rows)


def _forest_neighbours(sets: DataFrame) -> DataFrame:
    """Pairs of sets that stand close together in a sorted tree and have similar sketches."""

    def labels(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            signatures = [np.frombuffer(s, np.uint16) for s in batch.column(1).to_pylist()]
            if not signatures:
                continue
            matrix = np.stack(signatures)
            sketches = [row.tobytes() for row in matrix[:, :SKETCH].astype(np.uint8)]
            for tree in range(TREES):
                own = matrix[:, tree * DEPTH : (tree + 1) * DEPTH]
                yield {
                    "label": [bytes([tree]) + row.tobytes() for row in own],
                    "id": batch.column(0),
                    "sketch": sketches,
                }

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            trees = np.array([label[0] for label in batch.column(0).to_pylist()], np.uint8)
            ids = batch.column(1).to_numpy()
            sketches = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, SKETCH)
            if before is not None:
                trees, ids, sketches = (np.concatenate(x) for x in zip(before, (trees, ids, sketches), strict=True))
            pairs = set()
            for step in range(1, NEIGHBOURS + 1):
                alike = (sketches[step:] == sketches[:-step]).sum(1) >= SKETCH_MATCHES
                found = np.nonzero(alike & (trees[step:] == trees[:-step]))[0]
                pairs.update(zip(ids[found].tolist(), ids[found + step].tolist(), strict=True))
            before = (trees[-NEIGHBOURS:], ids[-NEIGHBOURS:], sketches[-NEIGHBOURS:])
            if pairs:
                a, b = zip(*pairs, strict=True)
                yield {"a": a, "b": b}

    forest = in_arrow(sets.select("representative", "signature"), "label binary, id long, sketch binary", labels)
    # The id in the sort key spreads equal labels over tasks, so large groups of copies don't meet in one.
    ordered = forest.repartitionByRange("label", "id").sortWithinPartitions("label", "id")
    return in_arrow(ordered, "a long, b long", neighbours)


def _confirmed_links(source: DataFrame, clusters: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links between sets of one cluster that hold on full shingle sets; enough of them to span every group."""
    members = source.join(small(clusters), "id")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {
                "cluster": batch.column(0),
                "id": batch.column(1),
                "shingles": [shingle_set(t, words).tobytes() for t in batch.column(2).to_pylist()],
            }

    members = in_arrow(members.select("component", "id", "text"), "cluster long, id long, shingles binary", shingles)
    members = staged(members, "members")
    sets = F.greatest(F.count("*"), F.ceil(F.sum(F.octet_length("shingles")) / (8 * SET_SHINGLES))).alias("size")
    members = members.join(small(staged(members.groupBy("cluster").agg(sets), "cluster-sizes")), "cluster")
    chosen = members.where((F.col("size") <= BLOCK) | (_draw(0) < F.lit(BLOCK) / F.col("size")))
    links = staged(_compare(members, chosen.select("cluster", "id"), threshold), "confirmed")
    large = members.where(F.col("size") > BLOCK)
    asked = chosen.where(F.col("size") > BLOCK).select("cluster", "id")
    turn = 0
    while not large.isEmpty():
        turn += 1
        outside = _outside_largest_group(large.select("cluster", "id"), links).join(asked, ["cluster", "id"], "left_anti")
        outside = staged(outside.withColumn("draw", _draw(turn)), "outside")
        if outside.isEmpty():
            break
        left = outside.groupBy("cluster").agg(F.count("*").alias("left"), F.min("draw").alias("first"))
        # The smallest draw always takes part, so every pass brings each open cluster closer to its end.
        drawn = (F.col("draw") < F.lit(BLOCK) / F.col("left")) | (F.col("draw") == F.col("first"))
        chosen = outside.join(left, "cluster").where((F.col("left") <= BLOCK) | drawn).select("cluster", "id")
        chosen = staged(chosen, "chosen")
        still_open = large.join(left.select("cluster"), "cluster", "left_semi")
        links = links.union(staged(_compare(still_open, chosen, threshold), "confirmed"))
        asked = asked.union(chosen)
        if chosen.count() == outside.count():
            break  # all sets outside the largest groups have now been compared with their whole cluster
    return links


def _draw(turn: int) -> Column:
    """A number from 0 to 1 for each id, independent of those of other turns."""
    return F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1_000_000)) / 1e6


def _outside_largest_group(members: DataFrame, links: DataFrame) -> DataFrame:
    groups = connected_components(links).withColumnRenamed("component", "group")
    members = members.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    sizes = members.groupBy("cluster", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("cluster").agg(F.max(F.struct("n", "group")).alias("top"))
    return members.join(largest, "cluster").where("group <> top.group").select("cluster", "id")


def _compare(members: DataFrame, chosen: DataFrame, threshold: float) -> DataFrame:
    """Compare the chosen sets of each cluster with all its sets, one block of them per task group."""
    percent = round(threshold * 100)
    marked = members.join(chosen.withColumn("asks", F.lit(True)), ["cluster", "id"], "left")
    count = blocks(F.col("size"), BLOCK)
    own = F.array(F.pmod(F.xxhash64("id", F.lit(1)), count.cast("long")).cast("int"))
    every = F.sequence(F.lit(0), count - 1)
    marked = marked.select(
        "cluster",
        F.explode(F.when(F.col("asks"), every).otherwise(own)).alias("block"),
        "id",
        F.coalesce("asks", F.lit(False)).alias("asks"),
        "shingles",
    )
    schema = to_arrow("a long, b long")

    def links(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        a, b = spanning_links(ids, sets, group["asks"].to_numpy(zero_copy_only=False), percent)
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return marked.groupBy("cluster", "block").applyInArrow(links, "a long, b long")


def spanning_links(
    ids: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, percent: int
) -> tuple[list[int], list[int]]:
    """Compare every set with those that ``ask``; one link from each linked set to the smallest id of its group."""
    askers = np.nonzero(asks)[0]
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate([sets[i] for i in askers]) if len(askers) else np.zeros(0, np.uint64)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(askers)), sizes[askers])[order]
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, own in enumerate(sets):
        shared = np.zeros(len(askers), np.int64)
        step = max(1, 4_000_000 // max(1, len(askers)))  # bounds the rows looked up at once
        for start in range(0, len(own), step):
            low = np.searchsorted(values, own[start : start + step])
            length = np.searchsorted(values, own[start : start + step], "right") - low
            ends = np.cumsum(length)
            if len(ends) and ends[-1]:
                at = np.arange(ends[-1]) + np.repeat(low - ends + length, length)
                shared += np.bincount(owners[at], minlength=len(askers))
        for j in askers[100 * shared >= percent * (sizes[i] + sizes[askers] - shared)].tolist():
            x, y = root(i), root(j)
            if x != y:
                parent[max(x, y, key=ids.__getitem__)] = min(x, y, key=ids.__getitem__)
    linked = [(int(ids[i]), int(ids[root(i)])) for i in range(len(ids)) if ids[root(i)] != ids[i]]
    return [a for a, _ in linked], [b for _, b in linked]


def keep_one_of_each_group(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near-copies: the smallest ``doc_id`` of each group stays, all columns unchanged."""
    groups = near_duplicates(docs, words=words, threshold=threshold)
    dropped = staged(groups.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped_id")).distinct(), "dropped")
    return docs.join(small(dropped), docs["doc_id"] == dropped["_dropped_id"], "left_anti")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2, threshold=0.8)
