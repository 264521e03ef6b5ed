"""Connected components of a link table, by alternating star contraction.

Every pass rewires links towards the smallest reachable id, once for the
larger and once for the smaller neighbours of each node, until each component
is one star around its smallest id.  A pass is two aggregations and joins, so
no component, however large, has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has a link.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, links with a null end are ignored.  Returns
    ``id`` and ``component``, one row per node with a link to another node.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "a is not null and b is not null and a <> b"
    )
    edges = staged(edges.distinct(), "links")
    before = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "links")
        # A star forest is a fixed point of both steps, so equal sums over two passes mean the end.
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = after


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest id around the node."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    # edges already hold (larger u, smaller v): v's larger neighbours are its u.
    joined = edges.join(smallest.withColumnRenamed("u", "v"), "v")
    return joined.select("u", F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("low"))
    joined = edges.join(smallest, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")
    return moved.union(smallest.select("u", F.col("low").alias("v"))).distinct()
