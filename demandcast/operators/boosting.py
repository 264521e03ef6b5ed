"""Boosted trees with absolute-error loss, grown from histograms that Spark adds up.

MLlib's learner visits every row as an object at every level of every tree.
Here each task keeps its rows as small arrays of feature bins, several fits
share each pass over them, and the validation error of a round comes with the
next round's first pass.  That pass also leaves a small copy of the rows that
the new tree is grown from, which its other passes read.  The rules are those
of ``GBTRegressor``: the first tree learns the label, later ones the sign of
the error, and the result is a ``GBTRegressionModel``.
"""

from __future__ import annotations

import json
import math
import pickle
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import run_dir
from demandcast.spec import KEYS

# Bins of a feature, as in MLlib; rows that the limits between them are taken from.
BINS = 32
SAMPLE_ROWS = 20_000
# Rows from which a partition of its own pays, the most rows of one, and of the arrays that a task holds at a time.
LEAST_ROWS = 50_000
PARTITION_ROWS = 2_000_000
BLOCK_ROWS = 100_000
# Features are counted together as long as their bins have no more combinations than this.
COMBINED_BINS = 1024
# Trees after which the predictions are written anew; until then they are added up again for each tree.
WRITTEN_AFTER = 4
# Histograms, of at most a few hundred KB each, that the driver adds up itself.
DRIVER_HISTOGRAMS = 256
# A cut that sends every row to the left.
ALL_LEFT = 255


class Tree:
    """A growing tree; node i has the children 2i + 1 (bins up to its cut) and 2i + 2."""

    def __init__(self, depth: int):
        nodes = 2 ** (depth + 1) - 1
        self.depth = depth
        self.feature = np.zeros(nodes, np.int16)
        self.cut = np.full(nodes, ALL_LEFT, np.uint8)
        self.value, self.gain, self.rows = np.zeros(nodes), np.zeros(nodes), np.zeros(nodes, np.int64)

    def __getstate__(self) -> dict:
        """Tasks only route rows and look up their values."""
        return {c: getattr(self, c) for c in ("depth", "feature", "cut", "value")}

    def route(self, bins: np.ndarray, levels: int, names: np.ndarray | None = None) -> np.ndarray:
        """The node that each row reaches after so many levels: its place within that level, or its name."""
        if names is None:
            names = np.arange(2**levels, dtype=np.min_scalar_type(2**levels - 1))
        kind = names.dtype.type

        def chosen(node: int, left: int) -> np.ndarray:
            if not left:
                return names[node - (2**levels - 1)]
            low = chosen(2 * node + 1, left - 1)
            if self.cut[node] == ALL_LEFT:
                return low
            # All ones where a row goes right: bit operations are many times faster than picking by index.
            right = -(bins[self.feature[node]] > self.cut[node]).astype(kind)
            return low ^ ((low ^ chosen(2 * node + 2, left - 1)) & right)

        return np.broadcast_to(chosen(0, levels), bins.shape[1])

    def smaller(self, level: int) -> np.ndarray:
        """Whether each node of a level has fewer rows than its sibling; of equal ones, the right node."""
        left, right = self.rows[2**level - 1 : 2 ** (level + 1) - 1].reshape(-1, 2).T
        # All rows of a node without a split go to the left.
        other = (left < right) & (self.cut[2 ** (level - 1) - 1 : 2**level - 1] != ALL_LEFT)
        return np.stack([other, ~other], axis=1).ravel()

    def split(self, level: int, found: dict[str, np.ndarray]) -> bool:
        """Take in the best splits of a level; tells whether any node was split."""
        first, any_split = 2**level - 1, False
        for i in range(2**level):
            node = first + i
            if level == 0:
                self.value[0], self.rows[0] = found["value"][0], found["rows"][0]
            below_leaf = node > 0 and self.cut[(node - 1) // 2] == ALL_LEFT
            if found["gain"][i] > 1e-12 and not below_leaf:
                any_split = True
                for c in ("feature", "cut", "gain"):
                    getattr(self, c)[node] = found[c][i]
                for c in ("value", "rows"):
                    getattr(self, c)[2 * node + 1 : 2 * node + 3] = found[f"child_{c}"][i]
            else:
                self.value[2 * node + 1] = self.value[node]
        return any_split

    def close(self, level: int) -> None:
        """Hand the leaves' values down to the last level, where rows end."""
        for node in range(2**level - 1, 2**self.depth - 1):
            self.value[2 * node + 1] = self.value[node]

    def saved_nodes(self, tree: int, limits: list[np.ndarray]) -> list[tuple]:
        """The nodes as rows of a saved MLlib model, parents before children."""
        out = []

        def add(node: int) -> int:
            at = len(out)
            out.append(None)
            rows, value = int(self.rows[node]), float(self.value[node])
            stats = [float(rows), rows * value, rows * value * value]
            if node >= 2**self.depth - 1 or self.cut[node] == ALL_LEFT:
                out[at] = (tree, (at, value, 0.0, stats, rows, -1.0, -1, -1, (-1, [], -1)))
            else:
                f = int(self.feature[node])
                split = (f, [float(limits[f][self.cut[node]])], -1)
                left, right = add(2 * node + 1), add(2 * node + 2)
                out[at] = (tree, (at, value, 0.0, stats, rows, float(self.gain[node]), left, right, split))
            return at

        add(0)
        return out


@dataclass(frozen=True)
class Rules:
    """What determines a fit besides its rows."""

    depth: int
    rate: float
    subsample: float
    colsample: float
    seed: int


@dataclass
class Boosting:
    """One fit: its rules, the trees so far and the validation error after each of them."""

    rules: Rules
    trees: list[Tree] = field(default_factory=list)
    curve: list[float] = field(default_factory=list)


@dataclass
class Block:
    """Rows of a partition: bins by feature, and per fit the label less what its trees predict."""

    bins: np.ndarray
    draw: np.ndarray
    valid: np.ndarray
    error: np.ndarray


@dataclass
class Drawn:
    """The rows of a block that a tree of any fit is grown from.

    ``sign`` tells per fit whether the label lies below the prediction (-1) or
    not (1), and 0 where the fit leaves the row out.  ``missed`` is each fit's
    summed absolute error on the block's validation rows.
    """

    bins: np.ndarray
    sign: np.ndarray
    missed: np.ndarray


class Bins:
    """The limits between the bins of each feature, and which features are counted together."""

    def __init__(self, limits: list[np.ndarray], count: int):
        self.limits = limits
        self.sizes = [len(at) + 1 for at in limits]
        self.groups: list[list[int]] = []
        for f, size in enumerate(self.sizes):
            if self.groups and size * self.combinations(self.groups[-1]) <= COMBINED_BINS:
                self.groups[-1].append(f)
            else:
                self.groups.append([f])
        self.width = max(self.combinations(g) for g in self.groups)
        # Labels are summed in multiples of this, hence exactly and in any order.
        self.unit = 2.0 ** (count.bit_length() - 46)

    def combinations(self, group: list[int]) -> int:
        return math.prod(self.sizes[f] for f in group)

    def combined(self, bins: np.ndarray) -> list[np.ndarray]:
        """Per group, one number for each row's bins."""
        out = []
        for first, *others in self.groups:
            code = bins[first].astype(np.uint16)
            for f in others:
                code = code * np.uint16(self.sizes[f]) + bins[f]
            out.append(code)
        return out

    def by_feature(self, sums: np.ndarray, nodes: int) -> np.ndarray:
        """Sums by group, node and combination as sums by feature, node and bin."""
        out = np.zeros((2, len(self.sizes), nodes, BINS))
        for sums_of, group in zip(sums.swapaxes(0, 1), self.groups, strict=True):
            cells = sums_of.reshape(2, nodes, self.width)[:, :, : self.combinations(group)]
            cells = cells.reshape(2, nodes, *[self.sizes[f] for f in group])
            for axis, f in enumerate(group, 2):
                out[:, f, :, : self.sizes[f]] = cells.sum(axis=tuple(a for a in range(2, cells.ndim) if a != axis))
        return out.reshape(2, len(self.sizes), -1)


def row_draw():
    """A fixed random number for each weekly row, which decides the trees that it is sampled for."""
    return F.xxhash64(*KEYS, "week_start").alias("draw")


def bin_limits(rows: DataFrame, count: int) -> list[np.ndarray]:
    """Ascending limits between the bins of each feature, from a bounded sample as in MLlib."""
    share = F.pmod("draw", F.lit(1_000_000)) < F.lit(1_000_000 * min(1.0, SAMPLE_ROWS / count))
    sample = np.array([r[0] for r in rows.where(share).select("x").collect()] or [rows.select("x").first()[0]])
    limits = []
    for values in sample.T:
        distinct = np.unique(values)
        ends = distinct
        if len(distinct) > BINS:
            ends = np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="lower"))
        after = np.searchsorted(distinct, ends) + 1
        after = after[after < len(distinct)]
        limits.append(distinct[after - 1] / 2 + distinct[after] / 2)
    return limits


def blocks(rows: DataFrame, limits: list[np.ndarray], fits: int) -> RDD:
    """The rows as blocks of arrays, with nothing predicted yet."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed():
            joined = [np.concatenate(parts, axis=-1) for parts in zip(*held, strict=True)]
            bins, label, draw, valid = joined
            block = Block(bins, draw, valid, np.tile(label, (fits, 1)))
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, 5)], pa.binary())], ["block"])

        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            bins = np.stack([np.searchsorted(at, x[:, f]).astype(np.uint8) for f, at in enumerate(limits)])
            label, draw = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "draw"))
            valid = batch.column("valid").to_numpy(zero_copy_only=False)
            held.append((bins, label, draw.astype(np.uint64).astype(np.uint32), valid))
            size += batch.num_rows
            if size >= BLOCK_ROWS:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()

    return rows.mapInArrow(pack, "block binary").rdd.map(lambda r: pickle.loads(r.block))


def drawn_anew(draw: np.ndarray, seed: int, number: int) -> np.ndarray:
    """Another random number for each row and tree."""
    key = np.random.default_rng([seed, number]).integers(2**32, dtype=np.uint32)
    mixed = draw ^ key
    for factor in (0x7FEB352D, 0x846CA68B):
        mixed ^= mixed >> np.uint32(16)
        mixed *= np.uint32(factor)
    mixed ^= mixed >> np.uint32(16)
    return mixed


def sampled(draw: np.ndarray, seed: int, number: int, share: float) -> np.ndarray:
    """Whether each row takes part in a tree, drawn anew for every tree."""
    return drawn_anew(draw, seed, number) < share * 2**32


def advanced(block: Block, added: list[list[tuple[int, Tree, float]]]) -> Block:
    """The block after more trees of each fit that goes on; for each round the fits' places so far, trees and weights."""
    error = block.error
    for kept in added:
        error = np.stack([error[i] - (weight * tree.value[2**tree.depth - 1 :]).take(tree.route(block.bins, tree.depth))
                          for i, tree, weight in kept])
    return Block(block.bins, block.draw, block.valid, error)


def drawn(block: Block, fits: list[Rules], number: int) -> Drawn:
    """What growing a later tree needs of the block."""
    draws = {seed: drawn_anew(block.draw, seed, number) for seed in {rules.seed for rules in fits}}
    # No fit uses rows beyond the largest share, so they are dropped before anything else is worked out.
    rows = np.flatnonzero(np.any([draw < max(r.subsample for r in fits if r.seed == seed) * 2**32
                                  for seed, draw in draws.items()], axis=0) & ~block.valid)
    sign = np.empty((len(fits), len(rows)), np.int8)
    for i, rules in enumerate(fits):
        above = (block.error[i] >= 0).take(rows).view(np.int8)
        sign[i] = (2 * above - 1) * (draws[rules.seed].take(rows) < rules.subsample * 2**32)
    missed = np.array([np.abs(error[block.valid]).sum() for error in block.error])
    return Drawn(block.bins.take(rows, axis=1), sign, missed)


def histogram(block: Block | Drawn, i: int, rules: Rules, number: int, tree: Tree, level: int, bins: Bins,
              combined: list[np.ndarray], counted: np.ndarray | None = None) -> np.ndarray:
    """Two sums by group of features, node of the level and combination of bins.

    For the first tree they are rows and summed labels, for later ones the
    rows that lie below and not below their prediction.  ``counted`` limits
    them to some nodes.
    """
    if isinstance(block, Drawn):
        error, used = block.sign[i], block.sign[i] != 0
    else:
        error, used = block.error[i], sampled(block.draw, rules.seed, number, rules.subsample) & ~block.valid
    nodes, names = 2**level, None
    if counted is not None:
        nodes = int(counted.sum())
        names = np.where(counted, np.cumsum(counted) - 1, nodes).astype(np.min_scalar_type(nodes))
    node = tree.route(block.bins, level, names)
    rows = np.flatnonzero(used if counted is None else used & (node < nodes))
    cells = nodes * bins.width
    start = node.take(rows) * np.int64(bins.width)
    out = np.empty((2, len(combined), cells))
    if number:
        start += (error >= 0).take(rows) * np.int64(cells)
        for g, code in enumerate(combined):
            out[:, g] = np.bincount(start + code.take(rows), minlength=2 * cells).reshape(2, cells)
        return out
    label = np.round(error.take(rows) / bins.unit) * bins.unit
    for g, code in enumerate(combined):
        place = start + code.take(rows)
        out[0, g], out[1, g] = np.bincount(place, minlength=cells), np.bincount(place, label, cells)
    return out


def level_sums(sums: np.ndarray, number: int, level: int, bins: Bins) -> np.ndarray:
    """Rows and summed targets of 2**level nodes, by feature and bin."""
    first, second = bins.by_feature(sums, 2**level)
    return np.stack([first + second, second - first] if number else [first, second])


def with_siblings(sums: np.ndarray, above: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """The sums of all nodes of a level from those of one child of each node above: the other has the rest.

    All sums are exact, so it does not matter which child was counted.
    """
    found, whole = (s.reshape(*s.shape[:2], -1, BINS) for s in (sums, above))
    out = np.empty((*found.shape[:2], len(counted), BINS))
    out[:, :, counted], out[:, :, ~counted] = found, whole - found
    return out.reshape(*sums.shape[:2], -1)


def best_splits(sums: np.ndarray, rules: Rules, number: int, level: int) -> dict[str, np.ndarray]:
    """Per node, the split that lowers the variance most among a random part of the features."""
    features, nodes = sums.shape[1], 2**level
    rows, total = np.cumsum(sums.reshape(2, features, nodes, BINS), axis=3).transpose(0, 2, 1, 3)
    order = np.random.default_rng([rules.seed, number, level]).random((nodes, features)).argsort(axis=1).argsort(axis=1)
    open_to = order < np.ceil(rules.colsample * features)
    all_rows, all_total = rows[:, :1, -1:], total[:, :1, -1:]
    right_rows, right_total = all_rows - rows, all_total - total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (total**2 / rows + right_total**2 / right_rows - all_total**2 / all_rows) / all_rows
        gain = np.where((rows > 0) & (right_rows > 0) & open_to[:, :, None], gain, -1.0).reshape(nodes, -1)
        best, node = gain.argmax(axis=1), np.arange(nodes)
        f, cut = np.divmod(best, BINS)
        child_rows = np.stack([rows[node, f, cut], right_rows[node, f, cut]], axis=1)
        child_total = np.stack([total[node, f, cut], right_total[node, f, cut]], axis=1)
        return {"feature": f, "cut": cut, "gain": gain[node, best], "child_rows": child_rows,
                "child_value": child_total / child_rows, "rows": all_rows[:, 0, 0], "value": (all_total / np.maximum(all_rows, 1))[:, 0, 0]}


def level_splits(rows: RDD, fits: list[Rules], number: int, trees: list[Tree], level: int, bins: Bins,
                 above: dict[int, np.ndarray]) -> dict[int, tuple]:
    """Per fit, the best splits of a level and the summed validation error, from one pass over the rows.

    The rows are blocks for the first tree and ``Drawn`` for later ones.
    ``above`` holds each fit's sums at the level before and gets those of this level.
    """
    plans = [(i, fits[i], tree, tree.smaller(level) if level else None) for i, tree in enumerate(trees) if level < tree.depth]

    def measure(part: Iterator[Block | Drawn]) -> Iterator[tuple]:
        sums = {}
        for block in part:
            combined = bins.combined(block.bins)
            for i, rules, tree, counted in plans:
                error = float(block.missed[i]) if level == 0 and number else 0.0
                new = (histogram(block, i, rules, number, tree, level, bins, combined, counted), error)
                sums[i] = added(sums[i], new) if i in sums else new
        for i, (found, error) in sums.items():
            yield i, (level_sums(found, number, max(level - 1, 0), bins), error)

    def added(a: tuple, b: tuple) -> tuple:
        return a[0] + b[0], a[1] + b[1]

    found = rows.mapPartitions(measure)
    if len(plans) * rows.getNumPartitions() > DRIVER_HISTOGRAMS:
        # Tasks add them up first, so the driver gets one small histogram of each fit.
        found = found.reduceByKey(added, min(len(plans), rows.getNumPartitions()))
    whole = {}
    for i, value in found.collect():
        whole[i] = added(whole[i], value) if i in whole else value
    splits = {}
    for i, rules, _, counted in plans:
        sums, error = whole[i]
        above[i] = with_siblings(sums, above[i], counted) if level else sums
        splits[i] = best_splits(above[i], rules, number, level), error
    return splits


def partitions(least: int, rows: int, cores: int) -> int:
    """Partitions of so many rows: all cores get the same share of a large table, in parts of bounded size."""
    waves = -(-rows // (cores * PARTITION_ROWS))
    return max(least, min(cores, rows // LEAST_ROWS) * waves)


def boost(train: DataFrame, valid: DataFrame | None, fits: list[Boosting], max_trees: int,
          stops: Callable[[list[float]], bool], finished: Callable[[int, Boosting, list[np.ndarray]], None]) -> None:
    """Grow all fits side by side until ``stops`` holds for their curve, or to ``max_trees``.

    ``finished`` gets each fit's index, the fit and the bins' limits as soon as it ends.
    """
    columns = [vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label")]
    rows = train.select(*columns, "draw", F.lit(False).alias("valid"))
    count = train.count()
    if not count:
        raise ValueError("there are no rows to fit")
    limits, judged = bin_limits(rows, count), 0
    if valid is not None:
        rows = rows.unionByName(valid.select(*columns, row_draw(), F.lit(True).alias("valid")))
        judged = valid.count()
    parts = partitions(train.rdd.getNumPartitions(), count + judged, train.sparkSession.sparkContext.defaultParallelism)
    bins = Bins(limits, count)
    state = blocks(rows.repartition(parts, "draw"), limits, len(fits))
    state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    before, added = None, []
    going = list(range(len(fits)))
    for number in range(max_trees + (valid is not None)):
        trees = [Tree(fits[i].rules.depth) for i in going]
        level, sums, rules = 0, {}, [fits[i].rules for i in going]
        grown_from = state
        if number:
            grown_from = state.map(lambda block, added=added, rules=rules, number=number: drawn(advanced(block, added), rules, number))
            grown_from.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        while any(level < t.depth for t in trees):
            found = level_splits(grown_from, rules, number, trees, level, bins, sums)
            if before is not None:
                before.unpersist()
                before = None
            if number and not level and valid is not None:
                for place, i in enumerate(going):
                    fits[i].curve.append(found[place][1] / judged if judged else float("nan"))
            if not any([trees[place].split(level, splits) for place, (splits, _) in found.items()]):
                break
            level += 1
        if number:
            grown_from.unpersist()
        for tree in trees:
            tree.close(min(level, tree.depth))
        ended = [i for i in going if valid is not None and number and (number == max_trees or stops(fits[i].curve))]
        for i in ended:
            finished(i, fits[i], limits)
        kept = [(place, trees[place], fits[i].rules.rate if number else 1.0) for place, i in enumerate(going) if i not in ended]
        going = [i for i in going if i not in ended]
        for i, (_, tree, _) in zip(going, kept, strict=True):
            fits[i].trees.append(tree)
        if not going or (valid is None and number + 1 == max_trees):
            break
        added = [*added, kept]
        if len(added) == WRITTEN_AFTER:
            before, state = state, state.map(lambda block, added=added: advanced(block, added)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            # Cuts the lineage, which would otherwise grow with every tree.
            state.localCheckpoint()
            added = []
    state.unpersist()
    for i in going:
        finished(i, fits[i], limits)


def to_model(spark: SparkSession, fit: Boosting, trees: int, limits: list[np.ndarray]) -> GBTRegressionModel:
    """The first trees of a fit as an MLlib model, which MLlib loads from its own saved form."""
    folder = run_dir(spark, "boosted-trees")

    def described(name: str, uid: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{name}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": uid, "paramMap": {"maxDepth": fit.rules.depth, "impurity": "variance"}, "defaultParamMap": {
                               "featuresCol": "features", "labelCol": "label", "predictionCol": "prediction", "leafCol": ""}} | more)

    head = described("GBTRegressionModel", f"boosted_{folder[-12:]}", numFeatures=len(limits), numTrees=trees)
    spark.createDataFrame([(head,)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    weights = [(i, described("DecisionTreeRegressionModel", f"tree_{i}"), fit.rules.rate if i else 1.0) for i in range(trees)]
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{folder}/treesMetadata")
    nodes = [node for i in range(trees) for node in fit.trees[i].saved_nodes(i, limits)]
    split = "struct<featureIndex:int,leftCategoriesOrThreshold:array<double>,numCategories:int>"
    node = ("struct<id:int,prediction:double,impurity:double,impurityStats:array<double>,rawCount:bigint,gain:double,"
            f"leftChild:int,rightChild:int,split:{split}>")
    spark.createDataFrame(nodes, f"treeID int, nodeData {node}").coalesce(1).write.parquet(f"{folder}/data")
    return GBTRegressionModel.load(folder)
