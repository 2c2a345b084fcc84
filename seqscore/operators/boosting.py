"""Boosting that goes on from fitted models, with one short Spark job per tree level.

The training rows are cut into blocks of binned features once. For each level
of a tree, every partition sends the sums of its rows by node, feature and bin, and
the best splits follow from their totals. Rows stay in their partitions; the
driver sees sums only, whose size does not depend on the number of rows. Several
models, such as those of all folds, grow side by side: one job serves a level of each.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from seqscore.operators.models import BoostParams

BINS = 32
#: Trees whose steps are worked out anew in each job before the margins are stored with them.
PENDING = 16


@dataclass
class Tree:
    """Splits ``(node, feature, bin)`` from the root down and each node's sums; the children of node i are 2i+1 and 2i+2."""

    splits: list[tuple[int, int, int]] = field(default_factory=list)
    #: Per node: rows, weight, weighted sum of what was left to learn, and of its square.
    sums: dict[int, np.ndarray] = field(default_factory=dict)

    def plain(self, size: int) -> tuple[list[tuple[int, int, int]], np.ndarray]:
        """The splits and every node's value, as the workers use them."""
        values = np.zeros(size)
        for node, (_, weight, total, _) in self.sums.items():
            values[node] = total / weight if weight else 0.0
        return self.splits, values


def bin_edges(rows: DataFrame, features: str, count: int) -> list[np.ndarray]:
    """Per feature, the values up to which its bins reach: the least one and evenly spaced quantiles."""
    shares = ", ".join(str(k / BINS) for k in range(BINS))
    values = rows.select(vector_to_array(features).alias("__x"))
    found = values.agg(F.array(*[F.expr(f"percentile_approx(__x[{i}], array({shares}), 10000)") for i in range(count)])).first()[0]
    return [np.unique(np.array(f or [], float)) for f in found]


def _leaf_finder():
    """A function that finds each binned row's node; made here so that workers need nothing from this package."""

    def nodes(splits, bins):
        at = np.zeros(bins.shape[1], np.int64)
        for node, feature, cut in splits:
            here = np.flatnonzero(at == node)
            at[here] = 2 * node + 1 + (bins[feature, here] > cut)
        return at

    return nodes


def best_split(sums: np.ndarray, least: int, allowed: np.ndarray) -> tuple[int, int] | None:
    """The feature and bin whose split lowers the variance most, from one node's sums by feature and bin."""
    left = sums.cumsum(axis=1)
    right = left[:, -1:] - left
    fits = (left[..., 0] >= least) & (right[..., 0] >= least) & allowed[:, None]
    if not fits.any():
        return None
    part = lambda s: np.divide(s[..., 2] ** 2, s[..., 1], out=np.zeros(s.shape[:2]), where=s[..., 1] > 0)
    gain = np.where(fits, part(left) + part(right) - part(left[:, -1:]), -np.inf)
    feature, cut = np.unravel_index(gain.argmax(), gain.shape)
    return (int(feature), int(cut)) if gain[feature, cut] > 1e-12 else None


def model_of_trees(model: GBTClassificationModel, trees: list, weights: list[float]) -> GBTClassificationModel:
    """A model like ``model`` from JVM trees and their weights."""
    sc = SparkContext._active_spark_context
    kind = sc._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    some, shares = sc._gateway.new_array(kind, len(trees)), sc._gateway.new_array(sc._jvm.double, len(trees))
    for k, (tree, weight) in enumerate(zip(trees, weights)):
        some[k], shares[k] = tree, float(weight)
    java = sc._jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, some, shares)
    return GBTClassificationModel(java).setFeaturesCol(model.getFeaturesCol())


class NodeTypes:
    """Spark ML's classes for trees, looked up once."""

    def __init__(self) -> None:
        sc = SparkContext._active_spark_context
        ml = sc._jvm.org.apache.spark.ml
        self.array, self.double = sc._gateway.new_array, sc._jvm.double
        self.variance = sc._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
        self.leaf, self.inner, self.split = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
        self.tree = ml.regression.DecisionTreeRegressionModel


@dataclass
class Fit:
    """A model that is given more trees: Spark ML's trees that it has, their weights, and what its own rows are binned by."""

    model: GBTClassificationModel
    trees: list
    weights: list[float]
    edges: list[np.ndarray]
    #: Trees that the stored margins lack.
    pending: list = field(default_factory=list)


class SideBySide:
    """Boosted-tree classifiers that can be given more trees; those that they have stay as they are.

    Every new tree is fitted to what its model's margin so far leaves of the log loss, on a
    seeded share of that model's rows. Adding trees in several calls gives the same as in one,
    and the models that grow beside a model don't change it.
    """

    def __init__(self, models: list[GBTClassificationModel], trains: list[DataFrame], params: BoostParams, label: str = "label"):
        self.params, self.types = params, NodeTypes()
        with ThreadPoolExecutor(len(models)) as pool:
            edges = list(pool.map(lambda model, train: bin_edges(train, model.getFeaturesCol(), model.numFeatures), models, trains))
        self.fits = [Fit(m, list(m._java_obj.trees()), list(m.treeWeights), e) for m, e in zip(models, edges)]
        context = trains[0].sparkSession.sparkContext
        blocks = context.union([self._binned(k, train, label) for k, train in enumerate(trains)])
        self.blocks = blocks.coalesce(context.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> SideBySide:
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()

    def _binned(self, k: int, train: DataFrame, label: str) -> RDD:
        """The rows of fit ``k`` as blocks: its number, the block's place, bins, signs, weights and margins."""
        fit, heavy = self.fits[k], self.params.pos_weight
        edges = fit.edges
        scored = fit.model.copy().setRawPredictionCol("__raw").setProbabilityCol("__probability").setPredictionCol("__class").transform(train)
        rows = scored.select(vector_to_array(fit.model.getFeaturesCol()).alias("x"), F.col(label).cast("double").alias("y"), vector_to_array("__raw")[1].alias("margin"))

        def cut(batches):
            for b in batches:
                if len(b):
                    x = np.vstack(b["x"].to_numpy())
                    bins = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)]).astype(np.uint8)
                    yield pd.DataFrame({"bins": [bins.tobytes()], "y": [b["y"].to_numpy(float).tobytes()], "margin": [b["margin"].to_numpy(float).tobytes()]})

        def placed(part, found):
            for at, row in enumerate(found):
                y = np.frombuffer(row[1])
                yield k, (part, at), np.frombuffer(row[0], np.uint8).reshape(len(edges), -1), 2 * y - 1, np.where(y == 1, heavy, 1.0), np.frombuffer(row[2])

        return rows.mapInPandas(cut, "bins binary, y binary, margin binary").rdd.mapPartitionsWithIndex(placed)

    def _sums(self, growing: dict[int, tuple[Tree, list[int]]]) -> dict[int, np.ndarray]:
        """Per growing fit, sums by open node, feature and bin over a seeded share of its rows."""
        step, share, find, bins_each = self.params.step_size, self.params.subsample, _leaf_finder(), BINS + 1
        jobs = {k: (self.fits[k].pending, tree.splits, nodes, [self.params.seed, len(self.fits[k].trees)]) for k, (tree, nodes) in growing.items()}

        def run(blocks):
            totals = {}
            for fit, place, bins, y, w, margin in blocks:
                if fit not in jobs:
                    continue
                pending, splits, nodes, seed = jobs[fit]
                for before, values in pending:
                    margin = margin + step * values[find(before, bins)]
                slots = np.full(2 * max(nodes) + 3, -1)
                slots[nodes] = np.arange(len(nodes))
                slot = slots[find(splits, bins)]
                chosen = np.flatnonzero((slot >= 0) & (np.random.default_rng([*seed, *place]).random(len(y)) < share))
                left = 4 * y[chosen] / (1 + np.exp(2 * y[chosen] * margin[chosen]))
                weight, base = w[chosen], slot[chosen] * bins_each
                stats = (None, weight, weight * left, weight * left**2)
                found = np.empty((len(bins), len(nodes) * bins_each, 4))
                for f, column in enumerate(bins):
                    at = base + column[chosen]
                    for s, values in enumerate(stats):
                        found[f, :, s] = np.bincount(at, values, found.shape[1])
                totals[fit] = totals.get(fit, 0.0) + found
            yield from totals.items()

        sums = {}
        for fit, found in self.blocks.mapPartitions(run).collect():
            sums[fit] = sums.get(fit, 0.0) + found
        shape = lambda k, found: found.reshape(len(self.fits[k].edges), len(growing[k][1]), bins_each, 4).transpose(1, 0, 2, 3)
        return {k: shape(k, found) for k, found in sums.items()}

    def _grow(self, fits: list[int]) -> dict[int, Tree]:
        """One tree for each of ``fits``, level by level."""
        p, trees = self.params, {k: Tree() for k in fits}
        draws = {k: np.random.default_rng([p.seed, len(self.fits[k].trees)]) for k in fits}
        growing = {k: (tree, [0]) for k, tree in trees.items()}
        for _ in range(p.max_depth):
            found = self._sums(growing)
            growing = {k: (tree, self._split(tree, level, found[k], draws[k])) for k, (tree, level) in growing.items()}
            growing = {k: (tree, level) for k, (tree, level) in growing.items() if level}
            if not growing:
                break
        return trees

    def _split(self, tree: Tree, level: list[int], sums_by_node: np.ndarray, draws: np.random.Generator) -> list[int]:
        """Split the nodes of a tree's lowest level where that helps; returns the new nodes."""
        p, count, following = self.params, sums_by_node.shape[1], []
        some = count if p.feature_subset == "all" else int(np.ceil(float(p.feature_subset) * count))
        for node, sums in zip(level, sums_by_node):
            tree.sums.setdefault(node, sums[0].sum(axis=0))
            split = best_split(sums, p.min_instances, np.isin(np.arange(count), draws.permutation(count)[:some]))
            if split:
                feature, cut = split
                tree.splits.append((node, feature, cut))
                left = sums[feature, : cut + 1].sum(axis=0)
                tree.sums |= {2 * node + 1: left, 2 * node + 2: tree.sums[node] - left}
                following += [2 * node + 1, 2 * node + 2]
        return following

    def _java_tree(self, tree: Tree, edges: list[np.ndarray]):
        """The tree as one of Spark ML's."""
        node_types, splits = self.types, {node: (feature, cut) for node, feature, cut in tree.splits}
        variance = lambda s: float(max(0.0, s[3] / s[1] - (s[2] / s[1]) ** 2)) if s[1] else 0.0

        def build(node: int):
            sums = tree.sums[node]
            stats = node_types.array(node_types.double, 3)
            for k in range(3):
                stats[k] = float(sums[k + 1])
            calculator = node_types.variance(stats, int(sums[0]))
            value = float(sums[2] / sums[1]) if sums[1] else 0.0
            if node not in splits:
                return node_types.leaf(value, variance(sums), calculator)
            (feature, cut), sides = splits[node], [tree.sums[2 * node + 1], tree.sums[2 * node + 2]]
            gain = variance(sums) - sum(variance(s) * float(s[1] / sums[1]) for s in sides)
            split = node_types.split(feature, float(edges[feature][cut]))
            return node_types.inner(value, variance(sums), gain, build(2 * node + 1), build(2 * node + 2), split, calculator)

        return node_types.tree(build(0), len(edges))

    def _store_margins(self) -> None:
        pending, step, find, old = [fit.pending for fit in self.fits], self.params.step_size, _leaf_finder(), self.blocks

        def run(block):
            fit, place, bins, y, w, margin = block
            for splits, values in pending[fit]:
                margin = margin + step * values[find(splits, bins)]
            return fit, place, bins, y, w, margin

        self.blocks = old.map(run).persist(StorageLevel.MEMORY_AND_DISK)
        for fit in self.fits:
            fit.pending = []
        self.blocks.count()
        old.unpersist()

    def grow_to(self, rounds: dict[int, int]) -> dict[int, GBTClassificationModel]:
        """Per number of a model, that model with so many trees in all."""
        while short := [k for k, wanted in rounds.items() if len(self.fits[k].trees) < wanted]:
            for k, tree in self._grow(short).items():
                fit = self.fits[k]
                fit.trees.append(self._java_tree(tree, fit.edges))
                fit.weights.append(self.params.step_size)
                fit.pending = [*fit.pending, tree.plain(2 ** (self.params.max_depth + 1))]
            if max(len(fit.pending) for fit in self.fits) == PENDING:
                self._store_margins()
        return {k: model_of_trees(self.fits[k].model, self.fits[k].trees, self.fits[k].weights) for k in rounds}
