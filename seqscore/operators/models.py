"""Class-weighted boosted trees, early stopping by validation AUC, and ensembles.

Models are Spark ML :class:`~pyspark.ml.classification.GBTClassifier` fits.
Spark's built-in validation stopping watches the loss with no patience, so
the round count is chosen here: the model gives each row's leaves,
every validation row's margin after each round is computed in an
Arrow-batched ``mapInPandas`` step, and the exact AUC per round comes from a
grouped aggregate. The chosen model keeps the trees up to the best round.
"""

from __future__ import annotations

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, ProbabilisticClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqscore.operators.boosting import SideBySide, model_of_trees
from seqscore.plans.workspace import cut_lineage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostParams:
    """Boosting settings of one cohort.

    ``max_rounds`` caps the rounds tried, ``patience`` is the number of rounds
    without a better validation AUC after which training stops, and
    ``first_rounds`` is the number of rounds before the first look at the AUC (more are added until the patience
    rule fires or the cap is reached). Trees are fitted on ``fit_rows`` labelled
    rows at most; validation and scoring cover all rows.
    """

    max_rounds: int = 2000
    patience: int = 50
    first_rounds: int = 80
    step_size: float = 0.5
    max_depth: int = 2
    min_instances: int = 20
    subsample: float = 0.85
    feature_subset: str = "0.85"
    pos_weight: float = 6.0
    seed: int = 42
    selection_rounds: int = 30
    fit_rows: int = 200_000


PRESETS = {
    "A": BoostParams(),
    "B": BoostParams(first_rounds=130, patience=100, subsample=0.9, feature_subset="0.9", pos_weight=8.0),
}


def with_weights(df: DataFrame, label: str, pos_weight: float, weight: str = "w") -> DataFrame:
    """Add a weight column: ``pos_weight`` for positives, 1 otherwise."""
    return df.withColumn(weight, F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0)))


def bounded(rows: DataFrame, limit: int, key: str = "Test_id") -> DataFrame:
    """About ``limit`` rows at most, chosen by sitting, in partitions of a useful size for fitting."""
    count = rows.count()
    if count > limit:
        rows = rows.where(F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(1_000_000)) < int(1_000_000 * limit / count))
    return rows.coalesce(max(1, min(count, limit) // 10_000))


def fit_boosted_trees(
    train: DataFrame, params: BoostParams, rounds: int, features: str = "features", label: str = "label"
) -> GBTClassificationModel:
    """Fit a class-weighted GBT with ``rounds`` trees on a vector column."""
    gbt = GBTClassifier(
        featuresCol=features,
        labelCol=label,
        weightCol="w",
        maxIter=rounds,
        stepSize=params.step_size,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_instances,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=params.feature_subset,
        lossType="logistic",
        seed=params.seed,
    )
    data = with_weights(train, label, params.pos_weight).withColumn(label, F.col(label).cast("double"))
    return gbt.fit(data)


def fit_different_classifiers(train: DataFrame, params: BoostParams) -> list[ProbabilisticClassificationModel]:
    """Boosted trees, a random forest and a logistic regression, class-weighted alike, on ``features`` and ``label``."""
    data, common = with_weights(train, "label", params.pos_weight), {"featuresCol": "features", "labelCol": "label", "weightCol": "w"}
    forest = RandomForestClassifier(numTrees=60, maxDepth=6, minInstancesPerNode=params.min_instances, seed=params.seed, **common)
    return [fit_boosted_trees(train, params, params.selection_rounds), forest.fit(data), LogisticRegression(regParam=0.1, **common).fit(data)]


def positive_probability(model, df: DataFrame, output: str = "score") -> DataFrame:
    """Score ``df`` with a probabilistic classifier; ``output`` is P(label = 1)."""
    tag = output
    m = model.copy()
    m.setProbabilityCol(f"__prob_{tag}").setRawPredictionCol(f"__raw_{tag}").setPredictionCol(f"__pred_{tag}")
    out = m.transform(df)
    return out.withColumn(output, vector_to_array(F.col(f"__prob_{tag}"))[1]).drop(
        f"__prob_{tag}", f"__raw_{tag}", f"__pred_{tag}"
    )


def ensemble_probability(models: list, df: DataFrame, output: str = "score") -> DataFrame:
    """Unweighted mean of the members' positive-class probabilities, clipped to [0, 1].

    Each member adds one projection; rows never leave their partition.
    """
    cols = []
    out = df
    for i, m in enumerate(models):
        out = positive_probability(m, out, f"__m{i}")
        cols.append(F.col(f"__m{i}"))
    mean = sum(cols[1:], cols[0]) / float(len(cols))
    out = out.withColumn(output, F.least(F.greatest(mean, F.lit(0.0)), F.lit(1.0)))
    return out.drop(*[f"__m{i}" for i in range(len(models))])


# ---------------------------------------------------------------------------
# Staged margins
# ---------------------------------------------------------------------------


def leaf_values(model: GBTClassificationModel) -> np.ndarray:
    """What each leaf of each tree adds to the margin: a row per tree, leaves from left to right."""
    trees = re.split(r"\n\s*Tree \d+ \(weight [^)]*\):", model.toDebugString)[1:]
    found = [[float(x) for x in re.findall(r"Predict: (\S+)", t)] for t in trees]
    out = np.zeros((len(found), max(map(len, found))))
    for row, values, weight in zip(out, found, model.treeWeights):
        row[: len(values)] = np.array(values) * weight
    return out


def staged_margins(model: GBTClassificationModel, val: DataFrame, label: str = "label", features: str = "features", after: int = 0) -> DataFrame:
    """Per round later than ``after`` and range of validation margins: packed ``margins`` with their ``pos`` and ``neg`` label counts.

    The model itself finds each row's leaf in every tree. Each Arrow batch gives one
    row for a round's range, so the shuffle carries packed numbers, not rows times rounds.
    """
    values = leaf_values(model)
    placed = model.copy().setLeafCol("__leaves").transform(val.select(F.col(label).cast("double").alias("__y"), features))
    src = placed.select("__y", vector_to_array("__leaves").alias("__leaves"))

    def run(batches):
        # Self-contained so that Python workers need nothing from this package.
        import numpy as np
        import pandas as pd

        for b in batches:
            if len(b) == 0:
                continue
            leaves = np.vstack(b["__leaves"].to_numpy()).astype(int)
            y = b["__y"].to_numpy()
            margins = np.cumsum(values[np.arange(len(values)), leaves], axis=1)
            parts = []
            for r in range(after, margins.shape[1]):
                m, inv = np.unique(margins[:, r], return_inverse=True)
                pos = np.bincount(inv, weights=y, minlength=len(m))
                neg = np.bincount(inv, minlength=len(m)) - pos
                ranges, starts = np.unique(np.floor(m * 4), return_index=True)
                for at, start, end in zip(ranges, starts, [*starts[1:], len(m)]):
                    parts.append((r + 1, at, *(v[start:end].tobytes() for v in (m, pos, neg))))
            yield pd.DataFrame(parts, columns=["round", "range", "margins", "pos", "neg"])

    return src.mapInPandas(run, "round int, range double, margins binary, pos binary, neg binary")


def staged_auc(model: GBTClassificationModel, val: DataFrame, label: str = "label", features: str = "features", after: int = 0) -> DataFrame:
    """Exact validation AUC after each round later than ``after``: ``round``, ``val_auc``."""

    @F.pandas_udf("pos double, neg double, lower double")
    def within(margins: pd.Series, pos: pd.Series, neg: pd.Series) -> pd.DataFrame:
        """A range's label counts, and its pairs with the lower margin on the negative row, ties counting one half."""
        found = []
        for parts in zip(margins, pos, neg):
            m, p, n = (np.frombuffer(b"".join(part)) for part in parts)
            at = np.unique(m, return_inverse=True)[1]
            p, n = np.bincount(at, p), np.bincount(at, n)
            found.append((p.sum(), n.sum(), (p * (n.cumsum() - n / 2)).sum()))
        return pd.DataFrame(found, columns=["pos", "neg", "lower"], dtype=float)

    packed = ("margins", "pos", "neg")
    # The three lists must keep one order, so each batch's arrays are collected together.
    together = staged_margins(model, val, label, features, after).groupBy("round", "range").agg(F.collect_list(F.struct(*packed)).alias("all"))
    ranges = together.select("round", "range", within(*(F.col(f"all.{c}") for c in packed)).alias("in")).select("round", "range", "in.*")
    # A few rows for each round.
    before = Window.partitionBy("round").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = ranges.withColumn("below", F.coalesce(F.sum("neg").over(before), F.lit(0.0)))
    pairs = F.sum("pos") * F.sum("neg")
    return below.groupBy("round").agg(F.when(pairs > 0, F.sum(F.col("lower") + F.col("pos") * F.col("below")) / pairs).alias("val_auc"))


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model after its first ``rounds`` trees."""
    return model_of_trees(model, list(model._java_obj.trees())[:rounds], model.treeWeights[:rounds])


def resume_boosting(model: GBTClassificationModel, train: DataFrame, params: BoostParams, rounds: int, label: str = "label") -> GBTClassificationModel:
    """Add ``rounds`` trees to a fitted model; those that it has stay as they are and are not fitted again.

    Every new tree is fitted to what the margin so far leaves of the log loss. The
    margins are stored every few rounds, so a round reads the last few trees, not all of them.
    :class:`Boosting` adds trees with fewer Spark jobs, but draws other rows for them.
    """
    features, trees, weights = model.getFeaturesCol(), list(model._java_obj.trees()), list(model.treeWeights)
    margin = vector_to_array(F.col("__raw"))[1]
    scored = model.copy().setRawPredictionCol("__raw").setProbabilityCol("__probability").setPredictionCol("__class").transform(train)
    rows = cut_lineage(with_weights(scored, label, params.pos_weight).select(features, "w", (2.0 * F.col(label) - 1.0).alias("__y"), margin.alias("__margin")))
    for k in range(rounds):
        left = 4.0 * F.col("__y") / (1.0 + F.exp(2.0 * F.col("__y") * F.col("__margin")))
        forest = RandomForestRegressor(
            featuresCol=features, labelCol="__left", weightCol="w", predictionCol="__step", numTrees=1, bootstrap=False, maxDepth=params.max_depth,
            minInstancesPerNode=params.min_instances, subsamplingRate=params.subsample, featureSubsetStrategy=params.feature_subset, seed=params.seed + len(trees),
        )
        tree = forest.fit(rows.withColumn("__left", left))
        trees.append(tree._java_obj.trees()[0])
        weights.append(params.step_size)
        rows = tree.transform(rows).withColumn("__margin", F.col("__margin") + params.step_size * F.col("__step")).drop("__step")
        if k % 5 == 4:
            rows = cut_lineage(rows)
    return model_of_trees(model, trees, weights)


class Boosting(SideBySide):
    """A single classifier that can be given more trees."""

    def __init__(self, model: GBTClassificationModel, train: DataFrame, params: BoostParams, label: str = "label"):
        super().__init__([model], [train], params, label)

    def add(self, rounds: int) -> GBTClassificationModel:
        """The model with ``rounds`` more trees."""
        return self.grow_to({0: len(self.fits[0].trees) + rounds})[0]


def patience_rounds(aucs: list[tuple[int, float | None]], patience: int) -> tuple[int, int | None]:
    """Apply the patience rule to per-round AUCs in round order.

    Returns ``(best_round, stop_round)``; ``stop_round`` is None when the rule
    did not fire within the rounds given. The best round is the earliest with
    the largest AUC; training stops ``patience`` rounds after it.
    """
    best_round, best = 1, None
    for r, auc in aucs:
        if auc is not None and (best is None or auc > best):
            best, best_round = auc, r
        if r - best_round >= patience:
            return best_round, r
    return best_round, None


@dataclass
class StoppedFit:
    model: GBTClassificationModel
    best_round: int
    history: list[tuple[int, float | None]]


def fit_with_early_stopping(
    train: DataFrame, val: DataFrame, params: BoostParams, features: str = "features", label: str = "label"
) -> StoppedFit:
    """Fit, choosing the round count by validation AUC with a patience window.

    The history holds every round evaluated up to the stop (best + patience,
    or the cap). The per-round AUCs reaching the driver are bounded by the
    round count.
    """
    return fit_side_by_side([(train, val)], params, features, label)[0]


def fit_side_by_side(
    sides: list[tuple[DataFrame, DataFrame]], params: BoostParams, features: str = "features", label: str = "label", threads: int = 5
) -> list[StoppedFit]:
    """An early-stopped fit for each pair of training and validation rows.

    Their trees grow in the same Spark jobs, so the jobs follow the rounds of the longest fit, not of all fits together.
    """
    start, most = max(params.first_rounds, params.patience + 1), params.max_rounds
    aucs: list[list[tuple[int, float | None]]] = [[] for _ in sides]
    done: dict[int, StoppedFit] = {}
    with ThreadPoolExecutor(max(1, threads)) as pool:
        trains = list(pool.map(lambda side: bounded(side[0], params.fit_rows), sides))
        first = list(pool.map(lambda train: fit_boosted_trees(train, params, 1, features, label), trains))
        with SideBySide(first, trains, params, label) as boosting:
            rounds = {k: min(most, start) for k in range(len(sides))}
            while rounds:
                grown = boosting.grow_to(rounds)
                judge = lambda k: staged_auc(grown[k], sides[k][1], label, features, after=len(aucs[k])).orderBy("round").collect()
                judged = dict(zip(grown, pool.map(judge, grown)))
                rounds = {}
                for k, model in grown.items():
                    aucs[k] += [(int(r["round"]), r["val_auc"]) for r in judged[k]]
                    best, stop = patience_rounds(aucs[k], params.patience)
                    log.info("fit %d, %d rounds: best round %d, stop %s", k, len(aucs[k]), best, stop)
                    if stop is not None or len(aucs[k]) >= most:
                        history = [a for a in aucs[k] if stop is None or a[0] <= stop]
                        done[k] = StoppedFit(first_rounds(model, best), best, history)
                    else:  # the patience rule cannot fire sooner
                        rounds[k] = min(most, max(best + params.patience, len(aucs[k]) + len(aucs[k]) // 4 + 1))
    return [done[k] for k in range(len(sides))]


def importances(model, names: list[str]) -> list[tuple[str, float]]:
    """A fitted tree model's gain importances by feature name (they sum to 1)."""
    v = model.featureImportances.toArray()  # ends at the last feature that a truncated model uses
    return [(n, float(v[i]) if i < len(v) else 0.0) for i, n in enumerate(names)]
