"""Fold assignment, feature pruning and selection, and ensemble member choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Hash buckets of a global order; a constant, so that orders don't depend on the session.
RANK_BUCKETS = 1024


def bucketed_rank(df: DataFrame, within: list[str], order: list, buckets: int = RANK_BUCKETS) -> DataFrame:
    """0-based rank of each row within ``within`` by ``order``, without a one-task window.

    Rows are spread over ``buckets`` hash buckets of the first order key; each
    bucket is ranked on its own and the per-bucket counts (a table of
    ``len(groups) * buckets`` rows) give the offsets. The order is therefore
    (bucket, order...), a fixed permutation, which is what fold assignment
    needs. Adds ``__rank``.
    """
    first = order[0] if not isinstance(order[0], str) else F.col(order[0])
    d = df.withColumn("__bucket", F.pmod(F.xxhash64(first), F.lit(buckets)))
    w = Window.partitionBy(*within, "__bucket").orderBy(*order)
    local = d.withColumn("__local", F.row_number().over(w) - 1)
    sizes = d.groupBy(*within, "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*within).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0))).drop("__size")
    return (
        local.join(offsets, [*within, "__bucket"])
        .withColumn("__rank", F.col("__offset") + F.col("__local"))
        .drop("__offset", "__local", "__bucket")
    )


def stratified_folds(df: DataFrame, label: str = "Label", key: str = "Test_id", k: int = 5, seed: int = 42) -> DataFrame:
    """Assign each row a fold in ``0..k-1``; per label the fold sizes differ by at most 1.

    The order within a label is a seeded hash of the key, so the same input and
    seed give the same folds.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = bucketed_rank(df.withColumn("__h", h), [label], ["__h", key])
    return ranked.withColumn("fold", (F.col("__rank") % k).cast("int")).drop("__h", "__rank")


def sitting_folds(rows: DataFrame, label: str = "Label", key: str = "Test_id", k: int = 5, seed: int = 42) -> DataFrame:
    """``key`` and ``fold`` of every different sitting, so that all copies of one share a fold.

    A sitting counts under its largest label. The folds depend on the ids, labels and seed alone.
    """
    sittings = rows.groupBy(key).agg(F.max(label).alias(label))
    return stratified_folds(sittings, label, key, k, seed).select(key, "fold")


def fold_balance(rows: DataFrame, folds: int) -> DataFrame:
    """Per ``Label`` and ``fold`` (from 1): held-out sittings and rows, training rows, and the label's shares.

    ``balanced`` says whether a label's folds differ by at most one sitting.
    """
    held = rows.groupBy("Label", "fold").agg(F.countDistinct("Test_id").alias("sittings"), F.count("*").alias("val_rows"))
    every = rows.select("Label").distinct().select("Label", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))
    full = every.join(held, ["Label", "fold"], "left").fillna(0, ["sittings", "val_rows"])
    label, fold = Window.partitionBy("Label"), Window.partitionBy("fold")
    full = full.withColumn("train_rows", F.sum("val_rows").over(label) - F.col("val_rows"))
    share = lambda side: F.try_divide(F.col(side), F.sum(side).over(fold))
    balanced = F.max("sittings").over(label) - F.min("sittings").over(label) <= 1
    return full.select("Label", "fold", "sittings", "val_rows", "train_rows", share("val_rows").alias("val_share"), share("train_rows").alias("train_share"), balanced.alias("balanced"))


def prune_correlated(df: DataFrame, features: list[str], threshold: float = 0.95) -> DataFrame:
    """Walk ``features`` in order and drop one whose ``|r|`` with any earlier feature exceeds the threshold.

    Earlier means earlier in the list, dropped or not. A constant feature has
    no defined correlation and is kept. The Pearson matrix is computed by
    Spark ML (a distributed Gramian); only the p x p matrix reaches the driver.
    Missing values count as 0.0. Returns ``position``, ``feature``, ``kept``.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    vec = VectorAssembler(inputCols=features, outputCol="__v").transform(filled).select("__v")
    matrix = Correlation.corr(vec, "__v").first()[0].toArray()
    kept = []
    for j, _ in enumerate(features):
        r = [abs(matrix[i][j]) for i in range(j)]
        kept.append(not any(x > threshold for x in r if x == x))
    spark = df.sparkSession
    rows = [(j + 1, f, kept[j]) for j, f in enumerate(features)]
    return spark.createDataFrame(rows, "position int, feature string, kept boolean")


def select_by_importance(
    importances: DataFrame,
    share: float = 0.92,
    min_count: int | None = None,
    feature_order: list[str] | None = None,
) -> DataFrame:
    """Mark the features that carry a model's gain.

    A feature is kept when its inclusive cumulative share (by importance
    descending, ties by name) is at most ``share``, or it is among the best
    ``max(25, int(0.3 p))`` (``min_count``), or its importance exceeds half the
    mean. ``importances`` has ``feature`` and ``importance``; its size is the
    feature count, so the ranking window is small. Returns ``feature``,
    ``importance``, ``rank``, ``cum_share``, ``kept``, in ``feature_order`` when
    given.
    """
    p = importances.count()
    need = min_count if min_count is not None else max(25, int(0.3 * p))
    total = F.sum("importance").over(Window.partitionBy())
    order = Window.orderBy(F.desc("importance"), "feature")
    cum = Window.orderBy(F.desc("importance"), "feature").rowsBetween(Window.unboundedPreceding, 0)
    mean = F.avg("importance").over(Window.partitionBy())
    ranked = importances.select(
        "feature",
        F.col("importance").cast("double").alias("importance"),
        F.row_number().over(order).alias("rank"),
        (F.sum("importance").over(cum) / total).alias("cum_share"),
        mean.alias("__mean"),
    )
    out = ranked.withColumn(
        "kept",
        (F.col("cum_share") <= share) | (F.col("rank") <= need) | (F.col("importance") > F.col("__mean") / 2.0),
    ).drop("__mean")
    if feature_order:
        pos = {f: i for i, f in enumerate(feature_order)}
        mapping = F.create_map(*[x for f, i in pos.items() for x in (F.lit(f), F.lit(i))])
        out = out.withColumn("__pos", mapping[F.col("feature")]).orderBy("__pos").drop("__pos")
    return out


def top_k_folds(fold_metrics: DataFrame, k: int = 3, groups: list[str] | None = None) -> DataFrame:
    """The ``k`` folds with the lowest ``combined`` per group, ties to the earlier fold.

    The input has one row per group and fold, so the window is small.
    """
    groups = groups or []
    w = Window.partitionBy(*groups).orderBy(F.col("combined").asc_nulls_last(), "fold")
    return (
        fold_metrics.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*groups, "rank", "fold", "combined")
    )


def rank_importances(member_importances: DataFrame, top: int = 15, groups: list[str] | None = None) -> DataFrame:
    """Mean importance per feature across ensemble members, best ``top`` per group.

    ``member_importances`` has groups, ``member``, ``feature``, ``importance``
    (each member's importances summing to 1). Ties are ordered by name.
    """
    groups = groups or []
    members = member_importances.groupBy(*groups).agg(F.countDistinct("member").alias("__m"))
    sums = member_importances.groupBy(*groups, "feature").agg(F.sum("importance").alias("__s"))
    mean = sums.join(members, groups) if groups else sums.withColumn("__m", F.lit(member_importances.select("member").distinct().count()))
    mean = mean.withColumn("importance", F.col("__s") / F.col("__m")).drop("__s", "__m")
    w = Window.partitionBy(*groups).orderBy(F.desc("importance"), "feature")
    return (
        mean.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select(*groups, "rank", "feature", "importance")
    )
