"""Evaluation metrics over (score, label) tables, optionally per group.

Every metric takes optional grouping columns (cohort, fold, boosting round),
so one job evaluates all groups together. Nothing is collected: the metrics
are aggregates whose result has one row per group.

Exact ROC AUC needs, for each distinct score, the number of negatives with a
lower score. A plain cumulative window over all scores would run in a single
task, so the distinct scores are range-partitioned first; each range gets its
own window, and the per-range totals (one row per range, at most
``spark.sql.shuffle.partitions`` rows) supply the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqscore.functions import sequences as Q
from seqscore.plans.workspace import cut_lineage

# Equal-width reliability bins: the inner edges are the doubles i * 0.1.
ECE_EDGES = [i * 0.1 for i in range(1, 10)]


def screen_score(cell: str = "A4_3") -> Column:
    """The error-rate screen: 1 minus the share of raw ``1`` tokens of a flag cell."""
    return 1.0 - Q.token_rate(F.col(cell))


def score_counts(df: DataFrame, score: str, label: str, groups: list[str]) -> DataFrame:
    """Per group and distinct score: positive and negative counts."""
    y = F.col(label).cast("double")
    return df.groupBy(*groups, score).agg(
        F.sum(y).alias("pos"),
        F.sum(1.0 - y).alias("neg"),
    )


def _with_negatives_below(counts: DataFrame, score: str, groups: list[str], partitions: int | None) -> DataFrame:
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ranged counts feed two branches (range totals and the in-range window);
    # storing them once keeps the scored input from being computed twice.
    ranged = cut_lineage(counts.repartitionByRange(n, *groups, score).withColumn("__bucket", F.spark_partition_id()))
    totals = ranged.groupBy(*groups, "__bucket").agg(F.sum("neg").alias("__bucket_neg"))
    # One row per (group, range): small and bounded by the partition count per group.
    before = Window.partitionBy(*groups).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__bucket_neg").over(before), F.lit(0.0))).drop(
        "__bucket_neg"
    )
    within = Window.partitionBy(*groups, "__bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum("neg").over(within), F.lit(0.0)))
    return local.join(offsets, [*groups, "__bucket"]).withColumn(
        "neg_below", F.col("__offset") + F.col("__local")
    )


def roc_auc(
    df: DataFrame, score: str = "p", label: str = "y", groups: list[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half.

    Columns: groups, ``positives``, ``negatives``, ``auc`` (NULL when a class
    is empty).
    """
    groups = groups or []
    return auc_from_counts(score_counts(df, score, label, groups), score, groups, partitions)


def auc_from_counts(counts: DataFrame, score: str, groups: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC per group from per-score ``pos`` / ``neg`` counts (a score may repeat; it is summed first)."""
    groups = groups or []
    counts = counts.groupBy(*groups, score).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    ranked = _with_negatives_below(counts, score, groups, partitions)
    agg = ranked.groupBy(*groups).agg(
        F.sum("pos").alias("__P"),
        F.sum("neg").alias("__N"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("__U"),
    )
    return agg.select(
        *groups,
        F.coalesce("__P", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("__N", F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__U") / (F.col("__P") * F.col("__N"))).alias("auc"),
    )


def binned_auc(
    df: DataFrame, score: str = "p", label: str = "y", bins: int = 1000, groups: list[str] | None = None
) -> DataFrame:
    """ROC AUC from scores grouped into equal-width bins ``[i/bins, (i+1)/bins)``.

    Pairs in the same bin count one half, so the error is at most half the
    share of positive-negative pairs that share a bin. The histogram has at
    most ``bins + 1`` rows per group, so its cumulative window is small.
    """
    groups = groups or []
    y = F.col(label).cast("double")
    hist = df.groupBy(*groups, F.floor(F.col(score) * bins).cast("int").alias("__bin")).agg(
        F.sum(y).alias("pos"), F.sum(1.0 - y).alias("neg")
    )
    before = Window.partitionBy(*groups).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    h = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(before), F.lit(0.0)))
    agg = h.groupBy(*groups).agg(
        F.sum("pos").alias("__P"),
        F.sum("neg").alias("__N"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("__U"),
    )
    return agg.select(
        *groups,
        F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__U") / (F.col("__P") * F.col("__N"))).alias("auc"),
    )


def brier_score(df: DataFrame, score: str = "p", label: str = "y", groups: list[str] | None = None) -> DataFrame:
    """Row count and mean squared error of the probability, per group."""
    groups = groups or []
    d = F.col(score) - F.col(label).cast("double")
    return df.groupBy(*groups).agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(d * d).alias("brier"))


def ece_bin(score: Column) -> Column:
    """Reliability bin: the number of inner edges ``i * 0.1`` at or below the score."""
    total = F.lit(0)
    for e in ECE_EDGES:
        total = total + F.when(score >= F.lit(e), 1).otherwise(0)
    return total.cast("int")


def calibration_table(df: DataFrame, score: str = "p", label: str = "y", groups: list[str] | None = None) -> DataFrame:
    """Per group and non-empty bin: rows, mean score, mean label and weighted gap.

    ``weighted_gap`` is the bin's share of rows times ``|mean_y - mean_p|``;
    their sum over bins is the expected calibration error.
    """
    groups = groups or []
    bins = df.groupBy(*groups, ece_bin(F.col(score)).alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.col(score)).alias("mean_p"),
        F.avg(F.col(label).cast("double")).alias("mean_y"),
    )
    # At most ten rows per group, so the total per group is a tiny window.
    total = F.sum("rows").over(Window.partitionBy(*groups))
    return bins.withColumn("weighted_gap", F.col("rows") / total * F.abs(F.col("mean_y") - F.col("mean_p")))


def calibration_error(df: DataFrame, score: str = "p", label: str = "y", groups: list[str] | None = None) -> DataFrame:
    """Expected calibration error per group (sum of the weighted bin gaps)."""
    groups = groups or []
    return calibration_table(df, score, label, groups).groupBy(*groups).agg(F.sum("weighted_gap").alias("ece"))


def combined_score(
    df: DataFrame, score: str = "p", label: str = "y", groups: list[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """``auc``, ``brier``, ``ece`` and ``combined = 0.5 (1 - auc) + 0.25 brier + 0.25 ece``; lower is better.

    All three come from one table of per-score label counts: it is reduced to
    per-bin sums and then to one row per group, with no joins.
    """
    groups = groups or []
    counts = score_counts(df, score, label, groups)
    ranked = _with_negatives_below(counts, score, groups, partitions)
    p = F.col(score)
    per_bin = ranked.groupBy(*groups, ece_bin(p).alias("__bin")).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("U"),
        F.sum(F.col("pos") * (p - 1.0) * (p - 1.0) + F.col("neg") * p * p).alias("sq"),
        F.sum((F.col("pos") + F.col("neg")) * p).alias("sum_p"),
    )
    g = per_bin.groupBy(*groups).agg(
        F.sum("P").alias("P"),
        F.sum("N").alias("N"),
        F.sum("U").alias("U"),
        F.sum("sq").alias("sq"),
        F.sum(F.abs(F.col("P") - F.col("sum_p"))).alias("gap"),
    )
    rows = F.col("P") + F.col("N")
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N")))
    out = g.select(
        *groups,
        auc.alias("auc"),
        (F.col("sq") / rows).alias("brier"),
        (F.col("gap") / rows).alias("ece"),
    )
    return out.withColumn("combined", 0.5 * (1.0 - F.col("auc")) + 0.25 * F.col("brier") + 0.25 * F.col("ece"))


def label_balance(roster: DataFrame, cohorts: tuple[str, ...] = ("A", "B"), label: str = "Label") -> DataFrame:
    """Rows, positives and positive rate per cohort and for all rows.

    One grouped aggregate by cohort; the ``all`` row sums every cohort value,
    off-domain and NULL ones included, so nothing is scanned twice. Every
    named cohort gets a row, with zero rows and a NULL rate when it is absent.
    """
    per = roster.groupBy(F.col("Test").alias("cohort")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("positives")
    )
    spark = roster.sparkSession
    names = spark.createDataFrame([(c,) for c in cohorts], "cohort string")
    # The cohort list is a handful of literals, so the join is a broadcast of a tiny table.
    named = F.broadcast(names).join(per, "cohort", "left").select(
        "cohort", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("positives", F.lit(0)).alias("positives")
    )
    everything = per.agg(
        F.lit("all").alias("cohort"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"),
    )
    out = named.unionByName(everything)
    return out.select(
        "cohort",
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("positives").cast("double") / F.col("rows")).alias("positive_rate"),
    )


def score_summary(scores: DataFrame, value: str, groups: list[str]) -> DataFrame:
    """Count, mean, population and sample std, min and max of a score per group."""
    v = F.col(value)
    return scores.groupBy(*groups).agg(
        F.count(v).cast("bigint").alias("rows"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std_pop"),
        F.stddev_samp(v).alias("std_samp"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def fold_summary(fold_metrics: DataFrame, metrics: list[str], groups: list[str]) -> DataFrame:
    """Mean and sample std (divisor n - 1) of each metric across folds, per group."""
    long = fold_metrics.unpivot(groups, metrics, "metric", "value")
    return long.groupBy(*groups, "metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )


def group_quality(rows: DataFrame, group: str) -> DataFrame:
    """Per value of ``group``: ``rows``, ``positives``, ``mean_score`` and the quality of ``score`` against ``label``."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("rows"), F.sum("label").cast("long").alias("positives"), F.avg("score").alias("mean_score"))
    quality = combined_score(rows, "score", "label", groups=[group]).select(group, "auc", "brier", "ece", "combined")
    return sizes.join(quality, group)
