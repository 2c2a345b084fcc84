"""Rank sittings against a norm group: training sittings of the same age band."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqscore.functions.scalars import decode_age
from seqscore.functions.sequences import array_sum, numbers


def block_means(rows: DataFrame, blocks: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per row and block: ``keep``, ``block``, ``Age_num`` and the mean ``rt_mean`` of the block's time column."""
    means = rows.select(*keep, decode_age(F.col("Age")).alias("Age_num"), *[numbers(c).alias(f"times_{b}") for b, c in blocks.items()])
    each = F.array(*[F.struct(F.lit(b).alias("block"), F.try_divide(array_sum(F.col(f"times_{b}")), F.size(f"times_{b}")).alias("rt_mean")) for b in blocks])
    return means.select(*keep, "Age_num", F.explode(each).alias("one")).select(*keep, "Age_num", "one.*")


def percentile_ranks(rows: DataFrame, norm: DataFrame, blocks: dict[str, str]) -> DataFrame:
    """Each row's speed in each block among the norm rows of its age: ``Test_id, block, Age_num, rt_mean, norm_rows, percentile``.

    ``blocks`` maps a block to its time column. Equal norm rows count once. A higher percentile is faster: it is the share of
    slower norm rows plus half of the equally fast ones. NULL without times or norm rows.
    Different means are counted first, so an age's running sum covers means, not rows.
    """
    means = block_means(norm.dropDuplicates(), blocks, []).where("Age_num is not null and rt_mean is not null")
    held = means.groupBy("block", "Age_num", "rt_mean").agg(F.count("*").alias("n"))
    asked = block_means(rows, blocks, ["Test_id"])
    # The means that rows ask for join the norm's own, so that one sorted pass ranks them all.
    wanted = asked.where("Age_num is not null and rt_mean is not null").select("block", "Age_num", "rt_mean").distinct()
    levels = held.unionByName(wanted.withColumn("n", F.lit(0).cast("long"))).groupBy("block", "Age_num", "rt_mean").agg(F.sum("n").alias("n"))
    slower = Window.partitionBy("block", "Age_num").orderBy(F.desc("rt_mean")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.withColumn("slower", F.coalesce(F.sum("n").over(slower), F.lit(0)))
    sizes = held.groupBy("block", "Age_num").agg(F.sum("n").alias("norm_rows"))  # one row per block and age
    found = asked.join(ranked, ["block", "Age_num", "rt_mean"], "left").join(sizes, ["block", "Age_num"], "left")
    share = F.try_divide(100 * (F.col("slower") + F.col("n") / 2), F.col("norm_rows"))
    return found.select("Test_id", "block", "Age_num", "rt_mean", F.coalesce("norm_rows", F.lit(0)).alias("norm_rows"), share.alias("percentile"))
