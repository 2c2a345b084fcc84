"""Statistics by trial position: how accuracy and speed change within a test block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqscore.functions.sequences import masked_input, tokens


def _trials(block: str, flag: str, time: str | None, hits: tuple[str, ...]) -> Column:
    """A block's trials in order; the shorter of both cells is filled with missing tokens."""
    none = F.array().cast("array<string>")
    cell = lambda c: F.when(F.col(c) != "", tokens(c)).otherwise(none) if c else none
    times = masked_input(time) if time else F.array().cast("array<double>")
    both = F.arrays_zip(cell(flag).alias("flag"), cell(time).alias("token"), times.alias("time"))
    trial = lambda t, i: F.struct(F.lit(block).alias("block"), (i + 1).alias("trial"), t["flag"].isNotNull().alias("flagged"), t["flag"].isin(*hits).alias("hit"), t["time"].alias("time"))
    return F.transform(both, trial)


def trial_curves(rows: DataFrame, blocks: dict[str, tuple[str, str | None]], by: str = "Label", hits: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Per block, trial (from 1) and value of ``by``: ``flags, hit_rate, times, rt_mean``.

    ``blocks`` maps a block to its flag column and its time column, if any. ``hits`` names a flag
    column's codes that count as correct, else ``1``, compared as raw text. Empty tokens keep their
    position and count as flags. The sums of each task are all that is shuffled: their number follows the
    length of the blocks, not of the table.
    """
    every = F.flatten(F.array(*[_trials(block, flag, time, (hits or {}).get(flag, ("1",))) for block, (flag, time) in blocks.items()]))
    trials = rows.select(F.col(by), F.explode(every).alias("t")).select(by, "t.*")
    found = trials.groupBy("block", "trial", by).agg(
        F.count_if("flagged").alias("flags"), F.count_if("hit").alias("hits"), F.count("time").alias("times"), F.avg("time").alias("rt_mean")
    )
    return found.select("block", "trial", by, "flags", F.try_divide("hits", "flags").alias("hit_rate"), "times", "rt_mean")
