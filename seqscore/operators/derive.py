"""Layered derivation of feature columns from other columns.

A derived feature names its input columns and gives a function from those
columns to a Spark expression. :func:`derive` places every feature in the first
projection where all its inputs exist, so a feature table with long chains
(rates, then pools, then pool statistics, then risk scores, then interactions)
becomes a handful of narrow projections instead of one ``withColumn`` per
feature. Features whose inputs are absent are skipped, and so are the features
that depend on them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqscore.functions import scalars as S
from seqscore.operators.profiles import expression_cache


@dataclass(frozen=True)
class Derived:
    """One derived column.

    ``optional`` inputs are dropped when absent instead of skipping the
    feature (pools use this); the function then receives only the present ones.
    ``internal`` columns are computed for later features and not emitted.
    """

    name: str
    inputs: tuple[str, ...]
    fn: Callable[..., Column]
    optional: bool = False
    internal: bool = False


def feature(name: str, inputs: list[str] | tuple[str, ...], fn: Callable[..., Column], **kw) -> Derived:
    return Derived(name, tuple(inputs), fn, **kw)


def derive(df: DataFrame, features: list[Derived]) -> DataFrame:
    """Append ``features`` to ``df`` in list order, computed layer by layer.

    A name defined twice keeps its first position and its first definition.
    Every emitted feature has non-finite values turned into NULL.
    """
    available = {c: 0 for c in df.columns}
    order: list[str] = []
    plan: dict[str, tuple[Derived, tuple[str, ...], int]] = {}
    for f in features:
        if f.name in plan or f.name in available:
            continue
        present = tuple(c for c in f.inputs if c in available or c in plan)
        if f.optional:
            if not present:
                continue
        elif len(present) != len(f.inputs):
            continue
        depth = 1 + max([plan[c][2] if c in plan else 0 for c in present], default=0)
        plan[f.name] = (f, present, depth)
        order.append(f.name)
    out = df
    base = list(df.columns)
    done: list[str] = []
    memo = expression_cache(df.sparkSession)
    for layer in range(1, max([d for _, _, d in plan.values()], default=0) + 1):
        new = [n for n in order if plan[n][2] == layer]
        exprs = []
        for n in new:
            f, present, _ = plan[n]
            key = ("derived", f, present)
            if key not in memo:
                e = f.fn(*[F.col(c) for c in present])
                memo[key] = (e if f.internal else S.finite(e)).alias(n)
            exprs.append(memo[key])
        out = out.select(*[F.col(c) for c in base + done], *exprs)
        done += new
    emitted = [n for n in order if not plan[n][0].internal]
    return out.select(*[F.col(c) for c in base], *[F.col(n) for n in emitted])
