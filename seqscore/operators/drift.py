"""How far the distributions of many features moved between two tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Size of a quantile sketch (its ranks are within about 0.2%) and the number of quantiles read from it.
SKETCH_SIZE, QUANTILES = 2048, 1000


def significant(value: Column, digits: int = 6) -> Column:
    """``value`` rounded to so many significant digits; NULL if missing or not finite."""
    v = value.cast("double")
    unit = F.pow(F.lit(10.0), F.lit(digits - 1) - F.floor(F.log10(F.abs(v))))
    return F.when(v == 0, F.lit(0.0)).when(~F.isnan(v) & (F.abs(v) < float("inf")), F.coalesce(F.round(v * unit) / unit, v))


def _sketches(table: DataFrame, features: list[str], side: str) -> DataFrame:
    """Per feature: how many rows lack a value, and evenly spaced quantiles of the others. One pass over the table."""
    rounded = table.select(*[significant(F.col(f)).alias(f"f{i}") for i, f in enumerate(features)])
    columns = [F.col(f"f{i}") for i in range(len(features))]
    sketches = [F.struct(F.count(c).alias("n"), F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias("sketch")) for c in columns]
    wide = rounded.agg(F.count("*").alias("rows"), F.array(*sketches).alias("found"))
    ranks = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])
    found = wide.select("rows", F.posexplode("found").alias("place", "one"))
    quantiles = F.when(F.col("one.n") > 0, F.kll_sketch_get_quantile_double(F.col("one.sketch"), ranks))
    return found.select("place", (F.col("rows") - F.col("one.n")).alias(f"{side}_missing"), quantiles.alias(side))


@F.pandas_udf(DoubleType())
def _distance(before: pd.Series, after: pd.Series) -> pd.Series:
    """The largest difference between two distributions given by evenly spaced quantiles."""

    def one(a: np.ndarray | None, b: np.ndarray | None) -> float | None:
        if a is None or b is None:
            return None
        places = np.concatenate([a, b])
        share = lambda values: np.searchsorted(values, places, "right") / len(values)
        return float(np.abs(share(a) - share(b)).max())

    return pd.Series([one(a, b) for a, b in zip(before, after)], dtype=object)


def feature_drift(train: DataFrame, exam: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: ``feature, train_missing, exam_missing, ks``.

    ``ks`` is the Kolmogorov-Smirnov distance of the present values, rounded to six
    significant digits, and within 0.01 of the exact one; NULL if either table has none. Each table
    is read once and only one sketch per feature and task is shuffled.
    """
    both = _sketches(train, features, "train").join(_sketches(exam, features, "exam"), "place")
    name = F.element_at(F.array(*map(F.lit, features)), F.col("place") + 1)
    return both.select(name.alias("feature"), "train_missing", "exam_missing", _distance("train", "exam").alias("ks"))
