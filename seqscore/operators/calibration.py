"""Isotonic calibration of scores against observed label rates.

Fitting uses Spark ML's :class:`~pyspark.ml.regression.IsotonicRegression`
(pool-adjacent-violators per range partition, then a final pass over the
pooled blocks). Rows are first reduced to one weighted point per distinct
score, so the fit's input grows with the number of distinct scores, not rows;
``decimals`` optionally rounds scores first to bound it further.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_points(df: DataFrame, score: str = "p", label: str = "y", decimals: int | None = None) -> DataFrame:
    """One row per distinct score: ``p``, ``rows``, ``rate`` (mean label)."""
    p = F.col(score).cast("double")
    if decimals is not None:
        p = F.round(p, decimals)
    return (
        df.filter(F.col(score).isNotNull())
        .groupBy(p.alias("p"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(F.col(label).cast("double")).alias("rate"))
    )


def fit_isotonic(df: DataFrame, score: str = "p", label: str = "y", decimals: int | None = None) -> IsotonicRegressionModel:
    """Fit the non-decreasing least-squares map from score to label, each row weighing 1."""
    pts = score_points(df, score, label, decimals).withColumn("w", F.col("rows").cast("double"))
    iso = IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="w", predictionCol="fitted", isotonic=True)
    return iso.fit(pts)


def isotonic_table(df: DataFrame, score: str = "p", label: str = "y", decimals: int | None = None) -> DataFrame:
    """``p``, ``rows`` and ``fitted`` for every distinct score of ``df``."""
    model = fit_isotonic(df, score, label, decimals)
    pts = score_points(df, score, label, decimals)
    return model.transform(pts).select("p", "rows", "fitted")


def apply_calibration(df: DataFrame, model: IsotonicRegressionModel | None, score: str, output: str) -> DataFrame:
    """Map ``score`` through the fitted knots, clipped to [0, 1]; NULL stays NULL.

    Between knots the map interpolates linearly, outside them it is flat. With
    no model the score passes through, clipped.
    """
    if model is None:
        return df.withColumn(output, F.least(F.greatest(F.col(score), F.lit(0.0)), F.lit(1.0)))
    tmp = "__cal_in"
    staged = df.withColumn(tmp, F.coalesce(F.col(score).cast("double"), F.lit(0.0)))
    m = model.copy().setFeaturesCol(tmp).setPredictionCol("__cal_out")
    out = m.transform(staged)
    clipped = F.least(F.greatest(F.col("__cal_out"), F.lit(0.0)), F.lit(1.0))
    return out.withColumn(output, F.when(F.col(score).isNotNull(), clipped)).drop(tmp, "__cal_out")
