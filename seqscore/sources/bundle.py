"""Model bundles: ensemble members, optional calibrator and the ordered feature list.

A bundle is a directory on any Hadoop-compatible file system:

* ``manifest/`` - one JSON line: cohort, feature names in model order, member
  count, whether a calibrator is present;
* ``member_{i}/`` - Spark ML model directories, of any classifiers that give probabilities;
* ``calibrator/`` - an isotonic model, when fitted.

Every part except the members may be absent when loading: without a feature
list the scorer uses all numeric non-key columns, without a calibrator it
scores uncalibrated.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from seqscore.sources.tables import path_exists


@dataclass
class Bundle:
    cohort: str
    members: list = field(default_factory=list)
    calibrator: IsotonicRegressionModel | None = None
    features: list[str] | None = None


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write a bundle to ``path``; fails if a part already exists there."""
    manifest = {
        "cohort": bundle.cohort,
        "features": bundle.features,
        "members": len(bundle.members),
        "calibrated": bundle.calibrator is not None,
    }
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/manifest"
    )
    for i, m in enumerate(bundle.members):
        m.write().save(f"{path}/member_{i}")
    if bundle.calibrator is not None:
        bundle.calibrator.write().save(f"{path}/calibrator")


def load_member(spark: SparkSession, path: str) -> ProbabilisticClassificationModel:
    """A saved classifier, of the class that its own metadata names."""
    member = DefaultParamsReader.loadParamsInstance(path, spark)
    if not isinstance(member, ProbabilisticClassificationModel):
        raise TypeError(f"{path} holds a {type(member).__name__}, which gives no probabilities")
    return member


def load_bundle(spark: SparkSession, path: str, cohort: str | None = None) -> Bundle | None:
    """Load a bundle; None when ``path`` holds no members."""
    if not path_exists(spark, path):
        return None
    manifest: dict = {}
    if path_exists(spark, f"{path}/manifest"):
        manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
    members = []
    i = 0
    while path_exists(spark, f"{path}/member_{i}"):
        members.append(load_member(spark, f"{path}/member_{i}"))
        i += 1
    if not members:
        return None
    calibrator = None
    if path_exists(spark, f"{path}/calibrator"):
        calibrator = IsotonicRegressionModel.load(f"{path}/calibrator")
    return Bundle(
        cohort=manifest.get("cohort", cohort or ""),
        members=members,
        calibrator=calibrator,
        features=manifest.get("features"),
    )
