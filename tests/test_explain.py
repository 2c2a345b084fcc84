"""Reasons of scores against the definition of Shapley values, and folds of whole drivers."""

from __future__ import annotations

import math

import pytest
from seqscore.plans import training


def worth(nodes, weight, x, known, at=0):
    """Expected log-odds of one tree when only the ``known`` features are."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return 2 * weight * node["prediction"]
    sides = node["leftChild"], node["rightChild"]
    feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
    if feature in known:
        return worth(nodes, weight, x, known, sides[int(x[feature] > threshold)])
    reached = [nodes[s]["impurityStats"][0] for s in sides]
    return sum(r * worth(nodes, weight, x, known, s) for r, s in zip(reached, sides)) / sum(reached)


def test_training_features_keep_ids_without_details_and_repeated_rows(spark):
    from seqscore.sources.tables import DETAIL_SCHEMAS

    details = [{f.name: {"Test_id": i, "A1_4": v}.get(f.name) for f in DETAIL_SCHEMAS["A"].fields} for i, v in (("a", "300,500"), ("a", "700"), ("z", "100"))]
    roster = spark.createDataFrame([("a", "A", 1), ("b", "A", 0), ("b", "A", 0), ("c", "B", 0)], "Test_id string, Test string, Label int")
    found = training.labelled_features(roster, spark.createDataFrame(details, DETAIL_SCHEMAS["A"]), "A")
    assert sorted((r["Test_id"], r["Label"], r["A1_rt_mean"]) for r in found.where("Test_id = 'a'").collect()) == [("a", 1, 400.0), ("a", 1, 700.0)]
    assert [(r["Label"], r["A1_rt_mean"]) for r in found.where("Test_id <> 'a'").collect()] == [(0, None), (0, None)]
