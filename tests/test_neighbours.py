"""Neighbours in many dimensions against brute force, and the laws of synthetic rows made from them."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from seqscore.operators import sampling
from seqscore.operators.neighbours import nearest_rows


def made_up_vectors(count, dims=100):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 50, (6, dims))
    rows = centres[rng.integers(0, 6, count)] + rng.normal(0, 1, (count, dims)) * rng.choice([0.1, 1, 20], (count, 1))
    rows[: count // 10] = rows[0]  # one vector that many rows share
    rows[-1] *= 1e6
    return rows


def test_neighbours_match_brute_force_at_100_dimensions(spark):
    rows = made_up_vectors(400)
    points = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, vector array<double>")
    found = nearest_rows(points, points.where("id % 3 = 0"), 5, block_rows=40).collect()
    by_id = {}
    for r in found:
        by_id.setdefault(r["id"], {})[r["slot"]] = np.linalg.norm(rows[r["id"]] - r["vector"])
    assert set(by_id) == set(range(0, 400, 3))
    for i, slots in by_id.items():
        expected = np.sort(np.linalg.norm(np.delete(rows, i, axis=0) - rows[i], axis=1))[:5]
        assert sorted(slots) == list(range(5))
        np.testing.assert_allclose([slots[s] for s in range(5)], expected, rtol=1e-9, atol=1e-9)


def test_few_and_no_points(spark):
    points = spark.createDataFrame([(1, [0.0]), (2, [1.0]), (3, [5.0])], "id long, vector array<double>")
    found = sorted(tuple(r) for r in nearest_rows(points, points, 5).collect())
    assert found == [(1, 0, [1.0]), (1, 1, [5.0]), (2, 0, [0.0]), (2, 1, [5.0]), (3, 0, [1.0]), (3, 1, [0.0])]
    assert nearest_rows(points.limit(0), points.limit(0), 5).count() == 0


def test_synthetic_rows_lie_between_near_positives(spark):
    rows = made_up_vectors(900, 30)
    table = spark.createDataFrame([(i, f"t{i}", 1.0 if i % 15 == 0 else 0.0, r.tolist()) for i, r in enumerate(rows)], "__rid long, Test_id string, label double, vector array<double>")
    made, counts = sampling.oversample_vectors(table.withColumn("features", array_to_vector("vector")))
    positives = rows[::15]
    assert counts == {"positives": 60, "negatives": 840, "synthetic": 66}
    found = made.where("__rid is null").select("Test_id", "label", vector_to_array("features").alias("v")).collect()
    assert made.count() == 966 and len({r["Test_id"] for r in found}) == 66 and all(r["label"] == 1.0 for r in found)
    assert {int(r["Test_id"].split("-")[1]) for r in found} == set(range(0, 900, 15))
    for r in found:
        x = rows[int(r["Test_id"].split("-")[1])]
        far = np.linalg.norm(positives - x, axis=1)
        near = positives[np.argsort(far)[:6]]
        gaps = [np.linalg.norm(np.array(r["v"]) - x) + np.linalg.norm(q - r["v"]) - np.linalg.norm(q - x) for q in near]
        assert min(gaps) < 1e-6 * (1 + far.max())
    again = sampling.oversample_vectors(table.withColumn("features", array_to_vector("vector")))[0]
    assert sorted(map(str, again.where("__rid is null").collect())) == sorted(map(str, made.where("__rid is null").collect()))


def test_no_synthetic_rows_where_positives_suffice(spark):
    table = spark.createDataFrame([(i, f"t{i}", float(i % 2), [float(i)]) for i in range(20)], "__rid long, Test_id string, label double, vector array<double>")
    made, counts = sampling.oversample_vectors(table.withColumn("features", array_to_vector("vector")))
    assert counts["synthetic"] == 0 and made.count() == 20
