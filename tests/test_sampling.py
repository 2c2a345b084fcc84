"""Oversampling: the row count law, exact neighbours against brute force, and the interpolation law."""

from __future__ import annotations

import math
import random

from seqscore.operators import sampling


def _rows():
    rnd = random.Random(9)
    rows = []
    for i in range(60):
        rows.append((f"p{i}", rnd.randint(0, 30) * 10.0, rnd.randint(0, 10) * 1.0, rnd.random(), 1))
    # Repeated positive vectors: one vector held by many rows, as a placeholder driver would.
    rows += [(f"dup{i}", 100.0, 5.0, 0.5, 1) for i in range(12)]
    rows += [(f"n{i}", rnd.random() * 300, rnd.random() * 10, rnd.random(), 0) for i in range(700)]
    rows.append(("null_features", None, None, None, 1))
    return rows


def _brute_neighbours(points, k):
    """For each distinct vector, the sorted distances of its k nearest other rows."""
    out = {}
    for v, copies in points.items():
        d = [0.0] * (copies - 1)
        for w, m in points.items():
            if w != v:
                d += [math.dist(v, w)] * m
        out[v] = sorted(d)[:k]
    return out


def test_far_outliers_do_not_stretch_the_first_cells():
    # The bulk is 100 x 100 x 1: 32 x 32 cells hold it, whatever the widest span.
    assert sampling.first_width([100.0, 100.0, 1.0], 1000, 1e6) == 100 / 32
    assert sampling.first_width([0.0, 0.0], 1000, 7.0) == 7.0


def test_exact_neighbours(spark):
    far = [("far", 1e5, 5.0, 0.5, 1), ("farther", -2e6, 0.0, 0.0, 1)]
    rows = [r for r in _rows() if r[4] == 1] + far
    vecs: dict = {}
    for _, a, b, c, _ in rows:
        key = (a or 0.0, b or 0.0, c or 0.0)
        vecs[key] = vecs.get(key, 0) + 1
    df = spark.createDataFrame([(hash(v), *v, m) for v, m in vecs.items()], "vid long, f1 double, f2 double, f3 double, copies long")
    k = 5
    got = sampling.nearest_neighbours(df, ["f1", "f2", "f3"], k).collect()
    by_vid: dict = {}
    for r in got:
        by_vid.setdefault(r["vid"], []).append((r["slot"], (r["q_f1"], r["q_f2"], r["q_f3"])))
    want = _brute_neighbours(vecs, k)
    for v in vecs:
        slots = sorted(by_vid[hash(v)])
        assert [s for s, _ in slots] == list(range(k))
        dists = sorted(math.dist(v, q) for _, q in slots)
        assert all(abs(a - b) < 1e-9 for a, b in zip(dists, want[v])), (v, dists, want[v])


def test_each_search_pairs_points_once(spark, monkeypatch):
    plans = []

    def cut(df, keep=sampling.cut_lineage):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df)

    monkeypatch.setattr(sampling, "cut_lineage", cut)
    rows = [(i, float(i * i), 0.0, 1) for i in range(40)]
    sampling.nearest_neighbours(spark.createDataFrame(rows, "vid long, f1 double, f2 double, copies long"), ["f1", "f2"], 3)
    # Every search stores the settled points, which look into their cells once, and then those that are left.
    assert [plan.count("Generate explode(") for plan in plans] == [1, 0] * (len(plans) // 2)


def test_neighbours_are_searched_for_drawn_vectors_only(spark, monkeypatch):
    searched = []

    def search(points, dims, k, wanted, of=sampling.nearest_neighbours):
        some, every = of(points, dims, k, wanted).collect(), of(points, dims, k).collect()
        vids = {r["vid"] for r in wanted.collect()}
        searched.append((len(vids), points.count()))
        assert sorted(some) == sorted(r for r in every if r["vid"] in vids)
        return of(points, dims, k, wanted)

    monkeypatch.setattr(sampling, "nearest_neighbours", search)
    df = spark.createDataFrame(_rows(), "Test_id string, f1 double, f2 double, f3 double, Label int")
    added = sampling.oversample_minority(df, ["f1", "f2", "f3"]).where("synthetic").count()
    assert [0 < some <= added < every for some, every in searched] == [True]


def test_null_and_repeated_ids_stay_and_count(spark):
    rows = _rows() + [(None, 10.0, 1.0, 0.5, 1), (None, None, 2.0, 0.5, 0), ("p1", 20.0, 1.0, 0.5, 1), ("n1", 5.0, 1.0, 0.5, 0), ("n1", 5.0, 1.0, 0.5, 0), ("unlabelled", 1.0, 1.0, 0.5, None)]
    df = spark.createDataFrame(rows, "Test_id string, f1 double, f2 double, f3 double, Label int")
    res = sampling.oversample_minority(df, ["f1", "f2", "f3"]).collect()
    kept = sorted((str(r["Test_id"]), str(r["Label"])) for r in res if not r["synthetic"])
    assert kept == sorted((str(r[0]), str(r[4])) for r in rows)
    positives, negatives = sum(r[4] == 1 for r in rows), sum(r[4] == 0 for r in rows)
    assert len(res) - len(rows) == math.floor(0.15 * negatives) - positives > 0
    assert sampling.oversample_minority(df.limit(0), ["f1", "f2", "f3"]).count() == 0


def test_oversample_count_and_interpolation(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "Test_id string, f1 double, f2 double, f3 double, Label int")
    out = sampling.oversample_minority(df, ["f1", "f2", "f3"], seed=42)
    res = out.collect()
    positives = sum(1 for r in rows if r[4] == 1)
    negatives = len(rows) - positives
    s = math.floor(0.15 * negatives) - positives
    assert s > 0
    synth = [r for r in res if r["synthetic"]]
    assert len(synth) == s and len(res) == len(rows) + s
    assert all(r["Test_id"] is None and r["Label"] == 1 for r in synth)
    assert sorted(r["Test_id"] for r in res if not r["synthetic"]) == sorted(r[0] for r in rows)
    pos = [(a or 0.0, b or 0.0, c or 0.0) for _, a, b, c, y in rows if y == 1]
    # Each synthetic point lies on a segment between two positive rows.
    for r in synth:
        x = (r["f1"], r["f2"], r["f3"])
        assert any(_on_segment(x, p, q) for p in set(pos) for q in set(pos)), x
    again = sorted(tuple(r) for r in sampling.oversample_minority(df.repartition(4), ["f1", "f2", "f3"], seed=42).collect() if r["synthetic"])
    assert again == sorted(tuple(r) for r in synth)


def _on_segment(x, p, q, tol=1e-7):
    d = [b - a for a, b in zip(p, q)]
    norm = sum(v * v for v in d)
    if norm == 0:
        return all(abs(a - b) < tol for a, b in zip(x, p))
    u = sum((xi - pi) * di for xi, pi, di in zip(x, p, d)) / norm
    return -tol <= u <= 1 + tol and all(abs(pi + u * di - xi) < 1e-6 for xi, pi, di in zip(x, p, d))


def test_no_rows_added_when_minority_is_large_enough(spark):
    rows = [(f"p{i}", float(i), 0.0, 0.0, 1) for i in range(30)] + [(f"n{i}", float(i), 1.0, 0.0, 0) for i in range(100)]
    df = spark.createDataFrame(rows, "Test_id string, f1 double, f2 double, f3 double, Label int")
    assert sampling.oversample_minority(df, ["f1", "f2", "f3"]).filter("synthetic").count() == 0


def test_oversample_report_count_law_on_the_tables(spark, sf001):
    from seqscore.plans.model_reports import oversample_minority as report

    out = report(spark, sf001)
    counts = out.groupBy("synthetic", "Label").count().collect()
    original_pos = sum(r["count"] for r in counts if not r["synthetic"] and r["Label"] == 1)
    original_neg = sum(r["count"] for r in counts if not r["synthetic"] and r["Label"] == 0)
    synthetic = sum(r["count"] for r in counts if r["synthetic"])
    expected = max(0, math.floor(0.15 * original_neg) - original_pos)
    if original_pos <= sampling.neighbour_count(original_pos):
        expected = 0
    assert synthetic == expected
    assert out.filter("synthetic AND (Test_id IS NOT NULL OR Label <> 1)").count() == 0
