"""Drift between two tables against exact distributions."""

from __future__ import annotations

import math
import random

import numpy as np

from seqscore.operators import drift, tables
from seqscore.plans import cohort_reports
from seqscore.sources.tables import read_table
from seqscore.operators.features import features_b


def exact(before, after):
    """Missing counts and the exact distance of values rounded to six significant digits."""
    present = [[float(f"{v:.5e}") for v in side if v is not None and math.isfinite(v)] for side in (before, after)]
    a, b = map(np.sort, map(np.array, present))
    missing = [len(side) - len(p) for side, p in zip((before, after), present)]
    if not len(a) or not len(b):
        return *missing, None
    places = np.concatenate([a, b])
    share = lambda values: np.searchsorted(values, places, "right") / len(values)
    return *missing, float(np.abs(share(a) - share(b)).max())


def close(found, before, after):
    train_missing, exam_missing, ks = exact(before, after)
    assert (found["train_missing"], found["exam_missing"]) == (train_missing, exam_missing)
    assert (found["ks"] is None) == (ks is None) and (ks is None or abs(found["ks"] - ks) <= 0.01)


def test_drift_matches_exact_distributions(spark):
    rnd = random.Random(2)
    make = {
        "same": lambda side: rnd.gauss(0, 1),
        "moved": lambda side: rnd.gauss(side, 1),
        "atoms": lambda side: rnd.choice([0, 0, 1, 1, 2] if side else [0, 1, 2]),
        "constant": lambda side: 0.1 + 0.2,
        "holes": lambda side: rnd.choice([None, float("nan"), float("inf"), 1e-300, -5.0]),
        "empty": lambda side: None if side else 1.0,
    }
    sides = [[{name: f(side) for name, f in make.items()} for _ in range(30000)] for side in (0, 1)]
    schema = ", ".join(f"{name} double" for name in make)
    frames = [spark.createDataFrame([tuple(None if v is None else float(v) for v in r.values()) for r in rows], schema) for rows in sides]
    found = {r["feature"]: r for r in drift.feature_drift(*frames, list(make)).collect()}
    for name in make:
        close(found[name], *[[r[name] for r in rows] for rows in sides])
    assert found["constant"]["ks"] == 0


def test_report_on_odd_rows(spark, odd):
    found = cohort_reports.feature_drift(spark, odd).collect()
    assert len(found) == 336 and len({(r["cohort"], r["feature"]) for r in found}) == 336
    train, exam = (features_b(read_table(spark, odd, name)) for name in ("train_b", "exam_b"))
    names = tables.numeric_feature_columns(train)
    values = [table.select(names).toPandas().astype(float) for table in (train, exam)]
    for r in found:
        if r["cohort"] == "B":
            close(r, *[v[r["feature"]].tolist() for v in values])
