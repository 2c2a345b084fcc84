"""AUC, Brier, calibration error, combined score, calibration and selection on small built tables."""

from __future__ import annotations

import itertools
import random

import pytest

from seqscore.operators import calibration, metrics, selection

P_EX = [0.1, 0.2, 0.35, 0.4, 0.4, 0.8]
Y_EX = [0, 0, 1, 0, 1, 1]


def _scores(spark, ps, ys, groups=None):
    rows = [(p, y, g) for p, y, g in zip(ps, ys, groups or [0] * len(ps))]
    return spark.createDataFrame(rows, "p double, y int, g int")


def _brute_auc(ps, ys):
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_metrics_on_the_worked_example(spark):
    df = _scores(spark, P_EX, Y_EX)
    auc = metrics.roc_auc(df).first()
    assert auc["positives"] == 3 and auc["negatives"] == 3
    assert auc["auc"] == pytest.approx(0.833333, abs=1e-6)
    assert metrics.brier_score(df).first()["brier"] == pytest.approx(0.172083, abs=1e-6)
    c = metrics.combined_score(df).first()
    assert (c["auc"], c["brier"], c["ece"], c["combined"]) == pytest.approx((0.833333, 0.172083, 0.225, 0.182604), abs=1e-6)
    assert metrics.calibration_error(df).first()["ece"] == pytest.approx(0.225, abs=1e-9)


def test_ece_bins_compare_against_double_edges(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, 0.3, 0.5, 0.6, 0.7, 1.0]], "p double")
    got = [r[0] for r in df.select(metrics.ece_bin(df["p"])).collect()]
    assert got == [0, 2, 5, 5, 6, 9]


def test_auc_matches_brute_force_with_ties_and_groups(spark):
    rnd = random.Random(7)
    ps = [rnd.choice([0.0, 0.1, 0.25, 0.5, 0.5, 0.9, 1.0]) for _ in range(300)]
    ys = [1 if rnd.random() < 0.3 + 0.5 * p else 0 for p in ps]
    gs = [i % 3 for i in range(300)]
    df = _scores(spark, ps, ys, gs)
    got = {r["g"]: r["auc"] for r in metrics.roc_auc(df, groups=["g"], partitions=4).collect()}
    for g in range(3):
        sel = [(p, y) for p, y, h in zip(ps, ys, gs) if h == g]
        assert got[g] == pytest.approx(_brute_auc(*zip(*sel)), abs=1e-12)
    one_class = _scores(spark, [0.1, 0.2], [1, 1])
    assert metrics.roc_auc(one_class).first()["auc"] is None
    assert tuple(metrics.roc_auc(one_class.limit(0)).first()) == (0, 0, None)


def test_binned_auc_within_its_bound(spark):
    rnd = random.Random(3)
    ps = [round(rnd.random(), 4) for _ in range(400)]
    ys = [1 if rnd.random() < p else 0 for p in ps]
    df = _scores(spark, ps, ys)
    exact = _brute_auc(ps, ys)
    approx = metrics.binned_auc(df, bins=1000).first()["auc"]
    pos = [p for p, y in zip(ps, ys) if y == 1]
    neg = [p for p, y in zip(ps, ys) if y == 0]
    same_bin = sum(1 for a, b in itertools.product(pos, neg) if int(a * 1000) == int(b * 1000))
    assert abs(approx - exact) <= 0.5 * same_bin / (len(pos) * len(neg)) + 1e-12


def _pav(points):
    """Weighted pool-adjacent-violators on (x, y, w); equal x share one value. Returns fitted value per x."""
    pooled: dict = {}
    for x, y, w in points:
        s, t = pooled.get(x, (0.0, 0.0))
        pooled[x] = (s + y * w, t + w)
    blocks = []
    for x, (sy, w) in sorted(pooled.items()):
        y = sy / w
        blocks.append([y * w, w, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, w2, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += w2
            blocks[-1][2] += xs
    return {x: s / w for s, w, xs in blocks for x in xs}


def test_isotonic_fit_and_apply(spark):
    df = _scores(spark, P_EX, Y_EX)
    fitted = {r["p"]: r["fitted"] for r in calibration.isotonic_table(df).collect()}
    assert fitted == pytest.approx({0.1: 0.0, 0.2: 0.0, 0.35: 2 / 3, 0.4: 2 / 3, 0.8: 1.0})
    model = calibration.fit_isotonic(df)
    probe = spark.createDataFrame([(x,) for x in [0.0, 0.275, 0.4, 0.6, 1.0, None]], "p double")
    got = [r["cal"] for r in calibration.apply_calibration(probe, model, "p", "cal").orderBy("p").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([0.0, 1 / 3, 2 / 3, 5 / 6, 1.0])


def test_isotonic_matches_pav_on_random_scores(spark):
    rnd = random.Random(11)
    ps = [rnd.choice([i / 20 for i in range(21)]) for _ in range(500)]
    ys = [1 if rnd.random() < p * p else 0 for p in ps]
    df = _scores(spark, ps, ys).repartition(5)
    got = {r["p"]: r["fitted"] for r in calibration.isotonic_table(df).collect()}
    want = _pav([(p, y, 1.0) for p, y in zip(ps, ys)])
    for p, v in want.items():
        assert got[p] == pytest.approx(v, abs=1e-12)
    vals = [got[p] for p in sorted(got)]
    assert all(a <= b + 1e-15 for a, b in zip(vals, vals[1:]))


def test_prune_correlated_walks_in_order(spark):
    # b follows a, c follows b, but a and c are not close; d is constant.
    rows = []
    rnd = random.Random(5)
    for i in range(200):
        a = rnd.gauss(0, 1)
        b = a + rnd.gauss(0, 0.25)
        c = b + rnd.gauss(0, 0.25)
        rows.append((a, b, c, 1.0))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    import numpy as np

    m = np.corrcoef(np.array(rows)[:, :3].T)
    assert m[0, 1] > 0.95 and m[1, 2] > 0.95 and m[0, 2] < 0.95
    kept = {r["feature"]: r["kept"] for r in selection.prune_correlated(df, ["a", "b", "c", "d"]).collect()}
    assert kept == {"a": True, "b": False, "c": False, "d": True}


def test_stratified_folds_are_balanced_and_seeded(spark):
    rows = [(f"id{i:05d}", 1 if i % 9 == 0 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "Test_id string, Label int")
    a = selection.stratified_folds(df, k=5, seed=42)
    counts = a.groupBy("Label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in counts if r["Label"] == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    again = selection.stratified_folds(df.repartition(3), k=5, seed=42)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, again.collect()))
    assert a.count() == 1003


def _brute_selection(imps, share=0.92):
    p = len(imps)
    need = max(25, int(0.3 * p))
    total = sum(v for _, v in imps)
    mean = total / p
    order = sorted(imps, key=lambda t: (-t[1], t[0]))
    out, cum = {}, 0.0
    for rank, (f, v) in enumerate(order, 1):
        cum += v
        out[f] = cum / total <= share or rank <= need or v > mean / 2
    return out


def test_select_by_importance_matches_the_rule(spark):
    rnd = random.Random(2)
    imps = [(f"f{i:03d}", rnd.random() ** 4) for i in range(120)] + [("tie_a", 0.5), ("tie_b", 0.5)]
    df = spark.createDataFrame(imps, "feature string, importance double")
    got = {r["feature"]: r["kept"] for r in selection.select_by_importance(df).collect()}
    assert got == _brute_selection(imps)


def test_top_k_folds_ties_go_to_the_earlier_fold(spark):
    rows = [("A", 1, 0.3), ("A", 2, 0.1), ("A", 3, 0.3), ("A", 4, 0.2), ("A", 5, 0.3), ("B", 1, 0.5)]
    df = spark.createDataFrame(rows, "cohort string, fold int, combined double")
    got = [(r["cohort"], r["rank"], r["fold"]) for r in selection.top_k_folds(df, 3, groups=["cohort"]).orderBy("cohort", "rank").collect()]
    assert got == [("A", 1, 2), ("A", 2, 4), ("A", 3, 1), ("B", 1, 1)]


def test_label_balance_lists_every_cohort(spark):
    rows = [("a", "A", 1), ("b", "A", 0), ("c", "C", 1), ("d", None, 0)]
    df = spark.createDataFrame(rows, "Test_id string, Test string, Label int")
    got = {r["cohort"]: (r["rows"], r["positives"], r["positive_rate"]) for r in metrics.label_balance(df).collect()}
    assert got == {"A": (2, 1, 0.5), "B": (0, 0, None), "all": (4, 2, 0.5)}
