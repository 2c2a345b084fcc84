"""Boosted trees, staged margins, early stopping, out-of-fold training and bundles, on small built data."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from seqscore.operators import metrics, models
from seqscore.operators.calibration import fit_isotonic
from seqscore.plans import scoring, training
from seqscore.sources.bundle import Bundle, load_bundle, save_bundle
from seqscore.sources.tables import DETAIL_SCHEMAS

SMALL = models.BoostParams(max_rounds=24, patience=4, first_rounds=8, max_depth=3, min_instances=5, selection_rounds=5)


def _planted(spark, n=600, seed=1):
    """Rows whose label follows the first feature; the other two are noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rnd.gauss(0, 1) for _ in range(3)]
        y = 1 if rnd.random() < 1 / (1 + math.exp(-3 * x[0] + 2)) else 0
        rows.append((f"id{i:04d}", float(y), x))
    df = spark.createDataFrame(rows, "Test_id string, label double, x array<double>")
    return df.select("Test_id", "label", array_to_vector("x").alias("features"))


def test_patience_rule():
    aucs = [(1, 0.6), (2, 0.7), (3, 0.7), (4, 0.65), (5, 0.69), (6, 0.71), (7, 0.7), (8, 0.7), (9, 0.7)]
    assert models.patience_rounds(aucs, 3) == (2, 5)
    assert models.patience_rounds(aucs, 4) == (6, None)
    assert models.patience_rounds(aucs + [(10, 0.7)], 4) == (6, 10)
    assert models.patience_rounds(aucs[:4], 3) == (2, None)


def test_first_rounds_are_the_fit_to_so_many_rounds(spark):
    df = _planted(spark)
    cut = models.first_rounds(models.fit_boosted_trees(df, SMALL, 6), 3)
    short = models.fit_boosted_trees(df, SMALL, 3)
    a, b = ({r["Test_id"]: r["p"] for r in models.positive_probability(m, df, "p").collect()} for m in (cut, short))
    assert max(abs(a[k] - b[k]) for k in a) < 1e-12
    assert sum(v for _, v in models.importances(cut, ["f1", "f2", "f3"])) == pytest.approx(1)


def test_early_stopping_laws_and_signal(spark):
    df = _planted(spark)
    train, val = df.filter(F.col("Test_id") < "id0450"), df.filter(F.col("Test_id") >= "id0450")
    fit = models.fit_with_early_stopping(train, val, SMALL)
    rounds = [r for r, _ in fit.history]
    assert rounds == list(range(1, len(rounds) + 1))
    best = max(a for _, a in fit.history)
    assert fit.best_round == min(r for r, a in fit.history if a == best)
    assert rounds[-1] == fit.best_round + SMALL.patience or rounds[-1] == SMALL.max_rounds
    assert len(fit.model.trees) == fit.best_round
    scored = models.positive_probability(fit.model, val, "p")
    auc = metrics.roc_auc(scored, "p", "label").first()["auc"]
    assert auc >= 0.65
    assert scored.filter((F.col("p") < 0) | (F.col("p") > 1)).count() == 0


def test_out_of_fold_rows_are_scored_by_models_that_did_not_see_them(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(500):
        a, b, c = rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.random()
        y = 1 if rnd.random() < 1 / (1 + math.exp(-3 * a + 2)) else 0
        rows.append((f"s{i:04d}", y, a, b, c, a * 0.5 + rnd.gauss(0, 1)))
    feats = spark.createDataFrame(rows, "Test_id string, Label int, f1 double, f2 double, f3 double, f4 double")
    config = training.TrainingConfig(folds=3, params={"A": SMALL}, parallelism=3)
    res = training.train_cohort(spark, feats, "A", config)
    oof = res.oof.collect()
    assert len(oof) == 500 and len({r["__rid"] for r in oof}) == 500
    assert all(0.0 <= r["score"] <= 1.0 for r in oof)
    oof_auc = metrics.roc_auc(res.oof, "score", "label").first()["auc"]
    assert oof_auc >= 0.65
    stages = {r["stage"] for r in res.stage_metrics.collect()}
    assert stages == {"fold_1", "fold_2", "fold_3", "oof", "ensemble", "calibrated"}
    assert len(res.bundle.members) == 3 and res.bundle.features


def test_bundle_roundtrip_and_partial_bundles(spark, tmp_path):
    df = _planted(spark, n=300)
    m = models.fit_boosted_trees(df, SMALL, 4)
    scored = models.positive_probability(m, df, "score")
    cal = fit_isotonic(scored, "score", "label")
    names = ["f1", "f2", "f3"]
    bundle = Bundle(cohort="X", members=[m], calibrator=cal, features=names)
    from pyspark.ml.functions import vector_to_array

    table = df.select("Test_id", vector_to_array("features").alias("x")).select(
        "Test_id", *[F.col("x")[i].alias(n) for i, n in enumerate(names)]
    )

    def scores(b):
        vec = scoring.tables.feature_vectors(table, b.features or names, carry=["Test_id"])
        out = models.ensemble_probability(b.members, vec, "raw")
        return {r["Test_id"]: r["raw"] for r in out.collect()}

    path = str(tmp_path / "bundle")
    save_bundle(spark, bundle, path)
    loaded = load_bundle(spark, path)
    assert loaded.features == names and loaded.calibrator is not None and len(loaded.members) == 1
    before, after = scores(bundle), scores(loaded)
    assert max(abs(before[k] - after[k]) for k in before) <= 1e-12
    bare = str(tmp_path / "bare")
    save_bundle(spark, Bundle(cohort="X", members=[m]), bare)
    b2 = load_bundle(spark, bare)
    assert b2.calibrator is None and b2.features is None and len(b2.members) == 1
    assert load_bundle(spark, str(tmp_path / "absent")) is None


def test_staged_auc_equals_auc_of_each_prefix(spark):
    df = _planted(spark, n=400, seed=3)
    model = models.fit_boosted_trees(df, SMALL, 5)
    staged = {r["round"]: r["val_auc"] for r in models.staged_auc(model, df).collect()}
    for r in (1, 3, 5):
        scored = models.positive_probability(models.first_rounds(model, r), df, "p")
        assert staged[r] == pytest.approx(metrics.roc_auc(scored, "p", "label").first()["auc"], abs=1e-9)


def test_copies_of_a_sitting_share_a_fold_whatever_the_session(spark):
    rows = [(f"s{i % 180}", int(i % 180 < 30)) for i in range(200)]
    df = spark.createDataFrame(rows, "Test_id string, Label int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for n in ("8", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            found.append({(r["Test_id"], r["fold"]) for r in training.with_folds(df, training.TrainingConfig(), "Label").collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and len(found[0]) == 180


def test_a_bundle_of_different_classifiers_scores_alike_after_loading(spark, tmp_path):
    members = models.fit_different_classifiers(_planted(spark, n=400, seed=5), SMALL)
    names = ["Age_num", "A1_rt_mean", "A4_acc_rate"]
    save_bundle(spark, Bundle(cohort="A", members=members, features=names), str(tmp_path / "mixed"))
    loaded = load_bundle(spark, str(tmp_path / "mixed"))
    assert len({type(m) for m in loaded.members}) == 3 and [type(m) for m in loaded.members] == [type(m) for m in members]
    rows = [{"Test_id": f"t{i}", "Age": f"{20 + i % 50}a", "A1_4": f"{300 + 9 * i},{500 + i}", "A4_3": "1,0,1"} for i in range(40)]
    details = spark.createDataFrame([{f.name: r.get(f.name) for f in DETAIL_SCHEMAS["A"].fields} for r in rows], DETAIL_SCHEMAS["A"])
    before, after = ({r["Test_id"]: r for r in scoring.member_scores(details, "A", Bundle("A", m, None, names)).collect()} for m in (members, loaded.members))
    assert len(before) == 40
    for key, row in before.items():
        assert len(row["members"]) == 3 and all(0 <= m <= 1 for m in row["members"])
        assert abs(row["score"] - sum(row["members"]) / 3) < 1e-12
        assert max(abs(a - b) for a, b in zip(row["members"], after[key]["members"])) < 1e-12


def test_resumed_boosting_keeps_its_trees_and_learns_like_one_fit(spark):
    df, val = _planted(spark, n=800, seed=6), _planted(spark, n=800, seed=7)
    slow = replace(SMALL, step_size=0.1)
    short, whole = models.fit_boosted_trees(df, slow, 4), models.fit_boosted_trees(df, slow, 12)
    resumed = models.resume_boosting(short, df, slow, 8)
    assert resumed.getNumTrees == 12 and resumed.treeWeights == whole.treeWeights
    assert [t.toDebugString.split("\n")[1:] for t in resumed.trees[:4]] == [t.toDebugString.split("\n")[1:] for t in short.trees]
    loss = lambda m: models.positive_probability(m, df, "p").agg(F.avg(-F.log(F.when(F.col("label") == 1, F.col("p")).otherwise(1 - F.col("p"))))).first()[0]
    plain = replace(slow, pos_weight=1.0, subsample=1.0, feature_subset="all")
    start = models.fit_boosted_trees(df, plain, 4)
    exact, added = models.fit_boosted_trees(df, plain, 12), models.resume_boosting(start, df, plain, 8)
    assert loss(added) < loss(start) and loss(added) == pytest.approx(loss(exact), rel=1e-3)
    found, single = ({r["round"]: r["val_auc"] for r in models.staged_auc(m, val).collect()} for m in (resumed, whole))
    assert all(abs(found[r] - single[r]) < 1e-9 for r in range(1, 5)) and all(abs(found[r] - single[r]) < 0.05 for r in found)


def test_more_rounds_are_added_without_fitting_the_earlier_ones_again(spark, monkeypatch):
    df, fitted, fit = _planted(spark, n=900, seed=8), [], models.fit_boosted_trees
    monkeypatch.setattr(models, "fit_boosted_trees", lambda train, params, rounds, *rest: fitted.append(rounds) or fit(train, params, rounds, *rest))
    params = replace(SMALL, step_size=0.05, max_rounds=40, patience=12)
    found = models.fit_with_early_stopping(df.filter(F.col("Test_id") < "id0600"), df.filter(F.col("Test_id") >= "id0600"), params)
    assert len(found.history) > params.first_rounds and sum(fitted) <= len(found.history)


def test_trees_added_in_parts_are_those_added_at_once(spark):
    df = _planted(spark, n=500, seed=9)
    start = models.fit_boosted_trees(df, SMALL, 1)
    with models.Boosting(start, df, SMALL) as parts, models.Boosting(start, df, SMALL) as whole:
        parts.add(7)
        a, b = parts.add(13), whole.add(20)
    assert a.getNumTrees == 21 and a.toDebugString.split("\n")[1:] == b.toDebugString.split("\n")[1:]


def test_fits_side_by_side_are_those_made_alone_in_the_jobs_of_the_longest(spark, monkeypatch):
    df = _planted(spark, n=900, seed=10)
    early = F.col("Test_id") < "id0450"
    sides, jobs, sums = [(df.filter(early), df.filter(~early)), (df.filter(~early), df.filter(early))], [], models.SideBySide._sums
    alone = [models.fit_with_early_stopping(*side, SMALL) for side in sides]
    monkeypatch.setattr(models.SideBySide, "_sums", lambda *args: jobs.append(1) or sums(*args))
    together = models.fit_side_by_side(sides, SMALL)
    assert len(jobs) <= SMALL.max_depth * SMALL.max_rounds
    for a, b in zip(together, alone):
        assert a.best_round == b.best_round and dict(a.history) == pytest.approx(dict(b.history))
        assert a.model.toDebugString.split("\n")[1:] == b.model.toDebugString.split("\n")[1:]


def test_validation_shuffles_packed_margins_not_rows_times_rounds(spark):
    df = _planted(spark, n=2000, seed=11).repartition(2)
    model = models.fit_boosted_trees(df, SMALL, 12)
    margins = models.staged_margins(model, df)
    labels = margins.groupBy("round").agg(F.sum(F.length("margins") / 8).alias("n")).collect()
    assert len(labels) == 12 and margins.count() < 12 * 100 < sum(r["n"] for r in labels)
