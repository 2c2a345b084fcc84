"""The scoring job end to end on a small built roster, detail tables and a quickly trained bundle."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from seqscore.operators import models, tables
from seqscore.operators.features import features_a
from seqscore.operators.profiles import A_SEQUENCE_COLUMNS
from seqscore.operators.tables import ValidationError
from seqscore.plans import scoring
from seqscore.sources.bundle import Bundle
from seqscore.sources.tables import DETAIL_SCHEMAS

SMALL = models.BoostParams(max_rounds=6, patience=2, first_rounds=3, max_depth=2, min_instances=2)


def _cell(rnd, n, lo, hi):
    return ",".join(str(rnd.randint(lo, hi)) for _ in range(n))


def _detail_row(i, rnd):
    row = {"Test_id": f"T{i:03d}", "PrimaryKey": f"d{i % 7}", "Age": rnd.choice(["30a", "40b", "50a", None]), "TestDate": 202001 + i % 12}
    for c in A_SEQUENCE_COLUMNS:
        if c.endswith(("_4", "_5", "_7")) and c not in ("A3_5", "A4_4"):
            row[c] = _cell(rnd, 20, 300, 900)
        elif c in ("A1_3", "A2_3", "A3_6", "A4_3", "A4_4", "A5_2", "A5_3"):
            row[c] = _cell(rnd, 20, 0, 1)
        else:
            row[c] = _cell(rnd, 20, 1, 3)
    return row


@pytest.fixture(scope="module")
def built(spark):
    rnd = random.Random(8)
    rows = [_detail_row(i, rnd) for i in range(80)]
    details = spark.createDataFrame(rows, DETAIL_SCHEMAS["A"])
    feats = features_a(details)
    names = ["A1_rt_mean", "A4_acc_rate", "A_risk_score", "Age_num"]
    labels = details.select("Test_id", (F.xxhash64("Test_id") % 2 == 0).cast("double").alias("label"))
    train = tables.feature_vectors(feats, names, carry=["Test_id"]).join(labels, "Test_id")
    model = models.fit_boosted_trees(train, SMALL, 3)
    bundle = Bundle(cohort="A", members=[model], calibrator=None, features=names)
    # Roster: 60 scored A ids, 2 A ids without detail rows, 3 B ids (no B bundle), in a shuffled file order.
    ids = [f"T{i:03d}" for i in range(60)] + ["T900", "T901"]
    roster_rows = [(t, "A") for t in ids] + [("B1", "B"), ("B2", "B"), ("B3", "B")]
    rnd.shuffle(roster_rows)
    roster = spark.createDataFrame([(t, c, 10 * k + 3) for k, (t, c) in enumerate(roster_rows)], "Test_id string, Test string, line_no long")
    b_details = spark.createDataFrame([], DETAIL_SCHEMAS["B"])
    return roster, details, b_details, bundle, roster_rows


def test_scoring_job_end_to_end(spark, built, tmp_path):
    roster, details, b_details, bundle, roster_rows = built
    out = str(tmp_path / "scores")
    res = scoring.scoring_job(spark, roster, {"A": details, "B": b_details}, {"A": bundle, "B": None}, output=out)
    scores = {r["Test_id"]: r["Label"] for r in res.scores.collect()}
    assert len(scores) == len(roster_rows)
    assert all(0.0 <= v <= 1.0 for v in scores.values())
    assert all(scores[t] == 0.0 for t in ("B1", "B2", "B3"))
    # Ids without a detail row are scored by the model on missing features, not defaulted.
    assert res.defaulted == 3
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["Test_id", "Label"]
    files = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    lines = [ln.strip().split(",")[0] for f in files for ln in open(f).read().splitlines()[1:] if ln.strip()]
    assert lines == [t for t, _ in roster_rows]
    summary = {r["cohort"]: r for r in res.summary.collect()}
    assert summary["all"]["rows"] == len(roster_rows) and summary["A"]["rows"] == 62
    again = scoring.scoring_job(spark, roster, {"A": details, "B": b_details}, {"A": bundle, "B": None})
    assert {r["Test_id"]: r["Label"] for r in again.scores.collect()} == scores


def test_scoring_job_fails_on_repeated_detail_ids(spark, built):
    roster, details, b_details, bundle, _ = built
    doubled = details.unionByName(details.filter(F.col("Test_id") == "T005"))
    with pytest.raises(ValidationError, match="T005"):
        scoring.scoring_job(spark, roster, {"A": doubled, "B": b_details}, {"A": bundle})


def test_scoring_job_fails_on_a_bad_roster(spark, built):
    roster, details, b_details, bundle, _ = built
    bad = roster.unionByName(spark.createDataFrame([("X1", "C", 999)], roster.schema))
    with pytest.raises(ValidationError):
        scoring.scoring_job(spark, bad, {"A": details, "B": b_details}, {"A": bundle})


def test_reordered_csv_files_score_like_tables(spark, built, tmp_path):
    roster, details, b_details, bundle, roster_rows = built
    expected = {r["Test_id"]: r["Label"] for r in scoring.scoring_job(spark, roster, {"A": details, "B": b_details}, {"A": bundle}).scores.collect()}
    (tmp_path / "roster.csv").write_text("Test,Test_id\n" + "".join(f"{c},{t}\n" for t, c in roster_rows))
    details.select(*details.columns[::-1]).write.option("header", True).option("escape", '"').csv(str(tmp_path / "a"))
    found = scoring.score_files(spark, str(tmp_path / "roster.csv"), {"A": str(tmp_path / "a"), "B": str(tmp_path / "absent")}, {"A": bundle}, fmt="csv")
    rows = found.orderBy("position").collect()
    assert [(r["position"], r["Test_id"]) for r in rows] == [(i + 1, t) for i, (t, _) in enumerate(roster_rows)]
    assert all(abs(r["Label"] - expected[r["Test_id"]]) <= 1e-12 for r in rows)


def test_scoring_shuffles_no_packed_cells(spark, built, capsys):
    _, details, _, bundle, _ = built
    scoring.score_rows(details, "A", bundle, ["Test_id"]).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Exchange" not in plan


def test_without_detail_rows_every_id_scores_zero(spark, built):
    roster, details, b_details, bundle, roster_rows = built
    found = scoring.scoring_job(spark, roster, {"A": details.limit(0), "B": b_details}, {"A": bundle})
    assert found.defaulted == len(roster_rows)
