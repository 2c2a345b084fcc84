"""The cohort feature tables: sizes, order, plan shape and the derived-feature rules."""

from __future__ import annotations

import numpy as np
import pytest

from seqscore.operators import features as FT
from seqscore.operators import profiles as P
from seqscore.sources.tables import DETAIL_SCHEMAS, read_table


def _empty(spark, cohort):
    return spark.createDataFrame([], DETAIL_SCHEMAS[cohort])


def _cells(cohort, value):
    cols = P.A_SEQUENCE_COLUMNS if cohort == "A" else P.B_SEQUENCE_COLUMNS
    return {c: value for c in cols}


@pytest.mark.parametrize("cohort,count", [("A", 139), ("B", 197)])
def test_feature_table_sizes(spark, cohort, count):
    out = FT.FEATURE_BUILDERS[cohort](_empty(spark, cohort))
    feats = [c for c in out.columns if c not in ("Test_id", "PrimaryKey", "Age", "TestDate")]
    assert len(feats) == count == len(set(feats))
    assert feats[:3] == ["Age_num", "Year", "Month"]
    assert out.count() == 0


@pytest.mark.parametrize("cohort", ["A", "B"])
def test_feature_plan_is_narrow_and_native(spark, cohort):
    plan = FT.FEATURE_BUILDERS[cohort](_empty(spark, cohort))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_selecting_a_few_features_prunes_the_scan(spark, tmp_path):
    row = {"Test_id": "t", "PrimaryKey": "p", "Age": "30a", "TestDate": 202301, **_cells("A", "1,2,1")}
    path = str(tmp_path / "a.parquet")
    spark.createDataFrame([row], DETAIL_SCHEMAS["A"]).write.parquet(path)
    df = FT.features_a(spark.read.parquet(path)).select("Test_id", "A1_rt_cv")
    scan = [ln for ln in df._jdf.queryExecution().executedPlan().toString().split("\n") if "ReadSchema" in ln]
    assert scan and "A1_4" in scan[0] and "A4_5" not in scan[0]


def test_derived_rules_on_one_row(spark):
    row = {"Test_id": "t", "PrimaryKey": "p", "Age": "40b", "TestDate": 202306, **_cells("B", None)}
    row.update({"B1_1": "1,1,0,1", "B1_3": "1,0,0,0", "B1_2": "400,500,600,700", "B2_1": "1,1", "B2_3": "1,1", "B2_2": "300,300"})
    row.update({"B3_1": "1,1,1,0", "B4_1": "1,1,0,0", "B5_1": "1,0,0,0", "B3_2": "500", "B4_2": "600", "B5_2": "900"})
    row.update({"B6": "1,1", "B7": None, "B8": "0,1"})
    r = FT.features_b(spark.createDataFrame([row], DETAIL_SCHEMAS["B"])).first()
    assert r["Age_num"] == 45 and r["Year"] == 2023 and r["Month"] == 6
    assert r["B1_task_switch_cost"] == pytest.approx(0.5)
    assert r["B1_task_balance"] == pytest.approx(0.25 / (0.75 + 2e-6))
    assert r["B3_B5_acc_gap"] == pytest.approx(0.5)
    assert r["B345_rt_progression"] == pytest.approx(400.0)
    assert r["B345_rt_std"] == pytest.approx(208.1665999, rel=1e-6)
    assert r["B678_acc_min"] == pytest.approx(0.5)
    assert r["B678_acc_range"] == pytest.approx(0.5)
    assert r["B678_acc_mean"] is None and r["B678_acc_monotonic"] == 0.0
    consistency = 1 - (0.5 ** 2 / 2) ** 0.5
    assert r["B678_acc_consistency"] == pytest.approx(consistency)
    assert r["Attention_risk"] == pytest.approx(0.6 * 0.5 + 0.4 * (1 - consistency))
    assert r["Age_bin_40s"] == 1.0 and r["Age_bin_50plus"] == 0.0


def test_missing_age_is_in_no_bin(spark):
    row = {"Test_id": "t", "PrimaryKey": "p", "Age": None, "TestDate": None, **_cells("A", None)}
    r = FT.features_a(spark.createDataFrame([row], DETAIL_SCHEMAS["A"])).first()
    assert [r[f"Age_bin_{b}"] for b in ("20s", "30s", "40s", "50plus")] == [0.0, 0.0, 0.0, 0.0]
    assert r["YearMonthIndex"] is None
    # Weighted risk reads each missing input as 0: 0.3 (1 - 0) + 0.2 (1 - 0) + 0.3 (1 - 0).
    assert r["A_risk_score"] == pytest.approx(0.8)


@pytest.mark.parametrize("cohort", ["A", "B"])
def test_feature_column_list_matches_the_table(spark, cohort):
    out = FT.FEATURE_BUILDERS[cohort](_empty(spark, cohort))
    assert [c for c in out.columns if c not in ("Test_id", "PrimaryKey", "Age", "TestDate")] == FT.FEATURE_COLUMNS[cohort]


def test_pools_and_comprehensive_risk_of_cohort_b_by_value(spark, odd):
    table = FT.features_b(read_table(spark, odd, "exam_b")).toPandas().astype(float, errors="ignore")

    def same(name, expected):
        np.testing.assert_allclose(table[name].astype(float), expected, rtol=1e-9, atol=1e-9, err_msg=name)

    pools = {"acc": FT.B_ACC_POOL, "rt": FT.B_RT_MEANS, "consistency": FT.B_CONSISTENCY_POOL}
    pools = {name: table[members].astype(float) for name, members in pools.items()}
    same("B_overall_acc", pools["acc"].mean(axis=1))
    same("B_overall_acc_min", pools["acc"].min(axis=1))
    same("B_overall_rt_mean", pools["rt"].mean(axis=1))
    same("B_overall_rt_cv", pools["rt"].std(axis=1) / (pools["rt"].mean(axis=1) + 1e-6))
    same("B_overall_consistency", pools["consistency"].mean(axis=1))
    same("B_overall_consistency_std", pools["consistency"].std(axis=1))
    trends = table[FT.B_TREND_POOL].astype(float)
    same("B_overall_trend_mean", trends.mean(axis=1))
    same("B_overall_trend_std", trends.std(axis=1))

    value = lambda name, missing=0.0: table[name].astype(float).fillna(missing)
    decline = (value("B123_acc_total_change") + value("B345_acc_decline")) / 2
    attention = 0.6 * (1 - value("B678_acc_min", 1.0)) + 0.4 * (1 - value("B678_acc_consistency", 1.0))
    switching = (value("B1_task_switch_cost") + value("B2_task_switch_cost")) / 2
    overall = (value("B_overall_rt_cv") + 3 - value("B_overall_acc") - value("B_overall_consistency") - value("B_overall_acc_min")) / 4
    same("RiskScore_B", overall)
    same("TypeB_comprehensive_risk", 0.3 * decline + 0.3 * attention + 0.2 * switching + 0.2 * overall)
