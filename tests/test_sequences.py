"""Sequence statistics, rates, masked statistics and key decoding on small literal cells."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqscore.functions import scalars as S
from seqscore.functions import sequences as Q
from seqscore.operators import profiles as P

STATS = ["mean", "std", "median", "iqr", "trend", "change_rate", "first_half", "second_half", "consistency", "outlier_count"]

# Cell -> expected statistics in STATS order (None is NULL).
EDGE_CASES = {
    "1,2,3,4,10": [4, 3.162278, 3, 2, 2, 9, 1.5, 5.666667, 0.558482, 0],
    "5": [5, 0, 5, None, None, None, None, None, None, 0],
    "0,4": [2, 2, 2, 2, 4, None, 0, 4, 0.5, 0],
    "2,2,2,2": [2, 0, 2, 0, 0, 0, 2, 2, 1, 0],
    "-1,1": [0, 1, 0, 1, 2, -2, -1, 1, None, 0],
    "-2,0": [-1, 1, -1, 1, 2, -1, -2, 0, None, 0],
    "1,1,1,1,1,10": [2.5, 3.354102, 1, 0, 1.285714, 9, 1, 4, 0.427051, 1],
    "0,0,0,0,5": [1, 2, 0, 0, 1, None, 0, 1.666667, 0.333333, 0],
}


def _profile(spark, cells: list, stats: list[str], cell_col: str = "c"):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    spec = P.Spec(outputs=[(s, P.Plain(cell_col, s)) for s in stats], decode_keys=False)
    return {r["i"]: r for r in P.profile(df, spec, keep=["i"]).collect()}


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= tol


def test_plain_statistics_edge_cases(spark):
    cells = list(EDGE_CASES)
    got = _profile(spark, cells, STATS)
    for i, cell in enumerate(cells):
        for stat, want in zip(STATS, EDGE_CASES[cell]):
            assert _close(got[i][stat], want), (cell, stat, got[i][stat], want)


def test_null_and_empty_cells_give_null_everywhere(spark):
    got = _profile(spark, [None, "", "x,nan,-"], STATS + ["count"])
    for i in range(3):
        for stat in STATS:
            assert got[i][stat] is None, (i, stat)
        assert got[i]["count"] == 0


def test_shape_statistics(spark):
    got = _profile(spark, ["1,2,3,4,10", "1,2", "3,3,3,3"], ["skew", "kurtosis"])
    assert _close(got[0]["skew"], 1.138420)
    assert _close(got[0]["kurtosis"], -0.212, 1e-3)
    assert got[1]["skew"] is None and got[1]["kurtosis"] is None
    assert got[2]["skew"] is None and got[2]["kurtosis"] is None


def test_numbers_reading(spark):
    # Junk, padded, decimal and leading-zero tokens; a trailing comma adds a NULL element.
    df = spark.createDataFrame([(" 1,1.0,01,x,NA,nan,-,?,",), ("",), (None,), ("1e3,Infinity,1d",)], "c string")
    rows = df.select(Q.positional_numbers("c").alias("p"), Q.numbers("c").alias("n")).collect()
    assert rows[0]["p"] == [1.0, 1.0, 1.0, None, None, None, None, None, None]
    assert rows[0]["n"] == [1.0, 1.0, 1.0]
    assert rows[1]["p"] == [] and rows[2]["p"] is None
    assert rows[3]["n"] == [1000.0]


def test_token_rates_compare_raw_text(spark):
    df = spark.createDataFrame([("1,1.0, 1,",), ("1,0,1,1",), ("",), (None,), ("1,3,4,x",)], "c string")
    rows = df.select(
        Q.token_rate("c").alias("r"), Q.token_set_rate("c", ["1", "2"]).alias("v"), Q.token_set_rate("c", ["3", "4"]).alias("w")
    ).collect()
    assert [r["r"] for r in rows] == [0.25, 0.75, None, None, 0.25]
    assert rows[4]["v"] == 0.25 and rows[4]["w"] == 0.5


MASKED = [
    # conditions, values, mean, std, min, max (condition code 1)
    ("1,2,1", "10,20,30", 20, 10, 10, 30),
    ("1,2,1", "10,20,", 5, 0, 10, 10),
    ("1,2,1", "10,20", 5, 0, 10, 10),
    ("1,2", "10,20", 10, None, 10, 10),
    ("2,2", "10,20", None, None, None, None),
    ("1,1", None, 0, None, None, None),
    (None, "10,20", None, None, None, None),
    ("", "10", None, None, None, None),
]


def test_rates_count_whole_tokens(spark):
    """Each token counts once, as text, whatever stands beside it; the count needs no function for each token."""
    cells = ["1,1,1", "11,1,111", "1", ",1,", " 1,1.0,1", "é,1,é", ",", "", None, "2,1,2,2"]
    df = spark.createDataFrame(list(enumerate(cells)), "i int, c string")
    for codes in (["1"], ["1", "2"], ["2", "2"], ["é"], ["", "1"], ["1,1"]):
        rate = Q.token_set_rate("c", codes)
        want = [sum(t in codes for t in c.split(",")) / len(c.split(",")) if c else None for c in cells]
        assert [r[0] for r in df.select(rate, "i").orderBy("i").collect()] == want, codes
    plan = df.select(Q.token_set_rate("c", ["1", "2"]))._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan


def test_masked_statistics(spark):
    df = spark.createDataFrame([(i, c, v) for i, (c, v, *_) in enumerate(MASKED)], "i int, c string, v string")
    spec = P.Spec(
        outputs=[
            ("mean", P.MaskedMean("c", "v", (1.0,))),
            ("std", P.MaskedStat("c", "v", (1.0,), "std")),
            ("min", P.MaskedStat("c", "v", (1.0,), "min")),
            ("max", P.MaskedStat("c", "v", (1.0,), "max")),
        ],
        decode_keys=False,
    )
    got = {r["i"]: r for r in P.profile(df, spec, keep=["i"]).collect()}
    for i, (_, _, *want) in enumerate(MASKED):
        for name, w in zip(["mean", "std", "min", "max"], want):
            assert _close(got[i][name], w), (MASKED[i], name, got[i][name], w)


def test_masked_mean_in_set_uses_one_denominator(spark):
    df = spark.createDataFrame([("1,2,3,4", "1,0,1,1")], "c string, v string")
    spec = P.Spec(outputs=[("m", P.MaskedMean("c", "v", (2.0, 3.0, 4.0)))], decode_keys=False)
    assert _close(P.profile(df, spec, keep=[]).first()["m"], 2 / 3)


def test_decode_age_and_period(spark):
    ages = ["30a", "30b", "30z", "35", "a", None, " 50a", "60c", "40"]
    df = spark.createDataFrame([(a,) for a in ages], "Age string")
    got = [r[0] for r in df.select(S.decode_age("Age")).collect()]
    assert got == [30.0, 35.0, 35.0, 8.0, None, None, 50.0, 65.0, 9.0]
    d = spark.createDataFrame([(202301,), (202313,), (202300,), (None,)], "TestDate int")
    y, m = S.split_period("TestDate")
    assert [tuple(r) for r in d.select(y, m).collect()] == [(2023, 1), (2023, 13), (2023, 0), (None, None)]


def _numpy_stats(xs: list[float]) -> dict:
    a = np.array(xs, dtype=float)
    n = len(a)
    out = {"mean": a.mean(), "std": a.std(), "median": float(np.quantile(a, 0.5))}
    out["trend"] = float(np.polyfit(np.arange(n), a, 1)[0]) if n >= 2 else None
    out["iqr"] = float(np.quantile(a, 0.75) - np.quantile(a, 0.25)) if n >= 2 else None
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=-2000, max_value=2000), min_size=1, max_size=40), min_size=1, max_size=8))
def test_statistics_match_numpy(spark, seqs):
    cells = [",".join(str(x) for x in s) for s in seqs]
    got = _profile(spark, cells, ["mean", "std", "median", "trend", "iqr"])
    for i, s in enumerate(seqs):
        want = _numpy_stats(s)
        for k, w in want.items():
            g = got[i][k]
            if w is None:
                assert g is None
            else:
                assert g is not None and math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-7), (s, k, g, w)


def test_profile_unchanged_by_repartitioning(spark):
    cells = list(EDGE_CASES) * 5
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    spec = P.Spec(outputs=[(s, P.Plain("c", s)) for s in STATS], decode_keys=False)
    one = sorted(tuple(r) for r in P.profile(df.coalesce(1), spec, keep=["i"]).collect())
    many = sorted(tuple(r) for r in P.profile(df.repartition(7), spec, keep=["i"]).collect())
    assert one == many


@pytest.mark.parametrize("cohort,count", [("A", 64), ("B", 66)])
def test_profile_sizes(cohort, count):
    spec = P.PROFILE_A if cohort == "A" else P.PROFILE_B
    assert len(spec.outputs) == count
    assert len({n for n, _ in spec.outputs}) == count


def test_long_cells_are_read_whole(spark):
    from seqscore.operators.tables import sequence_cell_audit

    sizes = [1_000, 50_000]
    df = spark.createDataFrame([(n, ",".join(["512"] * (n - 1) + ["x" if n == 1_000 else "13.5"])) for n in sizes], "n int, cell string")
    read = {r["n"]: r["a"] for r in df.select("n", Q.numbers("cell").alias("a")).collect()}
    assert read[1_000] == [512.0] * 999 and read[50_000] == [512.0] * 49_999 + [13.5]
    assert sequence_cell_audit(df, ["cell"]).first()["bad_cells"] == 2
