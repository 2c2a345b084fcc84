"""Derived-feature reports over the exam detail tables.

Each report is a column selection of the cohort feature table. The feature
table is one stack of narrow projections, so selecting a few columns lets
Catalyst drop every expression (and every packed source column) the report
does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.functions import scalars as S
from seqscore.operators import features as FT
from seqscore.operators import profiles as P
from seqscore.operators import tables
from seqscore.plans import duckdb_text as D
from seqscore.sources.tables import balanced, read_table


def _features(spark: SparkSession, root: str, cohort: str) -> DataFrame:
    table = {"A": "exam_a", "B": "exam_b"}[cohort]
    return FT.FEATURE_BUILDERS[cohort](balanced(read_table(spark, root, table)))


def _pick(spark: SparkSession, root: str, cohort: str, cols: list[str]) -> DataFrame:
    table = {"A": "exam_a", "B": "exam_b"}[cohort]
    details = balanced(read_table(spark, root, table))
    return FT.feature_table(details, cohort, cols).select("Test_id", *cols)


def features_a(spark: SparkSession, root: str) -> DataFrame:
    """The full cohort A feature table of every exam sitting (keys plus 139 features)."""
    return _features(spark, root, "A")


def features_b(spark: SparkSession, root: str) -> DataFrame:
    """The full cohort B feature table of every exam sitting (keys plus 197 features)."""
    return _features(spark, root, "B")


def age_bins(spark: SparkSession, root: str) -> DataFrame:
    """One-hot age-group flags from the decoded age."""
    return _pick(spark, root, "A", ["Age_bin_20s", "Age_bin_30s", "Age_bin_40s", "Age_bin_50plus"])


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Month index and seasonal sine and cosine of the test month."""
    return _pick(spark, root, "B", ["YearMonthIndex", "Season_sin", "Season_cos"])


def speed_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Speed-accuracy trade-off and efficiency of blocks A1 and A4."""
    return _pick(spark, root, "A", ["A1_speed_acc_tradeoff", "A1_efficiency", "A4_speed_acc_tradeoff", "A4_efficiency"])


def rt_variation(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation and stability of A1 and A4 reaction times."""
    return _pick(spark, root, "A", ["A1_rt_cv", "A1_rt_stability", "A4_rt_cv", "A4_rt_stability"])


def stroop_gap(spark: SparkSession, root: str) -> DataFrame:
    """Magnitude and squared magnitude of the Stroop effect and the A1 side difference."""
    return _pick(
        spark, root, "A", ["A4_stroop_gap_abs", "A4_stroop_gap_abs_sq", "A1_rt_side_gap_abs", "A1_rt_side_gap_abs_sq"]
    )


def adaptation(spark: SparkSession, root: str) -> DataFrame:
    """Change of B1 and B2 reaction times from the first to the second half."""
    return _pick(spark, root, "B", ["B1_rt_adaptation", "B1_rt_adaptation_rate", "B2_rt_adaptation", "B2_rt_adaptation_rate"])


def range_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Spread of the A1 reaction times relative to their level and variability."""
    return _pick(spark, root, "A", ["A1_rt_extreme_ratio", "A1_rt_norm_range", "A1_rt_iqr_std_ratio"])


def pair_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Ratio, difference and geometric mean of the A1 and A4 mean reaction times."""
    return _pick(spark, root, "A", ["A1_A4_rt_ratio", "A1_A4_rt_diff", "A1_A4_rt_geometric_mean"])


def robustness(spark: SparkSession, root: str) -> DataFrame:
    """Median-to-mean ratio and skew indicator of A3 and A4 reaction times."""
    return _pick(
        spark, root, "A", ["A3_rt_robustness", "A3_rt_skew_indicator", "A4_rt_robustness", "A4_rt_skew_indicator"]
    )


def rt_pool_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row-wise summary of the four cohort A block mean reaction times."""
    return _pick(
        spark,
        root,
        "A",
        ["A_overall_rt_mean", "A_overall_rt_std", "A_overall_rt_min", "A_overall_rt_max", "A_overall_rt_range", "A_overall_rt_cv"],
    )


def nonlinear_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Log and square-root transforms of A1 and A4 mean reaction times, and age times A4 speed."""
    return _pick(
        spark,
        root,
        "A",
        ["A1_rt_mean_log", "A1_rt_mean_sqrt", "A4_rt_mean_log", "A4_rt_mean_sqrt", "Age_A4_rt_interaction"],
    )


def task_switching(spark: SparkSession, root: str) -> DataFrame:
    """Dual-task balance and switch cost between task 1 and task 2 accuracy of B1 and B2."""
    cols = []
    for k in ("B1", "B2"):
        cols += [f"{k}_task_consistency", f"{k}_task_balance", f"{k}_task_switch_cost", f"{k}_task_switch_direction"]
    return _pick(spark, root, "B", cols + ["B12_task_switch_change", "B12_task_switch_stability"])


def stage_gap(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and speed gaps between earlier and later cohort B blocks."""
    return _pick(
        spark,
        root,
        "B",
        [
            "B1_B2_acc_gap", "B1_B2_acc_rate", "B1_B2_rt_gap", "B1_B2_rt_rate",
            "B3_B5_rt_gap", "B3_B5_rt_rate", "B3_B5_acc_gap", "B3_B5_acc_rate",
        ],
    )


def time_progression(spark: SparkSession, root: str) -> DataFrame:
    """How reaction time evolves across blocks B3, B4 and B5."""
    return _pick(
        spark, root, "B", ["B345_rt_progression", "B345_rt_variability", "B345_rt_acceleration", "B345_rt_mean", "B345_rt_std"]
    )


def accuracy_progression(spark: SparkSession, root: str) -> DataFrame:
    """How accuracy evolves across blocks B3, B4 and B5."""
    return _pick(
        spark, root, "B", ["B345_acc_mean", "B345_acc_std", "B345_acc_decline", "B345_acc_stability", "B345_acc_monotonic"]
    )


def step_change_rates(spark: SparkSession, root: str) -> DataFrame:
    """Relative step changes of accuracy and reaction time from B3 to B4 to B5."""
    return _pick(
        spark,
        root,
        "B",
        [
            "B34_acc_change_rate", "B45_acc_change_rate", "B34_rt_change_rate", "B45_rt_change_rate",
            "B345_acc_change_acceleration", "B345_rt_change_stability",
        ],
    )


def attention_profile(spark: SparkSession, root: str) -> DataFrame:
    """Summary of accuracy across the attention blocks B6, B7 and B8."""
    return _pick(
        spark,
        root,
        "B",
        [
            "B678_acc_consistency", "B678_acc_min", "B678_acc_mean", "B678_acc_decline", "B678_acc_monotonic",
            "B67_acc_change", "B78_acc_change", "B678_acc_change_consistency", "B678_acc_range",
        ],
    )


def overall_pools_b(spark: SparkSession, root: str) -> DataFrame:
    """Row-wise overall accuracy, speed, consistency and trend pools of cohort B."""
    cols = [
        "B_overall_acc", "B_overall_acc_std", "B_overall_acc_min", "B_overall_acc_max", "B_overall_acc_range", "B_overall_acc_cv",
        "B_overall_rt_mean", "B_overall_rt_std", "B_overall_rt_min", "B_overall_rt_max", "B_overall_rt_range", "B_overall_rt_cv",
        "B_overall_consistency", "B_overall_consistency_std", "B_overall_consistency_min",
        "B_overall_trend_mean", "B_overall_trend_std",
    ]
    return _pick(spark, root, "B", cols)


def weighted_risk(spark: SparkSession, root: str) -> DataFrame:
    """The weighted risk score of every exam sitting: ``A_risk_score`` for A, ``RiskScore_B`` for B."""
    a = _pick(spark, root, "A", ["A_risk_score"]).select(
        "Test_id", F.lit("A").alias("cohort"), "A_risk_score", F.lit(None).cast("double").alias("RiskScore_B")
    )
    b = _pick(spark, root, "B", ["RiskScore_B"]).select(
        "Test_id", F.lit("B").alias("cohort"), F.lit(None).cast("double").alias("A_risk_score"), "RiskScore_B"
    )
    return a.unionByName(b)


def component_risks(spark: SparkSession, root: str) -> DataFrame:
    """Sequential-decline, attention and task-switch risks and the comprehensive type-B risk."""
    return _pick(spark, root, "B", ["Sequential_decline_risk", "Attention_risk", "Task_switch_risk", "TypeB_comprehensive_risk"])


def a1_screen(spark: SparkSession, root: str) -> DataFrame:
    """Block A1 speed, variability and response-rate screen of every cohort A roster sitting.

    Roster ids without a detail row are kept with NULL statistics.
    """
    roster = read_table(spark, root, "exam_roster")
    details = read_table(spark, root, "exam_a").select("Test_id", "A1_3", "A1_4")
    joined = tables.split_cohort(roster, "A").select("Test_id").join(details, "Test_id", "left")
    spec = P.Spec(
        outputs=[
            ("A1_rt_mean", P.Plain("A1_4", "mean")),
            ("A1_rt_std", P.Plain("A1_4", "std")),
            ("A1_resp_rate", P.Rate("A1_3")),
        ],
        decode_keys=False,
    )
    stats = P.profile(joined, spec, keep=["Test_id"])
    return stats.select("Test_id", "A1_rt_mean", S.safe_div("A1_rt_std", "A1_rt_mean").alias("A1_rt_cv"), "A1_resp_rate")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# ---------------------------------------------------------------------------


def _base(table: str, parts: dict[str, str], keep: tuple[str, ...] = ()) -> str:
    """A CTE ``b`` of Test_id, ``keep`` columns and named expressions over one table."""
    cols = ", ".join([*keep, *[f"{e} AS {n}" for n, e in parts.items()]])
    return f"WITH b AS (SELECT Test_id{', ' if cols else ''}{cols} FROM {table})\n"


def _rt(cell: str) -> dict[str, str]:
    """Mean, population std and count of one time cell's numbers, named after the cell."""
    a = D.numbers(cell)
    return {f"m_{cell}": D.s_mean(a), f"sd_{cell}": D.s_std(a)}


AGE_BINS_SQL = (
    _base("exam_a", {"age": D.age("Age")})
    + "SELECT Test_id, CASE WHEN age < 30 THEN 1.0 ELSE 0.0 END AS Age_bin_20s, "
    "CASE WHEN age >= 30 AND age < 40 THEN 1.0 ELSE 0.0 END AS Age_bin_30s, "
    "CASE WHEN age >= 40 AND age < 50 THEN 1.0 ELSE 0.0 END AS Age_bin_40s, "
    "CASE WHEN age >= 50 THEN 1.0 ELSE 0.0 END AS Age_bin_50plus FROM b"
)

CALENDAR_FEATURES_SQL = (
    _base("exam_b", {"y": "TestDate // 100", "m": "TestDate % 100"})
    + "SELECT Test_id, CAST(12 * y + m AS DOUBLE) AS YearMonthIndex, sin(2 * pi() * m / 12.0) AS Season_sin, "
    "cos(2 * pi() * m / 12.0) AS Season_cos FROM b"
)

SPEED_ACCURACY_SQL = (
    _base("exam_a", {"x1": D.s_mean(D.numbers("A1_4")), "r1": D.rate("A1_3"), "x4": D.s_mean(D.numbers("A4_5")), "r4": D.rate("A4_3")})
    + f"SELECT Test_id, {D.safe_div('x1', 'r1')} AS A1_speed_acc_tradeoff, {D.safe_div('r1', 'x1')} AS A1_efficiency, "
    f"{D.safe_div('x4', 'r4')} AS A4_speed_acc_tradeoff, {D.safe_div('r4', 'x4')} AS A4_efficiency FROM b"
)

RT_VARIATION_SQL = (
    _base("exam_a", {**_rt("A1_4"), **_rt("A4_5")})
    + ", c AS (SELECT Test_id, "
    f"{D.safe_div('sd_A1_4', 'm_A1_4')} AS A1_rt_cv, {D.safe_div('sd_A4_5', 'm_A4_5')} AS A4_rt_cv FROM b)\n"
    f"SELECT Test_id, A1_rt_cv, {D.safe_div('1.0', '1 + A1_rt_cv')} AS A1_rt_stability, "
    f"A4_rt_cv, {D.safe_div('1.0', '1 + A4_rt_cv')} AS A4_rt_stability FROM c"
)


def _mm(c: str, v: str, code: int) -> str:
    return D.m_mean(D.masked_input(c), D.masked_input(v), (code,))


STROOP_GAP_SQL = (
    _base(
        "exam_a",
        {"s": f"({_mm('A4_1', 'A4_5', 2)} - {_mm('A4_1', 'A4_5', 1)})", "d": f"({_mm('A1_1', 'A1_4', 1)} - {_mm('A1_1', 'A1_4', 2)})"},
    )
    + "SELECT Test_id, abs(s) AS A4_stroop_gap_abs, abs(s) * abs(s) AS A4_stroop_gap_abs_sq, "
    "abs(d) AS A1_rt_side_gap_abs, abs(d) * abs(d) AS A1_rt_side_gap_abs_sq FROM b"
)


def _halves(cell: str) -> dict[str, str]:
    return {f"a_{cell}": D.numbers(cell)}


ADAPTATION_SQL = (
    _base("exam_b", {**_halves("B1_2"), **_halves("B2_2")})
    + ", h AS (SELECT Test_id, "
    + ", ".join(
        f"{D.s_first_half(f'a_{c}', f'coalesce(len(a_{c}), 0)')} AS f_{c}, {D.s_second_half(f'a_{c}', f'coalesce(len(a_{c}), 0)')} AS s_{c}"
        for c in ("B1_2", "B2_2")
    )
    + " FROM b)\n"
    "SELECT Test_id, s_B1_2 - f_B1_2 AS B1_rt_adaptation, "
    f"{D.safe_div('s_B1_2 - f_B1_2', 'f_B1_2')} AS B1_rt_adaptation_rate, s_B2_2 - f_B2_2 AS B2_rt_adaptation, "
    f"{D.safe_div('s_B2_2 - f_B2_2', 'f_B2_2')} AS B2_rt_adaptation_rate FROM h"
)

RANGE_RATIOS_SQL = (
    _base("exam_a", {"a": D.numbers("A1_4")})
    + ", s AS (SELECT Test_id, list_avg(a) AS m, list_stddev_pop(a) AS sd, list_max(a) - list_min(a) AS r, "
    f"{D.s_iqr('a', 'coalesce(len(a), 0)')} AS iqr FROM b)\n"
    f"SELECT Test_id, {D.safe_div('r', 'm')} AS A1_rt_extreme_ratio, {D.safe_div('r', 'sd')} AS A1_rt_norm_range, "
    f"{D.safe_div('iqr', 'sd')} AS A1_rt_iqr_std_ratio FROM s"
)

PAIR_COMPARISON_SQL = (
    _base("exam_a", {"x": D.s_mean(D.numbers("A1_4")), "y": D.s_mean(D.numbers("A4_5"))})
    + f"SELECT Test_id, {D.safe_div('x', 'y')} AS A1_A4_rt_ratio, x - y AS A1_A4_rt_diff, "
    "CASE WHEN x * y >= 0 THEN sqrt(x * y) END AS A1_A4_rt_geometric_mean FROM b"
)

ROBUSTNESS_SQL = (
    _base("exam_a", {"a3": D.numbers("A3_7"), "a4": D.numbers("A4_5")})
    + ", s AS (SELECT Test_id, "
    + ", ".join(
        f"list_avg({a}) AS m{k}, list_stddev_pop({a}) AS sd{k}, {D.s_quantile(a, 0.5)} AS med{k}" for k, a in (("3", "a3"), ("4", "a4"))
    )
    + " FROM b)\n"
    f"SELECT Test_id, {D.safe_div('med3', 'm3')} AS A3_rt_robustness, {D.safe_div('m3 - med3', 'sd3')} AS A3_rt_skew_indicator, "
    f"{D.safe_div('med4', 'm4')} AS A4_rt_robustness, {D.safe_div('m4 - med4', 'sd4')} AS A4_rt_skew_indicator FROM s"
)

RT_POOL_SUMMARY_SQL = (
    _base(
        "exam_a",
        {
            "pool": "list_filter(["
            + ", ".join(D.s_mean(D.numbers(c)) for c in ("A1_4", "A2_4", "A3_7", "A4_5"))
            + "], lambda x: x IS NOT NULL)"
        },
    )
    + ", s AS (SELECT Test_id, list_avg(pool) AS m, CASE WHEN len(pool) >= 2 THEN list_stddev_samp(pool) END AS sd, "
    "list_min(pool) AS lo, list_max(pool) AS hi FROM b)\n"
    f"SELECT Test_id, m AS A_overall_rt_mean, sd AS A_overall_rt_std, lo AS A_overall_rt_min, hi AS A_overall_rt_max, "
    f"hi - lo AS A_overall_rt_range, {D.safe_div('sd', 'm')} AS A_overall_rt_cv FROM s"
)

NONLINEAR_TRANSFORMS_SQL = (
    _base("exam_a", {"x1": D.s_mean(D.numbers("A1_4")), "x4": D.s_mean(D.numbers("A4_5")), "age": D.age("Age")})
    + "SELECT Test_id, ln(1 + abs(x1)) AS A1_rt_mean_log, CASE WHEN x1 >= 0 THEN sqrt(x1) END AS A1_rt_mean_sqrt, "
    "ln(1 + abs(x4)) AS A4_rt_mean_log, CASE WHEN x4 >= 0 THEN sqrt(x4) END AS A4_rt_mean_sqrt, "
    "age * x4 AS Age_A4_rt_interaction FROM b"
)

TASK_SWITCHING_SQL = (
    _base("exam_b", {"p1": D.rate("B1_1"), "q1": D.rate("B1_3"), "p2": D.rate("B2_1"), "q2": D.rate("B2_3")})
    + "SELECT Test_id, "
    + ", ".join(
        f"1 - abs({p} - {q}) AS B{k}_task_consistency, "
        f"CASE WHEN {p} IS NOT NULL AND {q} IS NOT NULL THEN least({p}, {q}) / (greatest({p}, {q}) + 0.000002) END AS B{k}_task_balance, "
        f"abs({p} - {q}) AS B{k}_task_switch_cost, {p} - {q} AS B{k}_task_switch_direction"
        for k, p, q in (("1", "p1", "q1"), ("2", "p2", "q2"))
    )
    + ", abs(p2 - q2) - abs(p1 - q1) AS B12_task_switch_change, 1 - abs(abs(p1 - q1) - abs(p2 - q2)) AS B12_task_switch_stability FROM b"
)

STAGE_GAP_SQL = (
    _base(
        "exam_b",
        {
            "r1": D.rate("B1_1"), "r2": D.rate("B2_1"), "r3": D.rate("B3_1"), "r5": D.rate("B5_1"),
            "m1": D.s_mean(D.numbers("B1_2")), "m2": D.s_mean(D.numbers("B2_2")),
            "m3": D.s_mean(D.numbers("B3_2")), "m5": D.s_mean(D.numbers("B5_2")),
        },
    )
    + f"SELECT Test_id, r2 - r1 AS B1_B2_acc_gap, {D.safe_div('r2 - r1', 'r1')} AS B1_B2_acc_rate, "
    f"m2 - m1 AS B1_B2_rt_gap, {D.safe_div('m2 - m1', 'm1')} AS B1_B2_rt_rate, "
    f"m5 - m3 AS B3_B5_rt_gap, {D.safe_div('m5 - m3', 'm3')} AS B3_B5_rt_rate, "
    f"r3 - r5 AS B3_B5_acc_gap, {D.safe_div('r3 - r5', 'r3')} AS B3_B5_acc_rate FROM b"
)

TIME_PROGRESSION_SQL = (
    _base("exam_b", {"x": D.s_mean(D.numbers("B3_2")), "y": D.s_mean(D.numbers("B4_2")), "z": D.s_mean(D.numbers("B5_2"))})
    + f"SELECT Test_id, (y - x) + (z - y) AS B345_rt_progression, {D.sample_std3(['x', 'y', 'z'])} AS B345_rt_variability, "
    f"(z - y) - (y - x) AS B345_rt_acceleration, (x + y + z) / 3 AS B345_rt_mean, {D.sample_std3(['x', 'y', 'z'])} AS B345_rt_std FROM b"
)

ACCURACY_PROGRESSION_SQL = (
    _base("exam_b", {"x": D.rate("B3_1"), "y": D.rate("B4_1"), "z": D.rate("B5_1")})
    + f"SELECT Test_id, (x + y + z) / 3 AS B345_acc_mean, {D.sample_std3(['x', 'y', 'z'])} AS B345_acc_std, x - z AS B345_acc_decline, "
    f"1 - {D.sample_std3(['x', 'y', 'z'])} AS B345_acc_stability, "
    "CASE WHEN x >= y AND y >= z THEN 1.0 ELSE 0.0 END AS B345_acc_monotonic FROM b"
)

STEP_CHANGE_RATES_SQL = (
    _base(
        "exam_b",
        {
            "x": D.rate("B3_1"), "y": D.rate("B4_1"), "z": D.rate("B5_1"),
            "u": D.s_mean(D.numbers("B3_2")), "v": D.s_mean(D.numbers("B4_2")), "w": D.s_mean(D.numbers("B5_2")),
        },
    )
    + f", r AS (SELECT Test_id, {D.safe_div('y - x', 'x')} AS a34, {D.safe_div('z - y', 'y')} AS a45, "
    f"{D.safe_div('v - u', 'u')} AS t34, {D.safe_div('w - v', 'v')} AS t45 FROM b)\n"
    "SELECT Test_id, a34 AS B34_acc_change_rate, a45 AS B45_acc_change_rate, t34 AS B34_rt_change_rate, "
    "t45 AS B45_rt_change_rate, a45 - a34 AS B345_acc_change_acceleration, 1 - abs(t34 - t45) AS B345_rt_change_stability FROM r"
)

ATTENTION_PROFILE_SQL = (
    _base("exam_b", {"x": D.rate("B6"), "y": D.rate("B7"), "z": D.rate("B8")})
    + f"SELECT Test_id, 1 - {D.sample_std3(['x', 'y', 'z'])} AS B678_acc_consistency, "
    "list_min(list_filter([x, y, z], lambda t: t IS NOT NULL)) AS B678_acc_min, (x + y + z) / 3 AS B678_acc_mean, "
    "x - z AS B678_acc_decline, CASE WHEN x >= y AND y >= z THEN 1.0 ELSE 0.0 END AS B678_acc_monotonic, "
    "y - x AS B67_acc_change, z - y AS B78_acc_change, 1 - abs((y - x) - (z - y)) AS B678_acc_change_consistency, "
    "CASE WHEN x IS NOT NULL THEN list_max(list_filter([x, y, z], lambda t: t IS NOT NULL)) "
    "- list_min(list_filter([x, y, z], lambda t: t IS NOT NULL)) END AS B678_acc_range FROM b"
)

A1_SCREEN_SQL = (
    "WITH r AS (SELECT Test_id FROM exam_roster WHERE Test = 'A'),\n"
    "j AS (SELECT r.Test_id, d.A1_3, d.A1_4 FROM r LEFT JOIN exam_a d ON r.Test_id = d.Test_id),\n"
    f"b AS (SELECT Test_id, {D.s_mean(D.numbers('A1_4'))} AS m, {D.s_std(D.numbers('A1_4'))} AS sd, {D.rate('A1_3')} AS rr FROM j)\n"
    f"SELECT Test_id, m AS A1_rt_mean, {D.safe_div('sd', 'm')} AS A1_rt_cv, rr AS A1_resp_rate FROM b"
)
