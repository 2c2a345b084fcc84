"""Derived-feature families and the cohort feature tables.

Each family returns a list of :class:`~seqscore.operators.derive.Derived`
features parameterised by column names, so it can be applied to any profile
that has those columns. ``FEATURES_A`` and ``FEATURES_B`` are the cohort
presets; :func:`features_a` and :func:`features_b` give the full 139- and
197-column tables (profile plus derived features, in a fixed order that the
model bundles rely on).

``a ⊘ b`` in the docstrings is :func:`seqscore.functions.scalars.safe_div`,
``a / (b + 1e-6)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqscore.functions import scalars as S
from seqscore.operators.derive import Derived, derive, feature
from seqscore.operators.profiles import PROFILE_A, PROFILE_B, Spec, profile

EPS = S.EPS


def age_bins(age: str = "Age_num", squared: bool = False) -> list[Derived]:
    """``Age_bin_{20s,30s,40s,50plus}`` flags; with ``squared`` also ``Age_squared`` and ``Age_log``."""
    out = [
        feature("Age_bin_20s", [age], lambda a: S.flag(a < 30)),
        feature("Age_bin_30s", [age], lambda a: S.flag((a >= 30) & (a < 40))),
        feature("Age_bin_40s", [age], lambda a: S.flag((a >= 40) & (a < 50))),
        feature("Age_bin_50plus", [age], lambda a: S.flag(a >= 50)),
    ]
    if squared:
        out += [
            feature("Age_squared", [age], lambda a: S.square(a)),
            feature("Age_log", [age], lambda a: S.log_abs(a)),
        ]
    return out


def calendar_features(year: str = "Year", month: str = "Month") -> list[Derived]:
    """``YearMonthIndex`` = 12 year + month; ``Season_{sin,cos}`` of the month angle."""
    return [
        feature("YearMonthIndex", [year, month], lambda y, m: (y * 12 + m).cast("double")),
        feature("Season_sin", [year, month], lambda y, m: S.seasonal(m)[0]),
        feature("Season_cos", [year, month], lambda y, m: S.seasonal(m)[1]),
    ]


def speed_accuracy(block: str, rt: str, rate: str) -> list[Derived]:
    """``{block}_speed_acc_tradeoff`` = rt ⊘ rate and ``{block}_efficiency`` = rate ⊘ rt."""
    return [
        feature(f"{block}_speed_acc_tradeoff", [rt, rate], lambda t, r: S.safe_div(t, r)),
        feature(f"{block}_efficiency", [rt, rate], lambda t, r: S.safe_div(r, t)),
    ]


def variation(block: str) -> list[Derived]:
    """``{block}_rt_cv`` = std ⊘ mean and ``{block}_rt_stability`` = 1 ⊘ (1 + cv)."""
    m, s = f"{block}_rt_mean", f"{block}_rt_std"
    return [
        feature(f"{block}_rt_cv", [m, s], lambda mean, std: S.safe_div(std, mean)),
        feature(
            f"{block}_rt_stability", [m, s], lambda mean, std: S.safe_div(F.lit(1.0), 1.0 + S.safe_div(std, mean))
        ),
    ]


def contrast_magnitude(name: str, diff: str) -> list[Derived]:
    """``{name}`` = |diff| and ``{name}_sq`` its square."""
    return [
        feature(name, [diff], lambda d: F.abs(d)),
        feature(f"{name}_sq", [diff], lambda d: S.square(F.abs(d))),
    ]


def adaptation(block: str) -> list[Derived]:
    """``{block}_rt_adaptation`` = second - first half, and that ⊘ first half."""
    f, s = f"{block}_rt_first_half", f"{block}_rt_second_half"
    return [
        feature(f"{block}_rt_adaptation", [f, s], lambda a, b: b - a),
        feature(f"{block}_rt_adaptation_rate", [f, s], lambda a, b: S.safe_div(b - a, a)),
    ]


def range_ratios(block: str) -> list[Derived]:
    """``{block}_rt_extreme_ratio`` = range ⊘ mean, ``{block}_rt_norm_range`` = range ⊘ std."""
    r, m, s = f"{block}_rt_range", f"{block}_rt_mean", f"{block}_rt_std"
    return [
        feature(f"{block}_rt_extreme_ratio", [r, m], lambda a, b: S.safe_div(a, b)),
        feature(f"{block}_rt_norm_range", [r, m, s], lambda a, _, c: S.safe_div(a, c)),
    ]


def pair_comparison(prefix: str, x: str, y: str, parts: list[str]) -> list[Derived]:
    """Comparisons of ``x`` with ``y``: ratio (x ⊘ y), diff, geometric mean, harmonic mean."""
    makers = {
        "ratio": lambda a, b: S.safe_div(a, b),
        "diff": lambda a, b: a - b,
        "geometric_mean": lambda a, b: S.sqrt_nonneg(a * b),
        "harmonic": lambda a, b: S.safe_div(2 * (a * b), a + b),
    }
    return [feature(f"{prefix}_{p}", [x, y], makers[p]) for p in parts]


def robustness(block: str) -> list[Derived]:
    """``{block}_rt_robustness`` = median ⊘ mean; ``{block}_rt_skew_indicator`` = (mean - median) ⊘ std."""
    med, m, s = f"{block}_rt_median", f"{block}_rt_mean", f"{block}_rt_std"
    return [
        feature(f"{block}_rt_robustness", [med, m], lambda a, b: S.safe_div(a, b)),
        feature(f"{block}_rt_skew_indicator", [med, m, s], lambda a, b, c: S.safe_div(b - a, c)),
    ]


def iqr_ratio(block: str) -> list[Derived]:
    """``{block}_rt_iqr_std_ratio`` = iqr ⊘ std."""
    return [
        feature(f"{block}_rt_iqr_std_ratio", [f"{block}_rt_iqr", f"{block}_rt_std"], lambda a, b: S.safe_div(a, b))
    ]


def task_balance(block: str) -> list[Derived]:
    """``{block}_task_consistency`` = 1 - |t1 - t2|; ``{block}_task_balance`` = min ⊘ (max + 1e-6)."""
    t1, t2 = f"{block}_acc_task1", f"{block}_acc_task2"

    def balance(a, b):
        return F.when(a.isNotNull() & b.isNotNull(), S.safe_div(F.least(a, b), F.greatest(a, b) + EPS))

    return [
        feature(f"{block}_task_consistency", [t1, t2], lambda a, b: 1.0 - F.abs(a - b)),
        feature(f"{block}_task_balance", [t1, t2], balance),
    ]


def task_switching(block: str) -> list[Derived]:
    """``{block}_task_switch_cost`` = |t1 - t2| and ``_direction`` = t1 - t2."""
    t1, t2 = f"{block}_acc_task1", f"{block}_acc_task2"
    return [
        feature(f"{block}_task_switch_cost", [t1, t2], lambda a, b: F.abs(a - b)),
        feature(f"{block}_task_switch_direction", [t1, t2], lambda a, b: a - b),
    ]


def switch_change(first: str = "B1_task_switch_cost", second: str = "B2_task_switch_cost") -> list[Derived]:
    """``B12_task_switch_change`` = cost2 - cost1; ``B12_task_switch_stability`` = 1 - |cost1 - cost2|."""
    return [
        feature("B12_task_switch_change", [first, second], lambda a, b: b - a),
        feature("B12_task_switch_stability", [first, second], lambda a, b: 1.0 - F.abs(a - b)),
    ]


def stage_gap(prefix: str, earlier: str, later: str, reverse: bool = False) -> list[Derived]:
    """``{prefix}_gap`` = later - earlier and ``{prefix}_rate`` = gap ⊘ earlier.

    With ``reverse`` the gap is earlier - later (a decline), still over earlier.
    """
    if reverse:
        return [
            feature(f"{prefix}_gap", [earlier, later], lambda e, l: e - l),
            feature(f"{prefix}_rate", [earlier, later], lambda e, l: S.safe_div(e - l, e)),
        ]
    return [
        feature(f"{prefix}_gap", [earlier, later], lambda e, l: l - e),
        feature(f"{prefix}_rate", [earlier, later], lambda e, l: S.safe_div(l - e, e)),
    ]


def three_mean(name: str, cols: list[str]) -> Derived:
    """(x + y + z) / 3, NULL if any is NULL."""
    return feature(name, cols, lambda x, y, z: (x + y + z) / 3.0)


def three_std(name: str, cols: list[str], one_minus: bool = False) -> Derived:
    """Sample std of the non-NULL values among the inputs (or 1 minus it)."""
    if one_minus:
        return feature(name, cols, lambda *c: 1.0 - S.sample_std_of(list(c)))
    return feature(name, cols, lambda *c: S.sample_std_of(list(c)))


def time_progression(prefix: str, cols: list[str]) -> list[Derived]:
    """``{prefix}_rt_{progression,variability,acceleration}`` over three rt means."""
    return [
        feature(f"{prefix}_rt_progression", cols, lambda x, y, z: (y - x) + (z - y)),
        three_std(f"{prefix}_rt_variability", cols),
        feature(f"{prefix}_rt_acceleration", cols, lambda x, y, z: (z - y) - (y - x)),
    ]


def accuracy_progression(cols: list[str]) -> list[Derived]:
    """``B345_acc_{decline,stability,monotonic}`` over three accuracy rates."""
    return [
        feature("B345_acc_decline", cols, lambda x, y, z: x - z),
        three_std("B345_acc_stability", cols, one_minus=True),
        feature("B345_acc_monotonic", cols, lambda x, y, z: S.flag((x >= y) & (y >= z))),
    ]


def attention_summary(cols: list[str]) -> list[Derived]:
    """``B678_acc_{consistency,min,mean,decline,monotonic}`` over three attention rates."""
    return [
        three_std("B678_acc_consistency", cols, one_minus=True),
        feature("B678_acc_min", cols, lambda x, y, z: F.least(x, y, z)),
        three_mean("B678_acc_mean", cols),
        feature("B678_acc_decline", cols, lambda x, y, z: x - z),
        feature("B678_acc_monotonic", cols, lambda x, y, z: S.flag((x >= y) & (y >= z))),
    ]


def attention_changes(cols: list[str]) -> list[Derived]:
    """Step changes of the attention rates and their range.

    The range is NULL when the first rate is; otherwise it is taken over the
    first rate and whichever of the others are present.
    """
    return [
        feature("B67_acc_change", cols, lambda x, y, z: y - x),
        feature("B78_acc_change", cols, lambda x, y, z: z - y),
        feature("B678_acc_change_consistency", cols, lambda x, y, z: 1.0 - F.abs((y - x) - (z - y))),
        feature(
            "B678_acc_range", cols, lambda x, y, z: F.when(x.isNotNull(), F.greatest(x, y, z) - F.least(x, y, z))
        ),
    ]


def step_change_rates(m: str, cols: list[str]) -> list[Derived]:
    """``B34_{m}_change_rate`` = (y - x) ⊘ x and ``B45_{m}_change_rate`` = (z - y) ⊘ y."""
    return [
        feature(f"B34_{m}_change_rate", cols, lambda x, y, z: S.safe_div(y - x, x)),
        feature(f"B45_{m}_change_rate", cols, lambda x, y, z: S.safe_div(z - y, y)),
    ]


def pool_summary(prefix: str, members: list[str], stats: dict[str, str]) -> list[Derived]:
    """Row-wise statistics across ``members``, NULLs skipped.

    ``stats`` maps an output name to one of mean, std (sample), min, max,
    range or cv (std ⊘ mean). Members absent from the table are left out.
    """
    arr = f"__pool_{prefix}"
    out = [feature(arr, members, lambda *c: F.array_compact(F.array(*[x.cast("double") for x in c])), optional=True, internal=True)]
    mean_name = next((n for n, s in stats.items() if s == "mean"), f"__pool_{prefix}_mean")
    std_name = next((n for n, s in stats.items() if s == "std"), f"__pool_{prefix}_std")
    if mean_name.startswith("__"):
        out.append(feature(mean_name, [arr], S.pool_mean, internal=True))
    for name, st in stats.items():
        if st == "mean":
            out.append(feature(name, [arr], S.pool_mean))
        elif st == "std":
            out.append(feature(name, [arr, mean_name], lambda a, m: S.pool_sample_std(a, m)))
        elif st == "min":
            out.append(feature(name, [arr], lambda a: F.array_min(a)))
        elif st == "max":
            out.append(feature(name, [arr], lambda a: F.array_max(a)))
        elif st == "range":
            out.append(feature(name, [arr], lambda a: F.array_max(a) - F.array_min(a)))
        elif st == "cv":
            out.append(feature(name, [std_name, mean_name], lambda s, m: S.safe_div(s, m)))
        else:
            raise ValueError(f"unknown pool statistic {st}")
    return out


def weighted_risk(name: str, parts: list[tuple[str, float, bool]]) -> Derived:
    """Weighted sum of ``(column, weight, inverted)`` parts, a NULL input read as 0.

    An inverted part contributes ``weight * (1 - x)``.
    """
    cols = [c for c, _, _ in parts]

    def fn(*xs):
        total = F.lit(0.0)
        for x, (_, w, inv) in zip(xs, parts):
            v = F.coalesce(x, F.lit(0.0))
            total = total + (w * (1.0 - v) if inv else w * v)
        return total

    return feature(name, cols, fn)


def component_risks() -> list[Derived]:
    """Sequential-decline, attention and task-switch risks of cohort B."""

    def z():
        return F.lit(0.0)

    return [
        feature(
            "Sequential_decline_risk",
            ["B123_acc_total_change", "B345_acc_decline"],
            lambda a, b: (F.coalesce(a, z()) + F.coalesce(b, z())) / 2.0,
        ),
        feature(
            "Attention_risk",
            ["B678_acc_min", "B678_acc_consistency"],
            lambda m, c: (1 - F.coalesce(m, F.lit(1.0))) * 0.6 + (1 - F.coalesce(c, F.lit(1.0))) * 0.4,
        ),
        feature(
            "Task_switch_risk",
            ["B1_task_switch_cost", "B2_task_switch_cost"],
            lambda a, b: (F.coalesce(a, z()) + F.coalesce(b, z())) / 2.0,
        ),
    ]


def composite_risk() -> list[Derived]:
    """``TypeB_comprehensive_risk``: .3 sequential + .3 attention + .2 switch + .2 RiskScore_B."""
    parts = [
        ("Sequential_decline_risk", 0.3),
        ("Attention_risk", 0.3),
        ("Task_switch_risk", 0.2),
        ("RiskScore_B", 0.2),
    ]

    def fn(*xs):
        total = F.lit(0.0)
        for x, (_, w) in zip(xs, parts):
            total = total + w * F.coalesce(x, F.lit(0.0))
        return total

    return [feature("TypeB_comprehensive_risk", [c for c, _ in parts], fn, optional=True)]


def age_interaction(name: str, other: str, age: str = "Age_num", squared: bool = False) -> list[Derived]:
    """``name`` = age times ``other``; with ``squared`` also ``{name}_sq``."""
    out = [feature(name, [age, other], lambda a, x: a * x)]
    if squared:
        out.append(feature(f"{name}_sq", [age, other], lambda a, x: S.square(a * x)))
    return out


def nonlinear(col: str, sqrt: bool = True) -> list[Derived]:
    """``{col}_log`` = ln(1 + |x|) and ``{col}_sqrt`` (NULL for negative x)."""
    out = [feature(f"{col}_log", [col], S.log_abs)]
    if sqrt:
        out.append(feature(f"{col}_sqrt", [col], S.sqrt_nonneg))
    return out


# ---------------------------------------------------------------------------
# Cohort presets, in output order
# ---------------------------------------------------------------------------

A_CONSISTENCY = ["A1_rt_consistency", "A2_rt_consistency", "A3_rt_consistency", "A4_rt_consistency", "A5_acc_consistency"]
A_ACCURACY = ["A1_resp_rate", "A2_resp_rate", "A4_acc_rate", "A5_acc_rate"]
A_RT_MEANS = ["A1_rt_mean", "A2_rt_mean", "A3_rt_mean", "A4_rt_mean"]
A_CONSISTENCY_SUMMARY = ["A_consistency_mean", "A_consistency_std", "A_consistency_min", "A_consistency_range"]


def _features_a() -> list[Derived]:
    f: list[Derived] = []
    f += age_bins()
    f += calendar_features()
    f += speed_accuracy("A1", "A1_rt_mean", "A1_resp_rate")
    f += speed_accuracy("A2", "A2_rt_mean", "A2_resp_rate")
    f += speed_accuracy("A4", "A4_rt_mean", "A4_acc_rate")
    for k in ("A1", "A3", "A4"):
        f += variation(k)
    f += contrast_magnitude("A1_rt_side_gap_abs", "A1_rt_side_diff")
    f += contrast_magnitude("A2_rt_cond1_gap_abs", "A2_rt_cond1_diff")
    f += contrast_magnitude("A4_stroop_gap_abs", "A4_stroop_diff")
    for k in ("A1", "A2", "A4"):
        f += adaptation(k)
    for k in ("A1", "A3"):
        f += range_ratios(k)
    f += pair_comparison("A1_A4_rt", "A1_rt_mean", "A4_rt_mean", ["ratio", "diff", "geometric_mean"])
    f += pair_comparison("A3_A4_rt", "A3_rt_mean", "A4_rt_mean", ["ratio", "diff"])
    f += pair_comparison("A1_A4_acc", "A1_resp_rate", "A4_acc_rate", ["ratio", "harmonic"])
    for k in ("A3", "A4"):
        f += robustness(k)
    for k in ("A1", "A3", "A4"):
        f += iqr_ratio(k)
    f += pool_summary(
        "A_consistency",
        A_CONSISTENCY,
        {"A_consistency_mean": "mean", "A_consistency_std": "std", "A_consistency_min": "min", "A_consistency_range": "range"},
    )
    f += pool_summary(
        "A_accuracy",
        A_ACCURACY,
        {"A_overall_acc": "mean", "A_overall_acc_min": "min", "A_overall_acc_std": "std", "A_overall_acc_range": "range"},
    )
    f += pool_summary(
        "A_rt",
        A_RT_MEANS,
        {
            "A_overall_rt_mean": "mean",
            "A_overall_rt_std": "std",
            "A_overall_rt_min": "min",
            "A_overall_rt_max": "max",
            "A_overall_rt_range": "range",
            "A_overall_rt_cv": "cv",
        },
    )
    f += pool_summary("A_overall_consistency", A_CONSISTENCY + A_CONSISTENCY_SUMMARY, {"A_overall_consistency": "mean"})
    f.append(
        weighted_risk(
            "A_risk_score",
            [
                ("A_overall_rt_cv", 0.2, False),
                ("A_overall_acc", 0.3, True),
                ("A_overall_consistency", 0.2, True),
                ("A_overall_acc_min", 0.3, True),
            ],
        )
    )
    f += age_interaction("Age_overall_rt_interaction", "A_overall_rt_mean", squared=True)
    f += age_interaction("Age_A4_rt_interaction", "A4_rt_mean")
    f += age_interaction("Age_consistency_interaction", "A_overall_consistency")
    f += age_interaction("Age_acc_interaction", "A_overall_acc")
    f += nonlinear("A1_rt_mean")
    f += nonlinear("A4_rt_mean")
    return f


B_ACC_POOL = [
    "B1_acc_task1", "B1_acc_task2", "B1_acc_task1_consistency", "B1_acc_task2_consistency",
    "B2_acc_task1", "B2_acc_task2", "B2_acc_task1_consistency", "B2_acc_task2_consistency",
    "B3_acc_rate", "B3_acc_consistency", "B3_acc_trend",
    "B4_acc_rate", "B4_acc_consistency", "B4_acc_trend",
    "B5_acc_rate", "B5_acc_consistency", "B5_acc_trend",
    "B6_acc_rate", "B7_acc_rate", "B8_acc_rate",
    "B6_acc_consistency", "B7_acc_consistency", "B8_acc_consistency",
    "B6_acc_trend", "B7_acc_trend", "B8_acc_trend",
    "B1_speed_acc_tradeoff", "B3_speed_acc_tradeoff", "B4_speed_acc_tradeoff", "B5_speed_acc_tradeoff",
    "B1_B2_acc_gap", "B1_B2_acc_rate", "B3_B5_acc_gap", "B3_B5_acc_rate",
    "B345_acc_mean", "B345_acc_std", "B345_acc_decline", "B345_acc_stability", "B345_acc_monotonic",
    "B678_acc_consistency", "B678_acc_min", "B678_acc_mean", "B678_acc_decline", "B678_acc_monotonic",
]
B_RT_MEANS = ["B1_rt_mean", "B2_rt_mean", "B3_rt_mean", "B4_rt_mean", "B5_rt_mean", "B345_rt_mean"]
B_CONSISTENCY_POOL = [
    "B1_rt_consistency", "B1_acc_task1_consistency", "B1_acc_task2_consistency",
    "B2_rt_consistency", "B2_acc_task1_consistency", "B2_acc_task2_consistency",
    "B3_rt_consistency", "B3_acc_consistency",
    "B4_rt_consistency", "B4_acc_consistency",
    "B5_rt_consistency", "B5_acc_consistency",
    "B6_acc_consistency", "B7_acc_consistency", "B8_acc_consistency",
    "B1_B2_consistency_diff", "B1_B2_consistency_ratio",
    "B1_task_consistency", "B2_task_consistency",
    "B678_acc_consistency",
]
B_TREND_POOL = [
    "B1_rt_trend", "B2_rt_trend",
    "B3_rt_trend", "B3_acc_trend",
    "B4_rt_trend", "B4_acc_trend",
    "B5_rt_trend", "B5_acc_trend",
    "B6_acc_trend", "B7_acc_trend", "B8_acc_trend",
]


def _features_b() -> list[Derived]:
    acc345 = ["B3_acc_rate", "B4_acc_rate", "B5_acc_rate"]
    rt345 = ["B3_rt_mean", "B4_rt_mean", "B5_rt_mean"]
    rt123 = ["B1_rt_mean", "B2_rt_mean", "B3_rt_mean"]
    acc123 = ["B1_acc_task1", "B2_acc_task1", "B3_acc_rate"]
    acc678 = ["B6_acc_rate", "B7_acc_rate", "B8_acc_rate"]
    cons678 = ["B6_acc_consistency", "B7_acc_consistency", "B8_acc_consistency"]
    f: list[Derived] = []
    f += age_bins(squared=True)
    f += calendar_features()
    f += speed_accuracy("B1", "B1_rt_mean", "B1_acc_task1")
    for k in ("B3", "B4", "B5"):
        f += speed_accuracy(k, f"{k}_rt_mean", f"{k}_acc_rate")
    for k in ("B1", "B3", "B5"):
        f += variation(k)
    for k in ("B1", "B2"):
        f += adaptation(k)
    for k in ("B1", "B3"):
        f += range_ratios(k)
    f += pair_comparison("B1_B2_rt", "B1_rt_mean", "B2_rt_mean", ["ratio", "diff", "geometric_mean"])
    f += pair_comparison("B4_B5_rt", "B4_rt_mean", "B5_rt_mean", ["ratio", "diff"])
    f += pair_comparison("B1_B2_consistency", "B1_rt_consistency", "B2_rt_consistency", ["diff", "ratio"])
    for k in ("B1", "B2"):
        f += task_balance(k)
    f += stage_gap("B1_B2_acc", "B1_acc_task1", "B2_acc_task1")
    f += stage_gap("B1_B2_rt", "B1_rt_mean", "B2_rt_mean")
    f += stage_gap("B3_B5_acc", "B3_acc_rate", "B5_acc_rate", reverse=True)
    f += [three_mean("B345_acc_mean", acc345), three_std("B345_acc_std", acc345)]
    f += stage_gap("B3_B5_rt", "B3_rt_mean", "B5_rt_mean")
    f += [three_mean("B345_rt_mean", rt345), three_std("B345_rt_std", rt345)]
    f += time_progression("B123", rt123)
    f += time_progression("B345", rt345)
    f += accuracy_progression(acc345)
    f += attention_summary(acc678)
    f += robustness("B3")
    f += pool_summary(
        "B_acc",
        B_ACC_POOL,
        {
            "B_overall_acc": "mean",
            "B_overall_acc_std": "std",
            "B_overall_acc_min": "min",
            "B_overall_acc_max": "max",
            "B_overall_acc_range": "range",
            "B_overall_acc_cv": "cv",
        },
    )
    f += pool_summary(
        "B_rt",
        B_RT_MEANS,
        {
            "B_overall_rt_mean": "mean",
            "B_overall_rt_std": "std",
            "B_overall_rt_min": "min",
            "B_overall_rt_max": "max",
            "B_overall_rt_range": "range",
            "B_overall_rt_cv": "cv",
        },
    )
    f += pool_summary(
        "B_consistency",
        B_CONSISTENCY_POOL,
        {"B_overall_consistency": "mean", "B_overall_consistency_std": "std", "B_overall_consistency_min": "min"},
    )
    f += pool_summary("B_trend", B_TREND_POOL, {"B_overall_trend_mean": "mean", "B_overall_trend_std": "std"})
    f += [
        feature("B123_acc_monotonic_decline", acc123, lambda x, y, z: S.flag((x >= y) & (y >= z))),
        feature("B123_acc_total_change", acc123, lambda x, y, z: x - z),
        feature("B123_acc_change_rate", acc123, lambda x, y, z: S.safe_div(x - z, x)),
        three_mean("B123_acc_mean", acc123),
        three_std("B123_acc_stability", acc123, one_minus=True),
        feature("B123_rt_monotonic_increase", rt123, lambda x, y, z: S.flag((x <= y) & (y <= z))),
        feature("B123_rt_total_change", rt123, lambda x, y, z: z - x),
        feature("B123_rt_change_rate", rt123, lambda x, y, z: S.safe_div(z - x, x)),
    ]
    f += step_change_rates("acc", acc345)
    f.append(
        feature(
            "B345_acc_change_acceleration",
            acc345,
            lambda x, y, z: S.safe_div(z - y, y) - S.safe_div(y - x, x),
        )
    )
    f += step_change_rates("rt", rt345)
    f.append(
        feature(
            "B345_rt_change_stability",
            rt345,
            lambda x, y, z: 1.0 - F.abs(S.safe_div(y - x, x) - S.safe_div(z - y, y)),
        )
    )
    for k in ("B1", "B2"):
        f += task_switching(k)
    f += switch_change()
    f += attention_changes(acc678)
    f += [
        three_mean("B678_consistency_mean", cons678),
        feature("B678_consistency_decline", cons678, lambda x, y, z: x - z),
    ]
    f.append(
        weighted_risk(
            "RiskScore_B",
            [
                ("B_overall_rt_cv", 0.25, False),
                ("B_overall_acc", 0.25, True),
                ("B_overall_consistency", 0.25, True),
                ("B_overall_acc_min", 0.25, True),
            ],
        )
    )
    f += component_risks()
    f += composite_risk()
    f += age_interaction("Age_overall_rt_interaction", "B_overall_rt_mean", squared=True)
    f += age_interaction("Age_overall_acc_interaction", "B_overall_acc")
    f += age_interaction("Age_consistency_interaction", "B_overall_consistency")
    f += age_interaction("Age_risk_interaction", "TypeB_comprehensive_risk")
    f += nonlinear("B1_rt_mean")
    f += nonlinear("B3_rt_mean")
    f += nonlinear("B_overall_rt_mean", sqrt=False)
    return f


FEATURES_A = _features_a()
FEATURES_B = _features_b()
FEATURES = {"A": FEATURES_A, "B": FEATURES_B}
PROFILE_SPECS = {"A": PROFILE_A, "B": PROFILE_B}


def _feature_columns(cohort: str) -> list[str]:
    """The names :func:`derive` emits for a full profile, following its skip rules."""
    names = ["Age_num", "Year", "Month"] + [n for n, _ in PROFILE_SPECS[cohort].outputs]
    available = set(names)
    for f in FEATURES[cohort]:
        if f.name in available:
            continue
        present = [c for c in f.inputs if c in available]
        if (f.optional and not present) or (not f.optional and len(present) != len(f.inputs)):
            continue
        available.add(f.name)
        if not f.internal:
            names.append(f.name)
    return names


# Every feature a cohort's table can hold, in table order.
FEATURE_COLUMNS = {c: _feature_columns(c) for c in ("A", "B")}


def derive_a(profiled: DataFrame) -> DataFrame:
    """Cohort A derived features appended to a cohort A profile."""
    return derive(profiled, FEATURES_A)


def derive_b(profiled: DataFrame) -> DataFrame:
    """Cohort B derived features appended to a cohort B profile."""
    return derive(profiled, FEATURES_B)


def needed_features(features: list[Derived], wanted: set[str]) -> set[str]:
    """Names of ``wanted`` and every column they are derived from, transitively."""
    need = set(wanted)
    for f in reversed(features):
        if f.name in need:
            need.update(f.inputs)
    return need


def feature_table(details: DataFrame, cohort: str, wanted: list[str] | None = None) -> DataFrame:
    """A cohort's feature table; with ``wanted``, only those features and what they need.

    Restricting the build keeps the plan small for reports that read a few
    columns: statistics and derived features nobody reads are never added.
    """
    spec = PROFILE_SPECS[cohort]
    derived = FEATURES[cohort]
    if wanted is None:
        return derive(profile(details, spec), derived)
    need = needed_features(derived, set(wanted))
    sub = Spec(outputs=[(n, st) for n, st in spec.outputs if n in need], sequence_columns=spec.sequence_columns)
    out = derive(profile(details, sub), [f for f in derived if f.name in need])
    keys = [c for c in details.columns if c not in set(spec.sequence_columns)]
    return out.select(*keys, *wanted)


def features_a(details: DataFrame) -> DataFrame:
    """The cohort A feature table: input keys plus 139 feature columns."""
    return feature_table(details, "A")


def features_b(details: DataFrame) -> DataFrame:
    """The cohort B feature table: input keys plus 197 feature columns."""
    return feature_table(details, "B")


FEATURE_BUILDERS = {"A": features_a, "B": features_b}
