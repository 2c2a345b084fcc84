"""Per-sitting sequence reports over the detail tables.

Each report takes a SparkSession and the folder holding the tables
(``{root}/{table}.parquet``) and returns a lazy DataFrame with one row per
detail row. They are narrow projections of the profile engine, so Catalyst
reads only the packed columns a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqscore.functions import scalars as S
from seqscore.functions import sequences as Q
from seqscore.operators import profiles as P
from seqscore.plans import duckdb_text as D
from seqscore.sources.tables import balanced, read_table


def _details(spark: SparkSession, root: str, name: str) -> DataFrame:
    return balanced(read_table(spark, root, name))


def _stats(spark, root, table, cell, stats: dict[str, str]) -> DataFrame:
    return P.sequence_stats(_details(spark, root, table), cell, stats, keep=["Test_id"])


def parse_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Cohort B exam rows with each packed cell as an array of doubles (NULL for non-numbers)."""
    df = _details(spark, root, "exam_b")
    return df.select("Test_id", *[Q.positional_numbers(c).alias(c) for c in P.B_SEQUENCE_COLUMNS])


def seq_mean_std(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and population std of the A1 reaction times of each training row."""
    return _stats(spark, root, "train_a", "A1_4", {"n": "count", "mean": "mean", "std": "std"})


def seq_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, quartiles and IQR of the A3 reaction times of each training row."""
    return _stats(spark, root, "train_a", "A3_7", {"median": "median", "q25": "q25", "q75": "q75", "iqr": "iqr"})


def seq_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares slope of the A4 reaction times over trial order."""
    return _stats(spark, root, "train_a", "A4_5", {"trend": "trend"})


def seq_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and range of the B3 reaction times."""
    return _stats(spark, root, "train_b", "B3_2", {"min": "min", "max": "max", "range": "range"})


def seq_shape(spark: SparkSession, root: str) -> DataFrame:
    """Biased skewness and excess kurtosis of the A4 reaction times."""
    return _stats(spark, root, "train_a", "A4_5", {"skew": "skew", "kurtosis": "kurtosis"})


def seq_halves(spark: SparkSession, root: str) -> DataFrame:
    """First-half mean, second-half mean and relative change of the B1 reaction times."""
    return _stats(
        spark, root, "train_b", "B1_2", {"first_half": "first_half", "second_half": "second_half", "change_rate": "change_rate"}
    )


def seq_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Consistency ``1 / (1 + cv)`` of the B4 reaction times."""
    return _stats(spark, root, "train_b", "B4_2", {"consistency": "consistency"})


def seq_outlier_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of A1 reaction times more than two standard deviations from the mean."""
    return _stats(spark, root, "train_a", "A1_4", {"outliers": "outlier_count"})


def token_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of raw ``1`` tokens in the A1 response flags."""
    df = _details(spark, root, "train_a")
    return df.select("Test_id", Q.token_rate("A1_3").alias("rate"))


def token_set_rate(spark: SparkSession, root: str) -> DataFrame:
    """Valid-cue, invalid-cue and correct shares of the A3 outcome codes."""
    df = _details(spark, root, "train_a")
    return df.select(
        "Test_id",
        Q.token_set_rate("A3_5", ["1", "2"]).alias("valid_ratio"),
        Q.token_set_rate("A3_5", ["3", "4"]).alias("invalid_ratio"),
        Q.token_set_rate("A3_5", ["1", "3"]).alias("correct_ratio"),
    )


def decode_age(spark: SparkSession, root: str) -> DataFrame:
    """Numeric age of each training row's age band."""
    df = read_table(spark, root, "train_a")
    return df.select("Test_id", "Age", S.decode_age("Age").alias("Age_num"))


def split_period(spark: SparkSession, root: str) -> DataFrame:
    """Year and month of each training row's YYYYMM test month."""
    df = read_table(spark, root, "train_b")
    y, m = S.split_period("TestDate")
    return df.select("Test_id", y.alias("Year"), m.alias("Month"))


def _masked(spark, root, outputs: list[tuple[str, P.Stat]]) -> DataFrame:
    spec = P.Spec(outputs=outputs, decode_keys=False)
    return P.profile(_details(spark, root, "exam_a"), spec, keep=["Test_id"])


def masked_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean A1 reaction time on left-side and right-side trials, and their difference."""
    left = P.MaskedMean("A1_1", "A1_4", (1.0,))
    right = P.MaskedMean("A1_1", "A1_4", (2.0,))
    return _masked(spark, root, [("rt_left", left), ("rt_right", right), ("rt_side_diff", P.Diff(left, right))])


def masked_mean_in_set(spark: SparkSession, root: str) -> DataFrame:
    """A5 accuracy on no-change trials and on change trials (codes 2 to 4)."""
    return _masked(
        spark,
        root,
        [
            ("acc_nonchange", P.MaskedMean("A5_1", "A5_2", (1.0,))),
            ("acc_change", P.MaskedMean("A5_1", "A5_2", (2.0, 3.0, 4.0))),
        ],
    )


def masked_std(spark: SparkSession, root: str) -> DataFrame:
    """Population std of A1 reaction times on left-side and right-side trials."""
    return _masked(
        spark,
        root,
        [
            ("rt_left_std", P.MaskedStat("A1_1", "A1_4", (1.0,), "std")),
            ("rt_right_std", P.MaskedStat("A1_1", "A1_4", (2.0,), "std")),
        ],
    )


def masked_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Fastest and slowest A4 reaction time on incongruent Stroop trials."""
    return _masked(
        spark,
        root,
        [
            ("rt_min", P.MaskedStat("A4_1", "A4_5", (2.0,), "min")),
            ("rt_max", P.MaskedStat("A4_1", "A4_5", (2.0,), "max")),
        ],
    )


def condition_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Stroop interference and the two A2 condition effects (differences of masked means)."""

    def mm(c, v, code):
        return P.MaskedMean(c, v, (float(code),))

    return _masked(
        spark,
        root,
        [
            ("stroop_diff", P.Diff(mm("A4_1", "A4_5", 2), mm("A4_1", "A4_5", 1))),
            ("cond1_diff", P.Diff(mm("A2_1", "A2_4", 1), mm("A2_1", "A2_4", 3))),
            ("cond2_diff", P.Diff(mm("A2_2", "A2_4", 1), mm("A2_2", "A2_4", 3))),
        ],
    )


def _block(spark, root, table, spec: P.Spec, prefixes: tuple[str, ...], order: list[str] | None = None) -> DataFrame:
    outputs = [(n, s) for n, s in spec.outputs if n.startswith(prefixes)]
    out = P.profile(_details(spark, root, table), P.Spec(outputs=outputs, decode_keys=False), keep=["Test_id"])
    return out.select("Test_id", *(order or [n for n, _ in outputs]))


def a1_block_profile(spark: SparkSession, root: str) -> DataFrame:
    """The nineteen block A1 (simple reaction) statistics of each exam sitting."""
    return _block(spark, root, "exam_a", P.PROFILE_A, ("A1_",))


def a4_block_profile(spark: SparkSession, root: str) -> DataFrame:
    """The thirteen block A4 (Stroop) statistics of each exam sitting."""
    return _block(spark, root, "exam_a", P.PROFILE_A, ("A4_",))


def a5_block_profile(spark: SparkSession, root: str) -> DataFrame:
    """The six block A5 (change detection) statistics of each exam sitting."""
    return _block(spark, root, "exam_a", P.PROFILE_A, ("A5_",))


def b12_block_profile(spark: SparkSession, root: str) -> DataFrame:
    """The dual-task statistics of blocks B1 (fourteen) and B2 (thirteen) of each exam sitting."""
    return _block(spark, root, "exam_b", P.PROFILE_B, ("B1_", "B2_"))


def b678_block_profile(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy rate, consistency and trend of the attention blocks B6, B7 and B8."""
    order = [f"B{k}_acc_{s}" for k in (6, 7, 8) for s in ("rate", "consistency", "trend")]
    return _block(spark, root, "exam_b", P.PROFILE_B, ("B6_", "B7_", "B8_"), order)


def profile_a(spark: SparkSession, root: str) -> DataFrame:
    """The cohort A profile of every training row: keys, age, period and 64 statistics."""
    return P.profile_a(_details(spark, root, "train_a"))


def profile_b(spark: SparkSession, root: str) -> DataFrame:
    """The cohort B profile of every training row: keys, age, period and 66 statistics."""
    return P.profile_b(_details(spark, root, "train_b"))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# ---------------------------------------------------------------------------


def _plain_sql(table: str, cell: str, outputs: dict[str, str]) -> str:
    """One row per table row: Test_id and the named statistics of one cell's numbers."""
    stat = {
        "n": lambda: "n",
        "mean": lambda: D.s_mean("a"),
        "std": lambda: D.s_std("a"),
        "median": lambda: D.s_quantile("a", 0.5),
        "q25": lambda: D.s_quantile("a", 0.25),
        "q75": lambda: D.s_quantile("a", 0.75),
        "iqr": lambda: D.s_iqr("a", "n"),
        "trend": lambda: D.s_trend("a", "n"),
        "min": lambda: "list_min(a)",
        "max": lambda: "list_max(a)",
        "range": lambda: D.s_range("a"),
        "skew": lambda: D.s_skew("a", "n"),
        "kurtosis": lambda: D.s_kurtosis("a", "n"),
        "first_half": lambda: D.s_first_half("a", "n"),
        "second_half": lambda: D.s_second_half("a", "n"),
        "change_rate": lambda: D.s_change_rate("a", "n"),
        "consistency": lambda: D.s_consistency("a", "n"),
        "outliers": lambda: D.s_outliers("a", "n"),
    }
    cols = ",\n       ".join(f"{stat[s]()} AS {name}" for name, s in outputs.items())
    return (
        f"WITH p AS (SELECT Test_id, {D.numbers(cell)} AS a FROM {table}),\n"
        f"q AS (SELECT Test_id, a, CAST(coalesce(len(a), 0) AS BIGINT) AS n FROM p)\n"
        f"SELECT Test_id,\n       {cols}\nFROM q"
    )


SEQ_MEAN_STD_SQL = _plain_sql("train_a", "A1_4", {"n": "n", "mean": "mean", "std": "std"})
SEQ_QUANTILES_SQL = _plain_sql("train_a", "A3_7", {"median": "median", "q25": "q25", "q75": "q75", "iqr": "iqr"})
SEQ_TREND_SQL = _plain_sql("train_a", "A4_5", {"trend": "trend"})
SEQ_EXTREMES_SQL = _plain_sql("train_b", "B3_2", {"min": "min", "max": "max", "range": "range"})
SEQ_SHAPE_SQL = _plain_sql("train_a", "A4_5", {"skew": "skew", "kurtosis": "kurtosis"})
SEQ_HALVES_SQL = _plain_sql(
    "train_b", "B1_2", {"first_half": "first_half", "second_half": "second_half", "change_rate": "change_rate"}
)
SEQ_CONSISTENCY_SQL = _plain_sql("train_b", "B4_2", {"consistency": "consistency"})
SEQ_OUTLIER_COUNT_SQL = _plain_sql("train_a", "A1_4", {"outliers": "outliers"})

PARSE_SEQUENCES_SQL = "SELECT Test_id, " + ", ".join(
    f"{D.positional(c)} AS {c}" for c in P.B_SEQUENCE_COLUMNS
) + " FROM exam_b"

TOKEN_RATE_SQL = f"SELECT Test_id, {D.rate('A1_3')} AS rate FROM train_a"

TOKEN_SET_RATE_SQL = (
    f"SELECT Test_id, {D.rate('A3_5', ('1', '2'))} AS valid_ratio, {D.rate('A3_5', ('3', '4'))} AS invalid_ratio, "
    f"{D.rate('A3_5', ('1', '3'))} AS correct_ratio FROM train_a"
)

DECODE_AGE_SQL = f"SELECT Test_id, Age, {D.age('Age')} AS Age_num FROM train_a"

SPLIT_PERIOD_SQL = "SELECT Test_id, CAST(TestDate // 100 AS INTEGER) AS Year, CAST(TestDate % 100 AS INTEGER) AS Month FROM train_b"


def _masked_sql(select: str) -> str:
    return f"SELECT Test_id, {select} FROM exam_a"


def _mi(c: str) -> str:
    return D.masked_input(c)


MASKED_MEAN_SQL = (
    f"WITH m AS (SELECT Test_id, {D.m_mean(_mi('A1_1'), _mi('A1_4'), (1,))} AS rt_left, "
    f"{D.m_mean(_mi('A1_1'), _mi('A1_4'), (2,))} AS rt_right FROM exam_a)\n"
    "SELECT Test_id, rt_left, rt_right, rt_left - rt_right AS rt_side_diff FROM m"
)

MASKED_MEAN_IN_SET_SQL = _masked_sql(
    f"{D.m_mean(_mi('A5_1'), _mi('A5_2'), (1,))} AS acc_nonchange, "
    f"{D.m_mean(_mi('A5_1'), _mi('A5_2'), (2, 3, 4))} AS acc_change"
)

MASKED_STD_SQL = _masked_sql(
    f"{D.m_std(_mi('A1_1'), _mi('A1_4'), (1,))} AS rt_left_std, {D.m_std(_mi('A1_1'), _mi('A1_4'), (2,))} AS rt_right_std"
)

MASKED_MIN_MAX_SQL = _masked_sql(
    f"{D.m_min(_mi('A4_1'), _mi('A4_5'), (2,))} AS rt_min, {D.m_max(_mi('A4_1'), _mi('A4_5'), (2,))} AS rt_max"
)


def _contrast(c: str, v: str, hi: int, lo: int) -> str:
    return f"({D.m_mean(_mi(c), _mi(v), (hi,))} - {D.m_mean(_mi(c), _mi(v), (lo,))})"


CONDITION_CONTRAST_SQL = _masked_sql(
    f"{_contrast('A4_1', 'A4_5', 2, 1)} AS stroop_diff, {_contrast('A2_1', 'A2_4', 1, 3)} AS cond1_diff, "
    f"{_contrast('A2_2', 'A2_4', 1, 3)} AS cond2_diff"
)

A5_BLOCK_PROFILE_SQL = (
    f"WITH p AS (SELECT Test_id, A5_1, A5_2, A5_3, {D.numbers('A5_2')} AS a FROM exam_a),\n"
    "q AS (SELECT *, CAST(coalesce(len(a), 0) AS BIGINT) AS n FROM p)\n"
    f"SELECT Test_id, {D.rate('A5_2')} AS A5_acc_rate, {D.rate('A5_3')} AS A5_resp2_rate, "
    f"{D.m_mean(_mi('A5_1'), _mi('A5_2'), (1,))} AS A5_acc_nonchange, "
    f"{D.m_mean(_mi('A5_1'), _mi('A5_2'), (2, 3, 4))} AS A5_acc_change, "
    f"{D.s_consistency('a', 'n')} AS A5_acc_consistency, {D.s_trend('a', 'n')} AS A5_acc_trend FROM q"
)


def _b678_sql() -> str:
    parts = []
    for k in ("B6", "B7", "B8"):
        parts.append(
            f"{D.rate(k)} AS {k}_acc_rate, {D.s_consistency(f'a_{k}', f'n_{k}')} AS {k}_acc_consistency, "
            f"{D.s_trend(f'a_{k}', f'n_{k}')} AS {k}_acc_trend"
        )
    arrays = ", ".join(f"{D.numbers(k)} AS a_{k}" for k in ("B6", "B7", "B8"))
    counts = ", ".join(f"CAST(coalesce(len(a_{k}), 0) AS BIGINT) AS n_{k}" for k in ("B6", "B7", "B8"))
    return (
        f"WITH p AS (SELECT Test_id, B6, B7, B8, {arrays} FROM exam_b),\n"
        f"q AS (SELECT *, {counts} FROM p)\n"
        f"SELECT Test_id, {', '.join(parts)} FROM q"
    )


B678_BLOCK_PROFILE_SQL = _b678_sql()
