"""Metric, calibration and selection reports on a simple error-rate screen.

The screen scores a cohort A sitting by its Stroop error rate,
``p = 1 - share of '1' tokens in A4_3``. It needs no model, so it exercises the
metric and calibration operators on the real tables: the scored set is the
cohort A training roster joined to its detail rows (a repeated detail row
counts twice), without rows whose A4_3 cell is missing or empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.operators import calibration, metrics, selection, tables
from seqscore.operators import profiles as P
from seqscore.plans import duckdb_text as D
from seqscore.sources.tables import balanced, read_table


def scored_screen(spark: SparkSession, root: str) -> DataFrame:
    """``Test_id``, ``y`` (label) and ``p`` (screen score) of the cohort A training pairs."""
    roster = tables.split_cohort(read_table(spark, root, "train_roster"), "A").select("Test_id", "Label")
    details = read_table(spark, root, "train_a").select("Test_id", "A4_3")
    joined = roster.join(details, "Test_id", "inner")
    return joined.select("Test_id", F.col("Label").alias("y"), metrics.screen_score("A4_3").alias("p")).filter(
        F.col("p").isNotNull()
    )


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC (ties half) of the screen against the training labels."""
    return metrics.roc_auc(scored_screen(spark, root))


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    """Brier score of the screen."""
    return metrics.brier_score(scored_screen(spark, root))


def calibration_error(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin reliability table of the screen; the weighted gaps sum to the ECE."""
    return metrics.calibration_table(scored_screen(spark, root))


def combined_score(spark: SparkSession, root: str) -> DataFrame:
    """AUC, Brier score, ECE and their combined score for the screen."""
    return metrics.combined_score(scored_screen(spark, root))


def approx_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the screen from a 1000-bin score histogram."""
    return metrics.binned_auc(scored_screen(spark, root), bins=1000)


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """The non-decreasing least-squares map from screen score to label rate, per distinct score."""
    return calibration.isotonic_table(scored_screen(spark, root))


def apply_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated screen of every cohort A exam sitting, using the fit on the training pairs."""
    model = calibration.fit_isotonic(scored_screen(spark, root))
    exam = read_table(spark, root, "exam_a").select("Test_id", metrics.screen_score("A4_3").alias("p"))
    return calibration.apply_calibration(exam, model, "p", "calibrated").select("Test_id", "p", "calibrated")


SCREEN_FEATURES = [
    ("f1", P.Plain("A1_4", "mean")),
    ("f2", P.Plain("A1_4", "median")),
    ("f3", P.Plain("A2_4", "mean")),
    ("f4", P.Plain("A3_7", "mean")),
    ("f5", P.Plain("A4_5", "mean")),
    ("f6", P.Rate("A4_3")),
]


def prune_correlated(spark: SparkSession, root: str) -> DataFrame:
    """Which of six cohort A screen features survive the |r| > 0.95 rule, walking in order."""
    details = balanced(read_table(spark, root, "exam_a"))
    feats = P.profile(details, P.Spec(outputs=SCREEN_FEATURES, decode_keys=False), keep=["Test_id"])
    return selection.prune_correlated(feats, [n for n, _ in SCREEN_FEATURES], 0.95)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five label-stratified, seeded folds of the cohort A training roster."""
    roster = tables.split_cohort(read_table(spark, root, "train_roster"), "A").select("Test_id", "Label")
    return selection.stratified_folds(roster, "Label", "Test_id", k=5, seed=42).select("Test_id", "fold")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# ---------------------------------------------------------------------------

# The scored set: cohort A training pairs with label y and screen score p.
_SCREEN = (
    "WITH s AS (SELECT r.Label AS y, 1 - " + D.rate("d.A4_3") + " AS p "
    "FROM train_roster r JOIN train_a d ON r.Test_id = d.Test_id WHERE r.Test = 'A'),\n"
    "t AS (SELECT y, p FROM s WHERE p IS NOT NULL)"
)

# Bin = number of inner edges i * 0.1 (in double precision) at or below p.
_BIN = " + ".join(f"CAST(p >= {i}.0 * CAST(0.1 AS DOUBLE) AS INTEGER)" for i in range(1, 10))

ROC_AUC_SQL = (
    _SCREEN
    + """,
c AS (SELECT p, sum(y) AS pos, sum(1 - y) AS neg FROM t GROUP BY p),
w AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM w"""
)

BRIER_SCORE_SQL = _SCREEN + "\nSELECT CAST(count(*) AS BIGINT) AS rows, avg((p - y) * (p - y)) AS brier FROM t"

CALIBRATION_ERROR_SQL = (
    _SCREEN
    + f""",
b AS (SELECT CAST({_BIN} AS INTEGER) AS bin, p, y FROM t),
g AS (SELECT bin, CAST(count(*) AS BIGINT) AS rows, avg(p) AS mean_p, avg(y) AS mean_y FROM b GROUP BY bin)
SELECT bin, rows, mean_p, mean_y, rows / (SELECT count(*) FROM t) * abs(mean_y - mean_p) AS weighted_gap FROM g"""
)

COMBINED_SCORE_SQL = (
    _SCREEN
    + f""",
c AS (SELECT p, sum(y) AS pos, sum(1 - y) AS neg FROM t GROUP BY p),
w AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM w),
br AS (SELECT avg((p - y) * (p - y)) AS brier FROM t),
g AS (SELECT CAST({_BIN} AS INTEGER) AS bin, count(*) AS rows, avg(p) AS mp, avg(y) AS my FROM t GROUP BY 1),
e AS (SELECT sum(rows / (SELECT count(*) FROM t) * abs(my - mp)) AS ece FROM g)
SELECT auc, brier, ece, 0.5 * (1 - auc) + 0.25 * brier + 0.25 * ece AS combined FROM a, br, e"""
)


def _prune_sql() -> str:
    names = [n for n, _ in SCREEN_FEATURES]
    exprs = {
        "f1": D.s_mean(D.numbers("A1_4")),
        "f2": D.s_quantile(D.numbers("A1_4"), 0.5),
        "f3": D.s_mean(D.numbers("A2_4")),
        "f4": D.s_mean(D.numbers("A3_7")),
        "f5": D.s_mean(D.numbers("A4_5")),
        "f6": D.rate("A4_3"),
    }
    base = ", ".join(f"coalesce({exprs[n]}, 0.0) AS {n}" for n in names)
    pairs = " UNION ALL ".join(
        f"SELECT {i + 1} AS i, {j + 1} AS j, corr({a}, {b}) AS r FROM f"
        for j, b in enumerate(names)
        for i, a in enumerate(names)
        if i < j
    )
    feats = " UNION ALL ".join(f"SELECT {k + 1} AS position, '{n}' AS feature" for k, n in enumerate(names))
    return (
        f"WITH f AS (SELECT {base} FROM exam_a),\n"
        f"r AS ({pairs}),\n"
        f"n AS ({feats})\n"
        "SELECT CAST(position AS INTEGER) AS position, feature, "
        "NOT EXISTS (SELECT 1 FROM r WHERE r.j = n.position AND isfinite(r.r) AND abs(r.r) > 0.95) AS kept FROM n"
    )


PRUNE_CORRELATED_SQL = _prune_sql()
