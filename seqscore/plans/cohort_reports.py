"""Reports that compare groups of sittings: drift between training and exam, learning curves and age norms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.operators import drift, tables
from seqscore.operators.curves import trial_curves as curves
from seqscore.operators.features import FEATURE_BUILDERS
from seqscore.operators.norms import percentile_ranks
from seqscore.plans import duckdb_text as D
from seqscore.sources.tables import balanced, read_table

#: Each block's flag column and time column.
BLOCKS = {
    "A": {"A1": ("A1_3", "A1_4"), "A2": ("A2_3", "A2_4"), "A3": ("A3_5", "A3_7"), "A4": ("A4_3", "A4_5"), "A5": ("A5_2", None)},
    "B": {**{f"B{k}": (f"B{k}_1", f"B{k}_2") for k in range(1, 6)}, **{f"B{k}": (f"B{k}", None) for k in range(6, 9)}},
}
#: Codes of the outcome column that count as correct.
HITS = {"A3_5": ("1", "3")}


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each model feature's distribution moved from the training to the exam sittings, per cohort."""
    parts = []
    for cohort, build in FEATURE_BUILDERS.items():
        train, exam = (build(balanced(read_table(spark, root, f"{side}_{cohort.lower()}"))) for side in ("train", "exam"))
        moved = drift.feature_drift(train, exam, tables.numeric_feature_columns(train))
        parts.append(moved.select(F.lit(cohort).alias("cohort"), "*"))
    return parts[0].unionByName(parts[1])


def trial_curves(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and mean reaction time by trial in every block, for the risk group and for other drivers."""
    roster, parts = read_table(spark, root, "train_roster"), []
    for cohort, blocks in BLOCKS.items():
        used = [c for pair in blocks.values() for c in pair if c]
        details = balanced(read_table(spark, root, f"train_{cohort.lower()}").select("Test_id", *used))
        rows = tables.split_cohort(roster, cohort, ["Test_id", "Label"]).join(details, "Test_id")
        parts.append(curves(rows, blocks, "Label", HITS))
    return parts[0].unionByName(parts[1])


def _curve_sql(cohort: str, block: str, flag: str, time: str | None) -> str:
    split = lambda c: f"CASE WHEN coalesce({c}, '') = '' THEN []::VARCHAR[] ELSE string_split({c}, ',') END"
    times = D.masked_input(time) if time else "[]::DOUBLE[]"
    codes = ", ".join(f"'{c}'" for c in HITS.get(flag, ("1",)))
    return f"""
SELECT '{block}' AS block, trial, Label, count(flags[trial]) AS flags,
  count(*) FILTER (flags[trial] IN ({codes})) / nullif(count(flags[trial]), 0) AS hit_rate, count(times[trial]) AS times, avg(times[trial]) AS rt_mean
FROM (SELECT Label, {split(flag)} AS flags, {times} AS times, unnest(range(1, 1 + greatest(len({split(flag)}), len({times})))) AS trial
  FROM train_roster r JOIN train_{cohort.lower()} d ON r.Test_id = d.Test_id WHERE r.Test = '{cohort}')
GROUP BY trial, Label"""


TRIAL_CURVES_SQL = " UNION ALL ".join(_curve_sql(cohort, block, *columns) for cohort, blocks in BLOCKS.items() for block, columns in blocks.items())


def age_norms(spark: SparkSession, root: str) -> DataFrame:
    """The percentile of each exam sitting's mean reaction time in every timed block, among training sittings of its age band."""
    parts = []
    for cohort, blocks in BLOCKS.items():
        timed = {block: time for block, (_, time) in blocks.items() if time}
        train, exam = (balanced(read_table(spark, root, f"{side}_{cohort.lower()}")) for side in ("train", "exam"))
        parts.append(percentile_ranks(exam, train, timed))
    return parts[0].unionByName(parts[1])


def _norm_sql(cohort: str, block: str, time: str) -> str:
    means = lambda rows: f"SELECT *, {D.age()} AS Age_num, list_avg({D.numbers(time)}) AS rt FROM {rows}"
    return f"""
SELECT e.Test_id, '{block}' AS block, any_value(e.Age_num) AS Age_num, any_value(e.rt) AS rt_mean, count(t.rt) AS norm_rows,
  CASE WHEN any_value(e.rt) IS NOT NULL THEN 100 * (count(*) FILTER (t.rt > e.rt) + count(*) FILTER (t.rt = e.rt) / 2) / nullif(count(t.rt), 0) END AS percentile
FROM ({means(f"(SELECT row_number() OVER () AS row, * FROM exam_{cohort.lower()})")}) e
LEFT JOIN (SELECT Age_num, rt FROM ({means(f"(SELECT DISTINCT * FROM train_{cohort.lower()})")}) WHERE rt IS NOT NULL) t ON t.Age_num = e.Age_num
GROUP BY e.row, e.Test_id"""


AGE_NORMS_SQL = " UNION ALL ".join(_norm_sql(cohort, block, time) for cohort, blocks in BLOCKS.items() for block, (_, time) in blocks.items() if time)
