"""Roster and detail-table reports: validation counts, joins, audits and label balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.operators import metrics, tables
from seqscore.operators.profiles import B_SEQUENCE_COLUMNS
from seqscore.plans import duckdb_text as D
from seqscore.sources.tables import read_table

# Each cohort A block's first condition column and its reaction-time column.
ALIGNMENT_PAIRS = {"A1": ("A1_1", "A1_4"), "A2": ("A2_1", "A2_4"), "A3": ("A3_1", "A3_7"), "A4": ("A4_1", "A4_5")}


def validate_roster(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of the training roster against the scoring preconditions."""
    return tables.roster_violations(read_table(spark, root, "train_roster"))


def attach_details(spark: SparkSession, root: str) -> DataFrame:
    """Each cohort A exam roster sitting with its detail row's driver, age band and month."""
    roster = read_table(spark, root, "exam_roster")
    details = read_table(spark, root, "exam_a")
    return tables.attach_details(roster, details, "A", ["PrimaryKey", "Age", "TestDate"])


def labelled_sittings(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training sittings of both cohorts with their detail keys."""
    roster = read_table(spark, root, "train_roster")
    details = {"A": read_table(spark, root, "train_a"), "B": read_table(spark, root, "train_b")}
    return tables.labelled_sittings(roster, details)


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exam roster ids without detail rows and detail ids without roster rows, per cohort."""
    roster = read_table(spark, root, "exam_roster")
    details = {"A": read_table(spark, root, "exam_a"), "B": read_table(spark, root, "exam_b")}
    return tables.orphan_audit(roster, details)


def detail_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Training A ids that occur more than once, with copy and distinct-row counts."""
    return tables.detail_key_audit(read_table(spark, root, "train_a"))


def alignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cohort A exam sittings whose time cell and first condition cell differ in trial count."""
    return tables.alignment_audit(read_table(spark, root, "exam_a"), ALIGNMENT_PAIRS)


def sequence_cell_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null, empty and malformed cell counts of every cohort B training sequence column."""
    return tables.sequence_cell_audit(read_table(spark, root, "train_b"), B_SEQUENCE_COLUMNS)


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Row count and positive rate of the training roster per cohort and overall."""
    return metrics.label_balance(read_table(spark, root, "train_roster"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)
# ---------------------------------------------------------------------------

VALIDATE_ROSTER_SQL = """
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS rows,
         CAST(count_if(Test_id IS NULL) AS BIGINT) AS null_ids,
         CAST(count_if(Test IS NULL OR Test NOT IN ('A', 'B')) AS BIGINT) AS bad_cohort
  FROM train_roster)
SELECT rows, null_ids, bad_cohort, null_ids = 0 AND bad_cohort = 0 AS valid FROM c
"""

ATTACH_DETAILS_SQL = """
SELECT r.Test_id, d.PrimaryKey, d.Age, d.TestDate, d.Test_id IS NOT NULL AS matched
FROM exam_roster r LEFT JOIN exam_a d ON r.Test_id = d.Test_id
WHERE r.Test = 'A'
"""

LABELLED_SITTINGS_SQL = """
SELECT r.Test_id, r.Test, r.Label, d.PrimaryKey, d.Age, d.TestDate
FROM train_roster r LEFT JOIN train_a d ON r.Test_id = d.Test_id WHERE r.Test = 'A'
UNION ALL
SELECT r.Test_id, r.Test, r.Label, d.PrimaryKey, d.Age, d.TestDate
FROM train_roster r LEFT JOIN train_b d ON r.Test_id = d.Test_id WHERE r.Test = 'B'
"""

ORPHAN_AUDIT_SQL = """
WITH ra AS (SELECT DISTINCT Test_id FROM exam_roster WHERE Test = 'A'),
     rb AS (SELECT DISTINCT Test_id FROM exam_roster WHERE Test = 'B'),
     da AS (SELECT DISTINCT Test_id FROM exam_a),
     db AS (SELECT DISTINCT Test_id FROM exam_b)
SELECT Test_id, 'A' AS cohort, 'no_detail' AS issue FROM ra WHERE Test_id NOT IN (SELECT Test_id FROM da)
UNION ALL SELECT Test_id, 'A', 'no_roster' FROM da WHERE Test_id NOT IN (SELECT Test_id FROM ra)
UNION ALL SELECT Test_id, 'B', 'no_detail' FROM rb WHERE Test_id NOT IN (SELECT Test_id FROM db)
UNION ALL SELECT Test_id, 'B', 'no_roster' FROM db WHERE Test_id NOT IN (SELECT Test_id FROM rb)
"""

DETAIL_KEY_AUDIT_SQL = """
WITH per_row AS (SELECT COLUMNS(*), count(*) AS __n FROM train_a GROUP BY ALL)
SELECT Test_id, CAST(sum(__n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY Test_id HAVING sum(__n) >= 2
"""


def _alignment_sql() -> str:
    parts = []
    for block, (cond, val) in ALIGNMENT_PAIRS.items():
        parts.append(
            f"SELECT Test_id, '{block}' AS block, CAST(len(string_split({cond}, ',')) AS BIGINT) AS cond_tokens, "
            f"CAST(len(string_split({val}, ',')) AS BIGINT) AS value_tokens FROM exam_a "
            f"WHERE {cond} IS NOT NULL AND {cond} <> '' AND {val} IS NOT NULL AND {val} <> '' "
            f"AND len(string_split({cond}, ',')) <> len(string_split({val}, ','))"
        )
    return "\nUNION ALL\n".join(parts)


def _cell_audit_sql() -> str:
    parts = []
    for c in B_SEQUENCE_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column, CAST(count(*) AS BIGINT) AS cells, CAST(count_if({c} IS NULL) AS BIGINT) AS null_cells, "
            f"CAST(count_if({c} = '') AS BIGINT) AS empty_cells, "
            f"CAST(count_if({c} <> '' AND NOT regexp_full_match({c}, '[0-9]+(,[0-9]+)*')) AS BIGINT) AS bad_cells FROM train_b"
        )
    return "\nUNION ALL\n".join(parts)


LABEL_BALANCE_SQL = """
WITH c(cohort) AS (VALUES ('A'), ('B')),
per AS (
  SELECT c.cohort, CAST(count(r.Test) AS BIGINT) AS rows, CAST(count_if(r.Label = 1) AS BIGINT) AS positives
  FROM c LEFT JOIN train_roster r ON r.Test = c.cohort GROUP BY c.cohort
  UNION ALL
  SELECT 'all', CAST(count(*) AS BIGINT), CAST(count_if(Label = 1) AS BIGINT) FROM train_roster)
SELECT cohort, rows, positives, CASE WHEN rows > 0 THEN positives / rows END AS positive_rate FROM per
"""


ALIGNMENT_AUDIT_SQL = _alignment_sql()
SEQUENCE_CELL_AUDIT_SQL = _cell_audit_sql()


def monthly_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and test month: exam sittings and the mean of their block mean reaction times.

    Only months 1 to 12 count. The month key has at most a few hundred values
    and the aggregate combines per partition before the shuffle, so the peak
    months cost no more than the others.
    """
    from seqscore.operators import profiles as P

    parts = []
    for cohort, table, cells in (("A", "exam_a", ["A1_4", "A4_5"]), ("B", "exam_b", ["B1_2", "B3_2"])):
        spec = P.Spec(outputs=[(f"m{i}", P.Plain(c, "mean")) for i, c in enumerate(cells)], decode_keys=False)
        stats = P.profile(read_table(spark, root, table).select("Test_id", "TestDate", *cells), spec, keep=["TestDate"])
        month = F.pmod(F.col("TestDate"), F.lit(100))
        valid = stats.filter(F.col("TestDate").isNotNull() & (month >= 1) & (month <= 12))
        parts.append(
            valid.groupBy(F.col("TestDate").alias("month")).agg(
                F.count(F.lit(1)).cast("bigint").alias("sittings"),
                F.avg("m0").alias("rt_mean_first_block"),
                F.avg("m1").alias("rt_mean_later_block"),
            ).select(F.lit(cohort).alias("cohort"), "*")
        )
    return parts[0].unionByName(parts[1])


def driver_sittings(spark: SparkSession, root: str) -> DataFrame:
    """Per driver (``PrimaryKey``) across both training detail tables: rows, distinct sittings, first and last month.

    One driver id can hold a large share of all rows. The counts are combined
    within each partition before the shuffle, and the distinct count first
    groups by (driver, sitting), which spreads that driver over many tasks, so
    its rows never gather in one task. A NULL driver id is a group of its own.
    """
    a = read_table(spark, root, "train_a").select("PrimaryKey", "Test_id", "TestDate")
    b = read_table(spark, root, "train_b").select("PrimaryKey", "Test_id", "TestDate")
    rows = a.unionByName(b)
    return rows.groupBy("PrimaryKey").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("Test_id").cast("bigint").alias("sittings"),
        F.min("TestDate").alias("first_month"),
        F.max("TestDate").alias("last_month"),
    )


MONTHLY_DRIFT_SQL = f"""
WITH a AS (SELECT TestDate, {D.s_mean(D.numbers('A1_4'))} AS m0, {D.s_mean(D.numbers('A4_5'))} AS m1 FROM exam_a),
b AS (SELECT TestDate, {D.s_mean(D.numbers('B1_2'))} AS m0, {D.s_mean(D.numbers('B3_2'))} AS m1 FROM exam_b)
SELECT 'A' AS cohort, TestDate AS month, CAST(count(*) AS BIGINT) AS sittings, avg(m0) AS rt_mean_first_block,
       avg(m1) AS rt_mean_later_block
FROM a WHERE TestDate IS NOT NULL AND TestDate % 100 BETWEEN 1 AND 12 GROUP BY TestDate
UNION ALL
SELECT 'B', TestDate, CAST(count(*) AS BIGINT), avg(m0), avg(m1)
FROM b WHERE TestDate IS NOT NULL AND TestDate % 100 BETWEEN 1 AND 12 GROUP BY TestDate
"""

DRIVER_SITTINGS_SQL = """
WITH r AS (SELECT PrimaryKey, Test_id, TestDate FROM train_a UNION ALL SELECT PrimaryKey, Test_id, TestDate FROM train_b)
SELECT PrimaryKey, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT Test_id) AS BIGINT) AS sittings,
       min(TestDate) AS first_month, max(TestDate) AS last_month
FROM r GROUP BY PrimaryKey
"""
