"""Roster and detail-table operators: validation, routing, joins and audits.

The roster is the list of sittings to score or train on; each cohort's detail
table carries the packed trial cells. Joins here are equi-joins on
``Test_id``, which Spark plans as shuffle (sort-merge) joins at scale or
broadcast joins when AQE sees a small side; no side is broadcast by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seqscore.functions.scalars import decode_age
from seqscore.plans.workspace import fresh_dir

COHORTS = ("A", "B")

# Columns that identify a sitting or carry its label; never model features.
KEY_COLUMNS = ("Test_id", "Test", "PrimaryKey", "Age", "TestDate", "Label", "line_no")


class ValidationError(ValueError):
    """Raised when a roster, detail table or score table breaks a precondition."""


# ---------------------------------------------------------------------------
# Roster
# ---------------------------------------------------------------------------


def roster_violations(roster: DataFrame) -> DataFrame:
    """One row of counts: ``rows``, ``null_ids``, ``bad_cohort`` and ``valid``.

    A cohort is bad when it is NULL or not exactly ``A`` or ``B`` (case and
    spaces count). A roster without ``Test_id`` or ``Test`` columns raises.
    """
    missing = [c for c in ("Test_id", "Test") if c not in roster.columns]
    if missing:
        raise ValidationError(f"roster lacks required columns: {missing}")
    bad = F.col("Test").isNull() | ~F.col("Test").isin(*COHORTS)
    return roster.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Test_id").isNull()).alias("null_ids"),
        F.count_if(bad).alias("bad_cohort"),
    ).withColumn("valid", (F.col("null_ids") == 0) & (F.col("bad_cohort") == 0))


def require_valid_roster(roster: DataFrame) -> dict:
    """Check the roster and raise :class:`ValidationError` if it is not valid."""
    row = roster_violations(roster).first().asDict()
    if not row["valid"]:
        raise ValidationError(
            f"roster invalid: {row['null_ids']} null ids, {row['bad_cohort']} rows with a cohort outside A/B"
        )
    return row


def split_cohort(roster: DataFrame, cohort: str, columns: list[str] | None = None) -> DataFrame:
    """The roster rows of one cohort (exact match on ``Test``)."""
    out = roster.filter(F.col("Test") == cohort)
    return out.select(*columns) if columns else out


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def attach_details(roster: DataFrame, details: DataFrame, cohort: str, columns: list[str] | None = None) -> DataFrame:
    """Left-join a cohort's roster rows to its detail rows on ``Test_id``.

    Roster ids without a detail row stay, with NULL detail columns, and a
    ``matched`` flag tells them apart. An empty detail table gives an empty
    result: a cohort with no detail data has nothing to score from.
    """
    if details.isEmpty():
        cols = (columns or [c for c in details.columns if c != "Test_id"])
        return roster.limit(0).select("Test_id", *[F.lit(None).cast(details.schema[c].dataType).alias(c) for c in cols]).withColumn("matched", F.lit(False))
    cols = columns or [c for c in details.columns if c != "Test_id"]
    d = details.select("Test_id", *cols).withColumn("__matched", F.lit(True))
    r = split_cohort(roster, cohort).select("Test_id")
    return r.join(d, "Test_id", "left").select(
        "Test_id", *cols, F.coalesce(F.col("__matched"), F.lit(False)).alias("matched")
    )


def labelled_sittings(roster: DataFrame, details_by_cohort: dict[str, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Training roster rows of each cohort left-joined to that cohort's details.

    A repeated detail row gives repeated output rows; a roster row without a
    detail row gives one row with NULL detail columns. Rows whose cohort is not
    exactly ``A`` or ``B`` are dropped.
    """
    cols = columns or ["PrimaryKey", "Age", "TestDate"]
    parts = []
    for cohort, details in details_by_cohort.items():
        r = split_cohort(roster, cohort).select("Test_id", "Test", "Label")
        parts.append(r.join(details.select("Test_id", *cols), "Test_id", "left"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("Test_id", "Test", "Label", *cols)


def cohort_table(roster: DataFrame, details: DataFrame, cohort: str) -> DataFrame:
    """A cohort's roster rows with every detail column, as the training job joins them."""
    keep = [c for c in roster.columns if c != "Test"]
    r = split_cohort(roster, cohort).select(*keep, "Test")
    return r.join(details, "Test_id", "left")


def with_absent_ids(roster: DataFrame, details: DataFrame, cohort: str) -> DataFrame:
    """The detail rows, and one row of missing cells for each of the cohort's roster ids that has none."""
    absent = split_cohort(roster, cohort, ["Test_id"]).join(details.select("Test_id"), "Test_id", "left_anti").distinct()
    return details.unionByName(absent, allowMissingColumns=True)


def complete_scores(roster: DataFrame, scores: DataFrame, order_col: str = "line_no", carry: list[str] | None = None) -> DataFrame:
    """Every roster row with its score, 0.0 where no model scored it.

    ``defaulted`` marks the filled rows; ``carry`` names score-table columns
    (such as the cohort) to keep. The roster order column is kept so the sink
    can sort by it; no sort happens here. One join: the score table is read once.
    """
    carry = carry or []
    s = scores.select("Test_id", F.col("Label").alias("__score"), *carry)
    return roster.select("Test_id", order_col).join(s, "Test_id", "left").select(
        "Test_id",
        order_col,
        F.coalesce(F.col("__score"), F.lit(0.0)).alias("Label"),
        F.col("__score").isNull().alias("defaulted"),
        *carry,
    )


# ---------------------------------------------------------------------------
# Feature matrices
# ---------------------------------------------------------------------------


def numeric_feature_columns(df: DataFrame, exclude: tuple[str, ...] = KEY_COLUMNS) -> list[str]:
    """Numeric columns that are not keys or labels, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def align_features(df: DataFrame, feature_names: list[str] | None, carry: list[str] | None = None) -> DataFrame:
    """Project a feature table onto an ordered feature list, as doubles.

    A listed feature absent from the table is 0.0, a present one is cast to
    double with NULL, NaN and infinities as 0.0; unlisted columns are dropped.
    With no list, all numeric non-key columns are used in table order. The
    result has the ``carry`` columns (default ``Test_id``) and ``features``, an
    ``array<double>`` in list order.
    """
    names = feature_names if feature_names is not None else numeric_feature_columns(df)
    present = set(df.columns)
    carry = carry or ["Test_id"]

    def value(name: str):
        if name not in present:
            return F.lit(0.0)
        v = F.col(name).try_cast("double")
        return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")), v).otherwise(F.lit(0.0))

    return df.select(*carry, F.array(*[value(n) for n in names]).alias("features"))


def feature_vectors(df: DataFrame, feature_names: list[str], carry: list[str], output: str = "features") -> DataFrame:
    """Like :func:`align_features` but as an ML vector column for Spark ML."""
    from pyspark.ml.functions import array_to_vector

    arr = align_features(df, feature_names, carry=carry)
    return arr.select(*carry, array_to_vector("features").alias(output))


# ---------------------------------------------------------------------------
# Score checks
# ---------------------------------------------------------------------------


def score_violations(scores: DataFrame, expected_rows: int, col: str = "Label", defaulted: str | None = None) -> dict:
    """Counts of bad scores: wrong row count, NaN, infinite, outside [0, 1], NULL.

    With ``defaulted`` (a boolean column) the same pass also counts the rows it marks.
    """
    v = F.col(col)
    extra = [F.count_if(F.col(defaulted)).alias("defaulted")] if defaulted else []
    row = scores.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.isnan(v)).alias("nan"),
        F.count_if(F.abs(v) == float("inf")).alias("infinite"),
        F.count_if(~F.isnan(v) & ((v < 0) | (v > 1))).alias("out_of_range"),
        F.count_if(v.isNull()).alias("null"),
        *extra,
    ).first().asDict()
    row["expected_rows"] = expected_rows
    return row


def require_valid_scores(scores: DataFrame, expected_rows: int, col: str = "Label", defaulted: str | None = None) -> dict:
    """Raise, in this order, on a wrong count, NaN, infinity, or a value outside [0, 1]."""
    v = score_violations(scores, expected_rows, col, defaulted)
    if v["rows"] != expected_rows:
        raise ValidationError(f"expected {expected_rows} scores, got {v['rows']}")
    if v["nan"] or v["null"]:
        raise ValidationError(f"{v['nan'] + v['null']} scores are NaN or missing")
    if v["infinite"]:
        raise ValidationError(f"{v['infinite']} scores are infinite")
    if v["out_of_range"]:
        raise ValidationError(f"{v['out_of_range']} scores lie outside [0, 1]")
    return v


def require_unique_ids(details: DataFrame, cohort: str, named: int = 20) -> None:
    """Fail if a ``Test_id`` occurs more than once: the message names them, or the first ones and a table with all."""
    repeated = details.groupBy("Test_id").agg(F.count("*").alias("rows")).where("rows > 1")
    some = [r[0] for r in repeated.select("Test_id").limit(named + 1).collect()]
    if len(some) > named:
        path = fresh_dir(details.sparkSession, f"repeated-ids-{cohort}")
        repeated.write.parquet(path)
        raise ValidationError(f"cohort {cohort} detail table repeats Test_id values; {path} lists them all, among them {some[:named]}")
    if some:
        raise ValidationError(f"cohort {cohort} detail table repeats Test_id values: {some}")


# ---------------------------------------------------------------------------
# Audits
# ---------------------------------------------------------------------------


def detail_key_audit(details: DataFrame) -> DataFrame:
    """Ids occurring in two or more rows: ``copies`` and ``distinct_rows``.

    Rows are compared on every column with NULL equal to NULL (grouping
    semantics). Only ids are shuffled to find the repeated ones; the full rows
    of those ids alone (a small share of the table) are then grouped, so the
    wide packed cells of the other rows never cross the network.
    """
    repeated = details.groupBy("Test_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    rows = details.join(repeated.select("Test_id"), "Test_id", "left_semi")
    per_row = rows.groupBy(*details.columns).agg(F.count(F.lit(1)).alias("__n"))
    distinct = per_row.groupBy("Test_id").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return repeated.join(distinct, "Test_id").select("Test_id", F.col("copies").cast("bigint"), "distinct_rows")


def orphan_audit(roster: DataFrame, details_by_cohort: dict[str, DataFrame]) -> DataFrame:
    """Roster ids with no detail row (``no_detail``) and detail ids with no roster row (``no_roster``).

    One full outer join on (id, cohort) between the distinct roster ids and the
    distinct detail ids of all cohorts, so each table is read once.
    """
    named = roster.filter(F.col("Test").isin(*details_by_cohort)).select("Test_id", F.col("Test").alias("cohort"))
    named = named.distinct().withColumn("__in_roster", F.lit(True))
    held = None
    for cohort, details in details_by_cohort.items():
        ids = details.select("Test_id", F.lit(cohort).alias("cohort"))
        held = ids if held is None else held.unionByName(ids)
    held = held.distinct().withColumn("__in_details", F.lit(True))
    both = named.join(held, ["Test_id", "cohort"], "full_outer")
    issue = F.when(F.col("__in_details").isNull(), "no_detail").when(F.col("__in_roster").isNull(), "no_roster")
    return both.select("Test_id", "cohort", issue.alias("issue")).filter(F.col("issue").isNotNull())


def alignment_audit(details: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Rows whose value cell has a different token count than its condition cell.

    ``pairs`` maps a block name to ``(condition column, value column)``. Cells
    that are NULL or empty are skipped. One scan: the pairs are exploded per
    row instead of unioned.
    """

    def count(c: str):
        return F.size(F.split(F.col(c), ",", -1)).cast("bigint")

    def ok(c: str):
        return F.col(c).isNotNull() & (F.col(c) != "")

    entries = [
        F.when(ok(cond) & ok(val), F.struct(F.lit(block).alias("block"), count(cond).alias("cond_tokens"), count(val).alias("value_tokens")))
        for block, (cond, val) in pairs.items()
    ]
    exploded = details.select("Test_id", F.explode(F.array_compact(F.array(*entries))).alias("e"))
    return exploded.select("Test_id", "e.block", "e.cond_tokens", "e.value_tokens").filter(
        F.col("cond_tokens") != F.col("value_tokens")
    )


def sequence_cell_audit(details: DataFrame, columns: list[str]) -> DataFrame:
    """Per packed column: cells, null, empty and malformed cell counts.

    A malformed cell is non-empty and has a token that is not a plain unsigned
    integer. One global aggregation (partial per partition), then the single
    result row is unpivoted.
    """
    bad_part = r"[^0-9,]|^,|,,|,$"
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__cells"),
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v == "").alias(f"{c}__empty"),
            F.count_if(v.isNotNull() & (v != "") & v.rlike(bad_part)).alias(f"{c}__bad"),
        ]
    wide = details.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"{c}__cells").cast("bigint").alias("cells"),
                    F.col(f"{c}__null").cast("bigint").alias("null_cells"),
                    F.col(f"{c}__empty").cast("bigint").alias("empty_cells"),
                    F.col(f"{c}__bad").cast("bigint").alias("bad_cells"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def age_group(age: Column) -> Column:
    """``20s``, ``30s``, ``40s``, ``50plus`` or ``unknown`` for an age band's text, such as ``40b``."""
    years = decode_age(age)
    return F.when(years < 30, "20s").when(years < 40, "30s").when(years < 50, "40s").when(years >= 50, "50plus").otherwise("unknown")
