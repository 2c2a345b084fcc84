"""The scoring job: roster, detail tables and bundles to one validated score per sitting.

1. validate the roster (ids present, cohort exactly A or B);
2. per cohort: fail on repeated detail ids, derive the features where the details lie,
   align them to the bundle's feature list, average the members' probabilities,
   calibrate and clip; then give each roster row its score, so that no packed cell is shuffled;
3. give every roster id without a score 0.0 (a cohort without bundle or
   detail rows, or an id the cohort did not score);
4. store the score table once, validate count, finiteness and range, write
   ``Test_id,Label`` in roster order and report summaries.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.operators import explain, metrics, models, tables
from seqscore.operators.calibration import apply_calibration
from seqscore.operators.features import FEATURE_BUILDERS, FEATURE_COLUMNS, feature_table
from seqscore.plans.workspace import cut_lineage, stored
from seqscore.sources.bundle import Bundle
from seqscore.sources.tables import balanced, read_details, read_roster, write_scores

log = logging.getLogger(__name__)


def bundle_vectors(details: DataFrame, cohort: str, bundle: Bundle, carry: list[str]) -> DataFrame:
    """The ``carry`` columns and the ``features`` vector that a bundle's members read."""
    if bundle.features is None:
        feats = FEATURE_BUILDERS[cohort](details)
    else:
        # Build only the features the bundle reads; the rest would be pruned anyway.
        known = set(FEATURE_COLUMNS[cohort])
        feats = feature_table(details, cohort, [f for f in bundle.features if f in known])
    return tables.feature_vectors(feats, bundle.features, carry=carry)


def score_rows(details: DataFrame, cohort: str, bundle: Bundle, carry: list[str], output: str = "score") -> DataFrame:
    """The ``carry`` columns and the calibrated score of every row."""
    scored = models.ensemble_probability(bundle.members, bundle_vectors(details, cohort, bundle, carry), "__raw")
    return apply_calibration(scored, bundle.calibrator, "__raw", "__score").select(*carry, F.col("__score").cast("double").alias(output))


def score_cohort(details_with_roster: DataFrame, cohort: str, bundle: Bundle | None) -> DataFrame | None:
    """``Test_id`` and ``Label`` (the score) for one cohort's joined rows; None without a bundle."""
    if bundle is None or not bundle.members:
        return None
    return score_rows(details_with_roster, cohort, bundle, ["Test_id"], "Label")


def roster_scores(roster: DataFrame, details: DataFrame, cohort: str, bundle: Bundle) -> DataFrame:
    """``Test_id`` and ``Label`` (the score) of a cohort's roster rows.

    A row of missing cells is scored along with the details; ids without a detail row get its score.
    """
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in details.schema]
    absent = details.sparkSession.range(1).select(*missing, F.lit(False).alias("__known"))
    rows = details.withColumn("__known", F.lit(True)).unionByName(absent)
    scored = stored(score_rows(rows, cohort, bundle, ["Test_id", "__known"], "Label"), f"detail-scores-{cohort}")
    without = scored.where(~F.col("__known")).first()["Label"]
    ids = tables.split_cohort(roster, cohort, ["Test_id"])
    return ids.join(scored.where("__known").select("Test_id", "Label"), "Test_id", "left").fillna(without, ["Label"])


def score_reasons(roster: DataFrame, details: DataFrame, cohort: str, bundle: Bundle, path: str) -> DataFrame:
    """What each feature adds to the log-odds of a cohort's roster rows: ``Test_id, cohort, base, margin, reasons``.

    ``path`` holds the saved bundle, whose members must be boosted trees. Ids without a
    detail row are explained as rows of missing cells, as they are scored.
    """
    tables.require_unique_ids(details, cohort)
    leaves = [explain.saved_leaves(roster.sparkSession, f"{path}/member_{i}") for i in range(len(bundle.members))]
    rows = bundle_vectors(tables.with_absent_ids(roster, details, cohort), cohort, bundle, ["Test_id"])
    found = explain.explain(rows, leaves, bundle.features, ["Test_id"])
    return tables.split_cohort(roster, cohort, ["Test_id"]).join(found, "Test_id").select("Test_id", F.lit(cohort).alias("cohort"), "base", "margin", "reasons")


def member_scores(details: DataFrame, cohort: str, bundle: Bundle) -> DataFrame:
    """``Test_id``, each member's probability of label 1 in bundle order, and their mean as ``score``."""
    rows, names = bundle_vectors(details, cohort, bundle, ["Test_id"]), [f"__m{i}" for i in range(len(bundle.members))]
    for name, member in zip(names, bundle.members):
        rows = models.positive_probability(member, rows, name)
    members = F.array(*names)
    return rows.select("Test_id", members.alias("members"), (F.aggregate(members, F.lit(0.0), lambda a, b: a + b) / len(names)).alias("score"))


@dataclass
class ScoringResult:
    scores: DataFrame
    #: The scores with their ``line_no``.
    lines: DataFrame
    summary: DataFrame
    defaulted: int
    output: str | None


def scoring_job(
    spark: SparkSession,
    roster: DataFrame,
    details_by_cohort: dict[str, DataFrame],
    bundles: dict[str, Bundle | None],
    output: str | None = None,
) -> ScoringResult:
    """Score every roster row; raise :class:`~seqscore.operators.tables.ValidationError` on bad input or output."""
    expected = tables.require_valid_roster(roster)["rows"]
    parts = []
    for cohort in tables.COHORTS:
        details = details_by_cohort.get(cohort)
        if details is None:
            continue
        tables.require_unique_ids(details, cohort)
        bundle = bundles.get(cohort)
        if bundle is not None and bundle.members and not details.isEmpty():
            parts.append(roster_scores(roster, details, cohort, bundle).withColumn("cohort", F.lit(cohort)))
    if parts:
        scored = parts[0]
        for p in parts[1:]:
            scored = scored.unionByName(p)
    else:
        scored = spark.createDataFrame([], "Test_id string, Label double, cohort string")
    complete = cut_lineage(tables.complete_scores(roster, scored, carry=["cohort"]))
    checks = tables.require_valid_scores(complete, expected, defaulted="defaulted")
    per_cohort = metrics.score_summary(complete.filter(~F.col("defaulted")), "Label", ["cohort"])
    overall = metrics.score_summary(complete.withColumn("cohort", F.lit("all")), "Label", ["cohort"])
    summary = per_cohort.unionByName(overall)
    defaulted = checks["defaulted"]
    if output:
        write_scores(complete, output, order_col="line_no")
    for row in summary.collect():
        log.info(
            "scores %s: rows=%s mean=%s std_pop=%s std_samp=%s min=%s max=%s",
            row["cohort"], row["rows"], row["mean"], row["std_pop"], row["std_samp"], row["min"], row["max"],
        )
    log.info("ids defaulted to 0.0: %d of %d", defaulted, expected)
    return ScoringResult(scores=complete.select("Test_id", "Label"), lines=complete.select("line_no", "Test_id", "Label"), summary=summary, defaulted=defaulted, output=output)


def score_files(spark: SparkSession, roster: str, details: dict[str, str], bundles: dict[str, Bundle | None], output: str | None = None, fmt: str | None = None) -> DataFrame:
    """Score a roster file, or a folder of them, with each cohort's detail files: ``position, Test_id, Label``.

    ``position`` counts the roster's lines over all its files. An absent detail file is an empty table.
    """
    lines = read_roster(spark, roster, fmt=fmt)
    tables_read = {cohort: balanced(read_details(spark, path, cohort, fmt, required=False)) for cohort, path in details.items()}
    return scoring_job(spark, lines, tables_read, bundles, output).lines.withColumnRenamed("line_no", "position")
