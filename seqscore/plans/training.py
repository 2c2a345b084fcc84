"""The training job: labelled sittings to calibrated, cross-validated ensembles.

Per cohort:

1. derive the feature table (139 columns for A, 197 for B) of the detail rows and
   join it to the cohort's roster rows, missing values as 0.0;
2. store the feature matrix once in the shared checkpoint folder;
3. drop features that correlate above 0.95 with an earlier one;
4. keep features by gain share from one boosted-tree fit;
5. assign label-stratified folds; per fold fit class-weighted boosted trees
   with early stopping on the held-out fold and score it (out-of-fold);
6. keep the three folds with the lowest combined score as ensemble members;
7. fit isotonic calibration on the ensemble's scores;
8. write the bundle, the top-15 importances and one metrics row per stage.

Every fold reads the stored matrix; the rows themselves never reach the
driver, only models, per-round AUCs and metric rows do.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.operators import metrics, models, selection, tables
from seqscore.operators.calibration import apply_calibration, fit_isotonic
from seqscore.operators.features import FEATURE_BUILDERS
from seqscore.operators.sampling import oversample_vectors
from seqscore.plans.workspace import cut_lineage
from seqscore.sources.bundle import Bundle, save_bundle
from seqscore.sources.tables import write_importances

log = logging.getLogger(__name__)

STAGES = ["fold_1", "fold_2", "fold_3", "fold_4", "fold_5", "oof", "ensemble", "calibrated"]

#: Columns that stay with each row's out-of-fold score, for reports; models never see them.
DESCRIPTIVE = ["Age"]


@dataclass
class TrainingConfig:
    """Settings of the training job (defaults follow the cohort presets)."""

    folds: int = 5
    seed: int = 42
    corr_threshold: float = 0.95
    importance_share: float = 0.92
    ensemble_size: int = 3
    ensemble: bool = True
    calibrate: bool = True
    calibrate_on: str = "ensemble"
    oversample: bool = False
    parallelism: int = 5
    params: dict = field(default_factory=lambda: dict(models.PRESETS))


@dataclass
class CohortResult:
    cohort: str
    bundle: Bundle
    stage_metrics: DataFrame
    fold_metrics: DataFrame
    oof: DataFrame
    importances: DataFrame
    histories: dict
    selection: DataFrame
    #: Per fold, the positives and negatives it was fitted on and the synthetic rows added to them.
    fitted_rows: dict
    bundle_path: str | None = None


def labelled_features(roster: DataFrame, details: DataFrame, cohort: str) -> DataFrame:
    """The cohort's training roster rows with their feature table.

    Features are derived where the details lie, so the join moves them and no packed cell.
    """
    labels = tables.split_cohort(roster, cohort, ["Test_id", "Label"])
    return labels.join(FEATURE_BUILDERS[cohort](tables.with_absent_ids(roster, details, cohort)), "Test_id")


def feature_matrix(feats: DataFrame, names: list[str]) -> DataFrame:
    """``__rid``, ``Test_id``, ``label`` and the ``features`` vector (missing as 0.0); ``Age`` too where the table has it.

    ``__rid`` tells repeated Test_id rows apart; it is fixed once the matrix is
    stored.
    """
    kept = [c for c in DESCRIPTIVE if c in feats.columns]
    arr = tables.align_features(feats, names, carry=["Test_id", "Label", *kept])
    return arr.select(
        F.monotonically_increasing_id().alias("__rid"),
        "Test_id",
        *kept,
        F.col("Label").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )


def prune_by_correlation(matrix: DataFrame, names: list[str], threshold: float) -> list[str]:
    """Names kept by the correlation rule, from the stored matrix's Pearson matrix."""
    corr = Correlation.corr(matrix, "features").first()[0].toArray()
    kept = []
    for j, n in enumerate(names):
        if not any(abs(corr[i][j]) > threshold for i in range(j) if corr[i][j] == corr[i][j]):
            kept.append(n)
    return kept


def project(matrix: DataFrame, names: list[str], keep_names: list[str]) -> DataFrame:
    """Select a subset of vector slots by name, in ``names`` order."""
    idx = [names.index(n) for n in keep_names]
    arr = vector_to_array(F.col("features"))
    return matrix.withColumn("features", array_to_vector(F.array(*[arr[i] for i in idx])))


@dataclass
class Prepared:
    """A cohort's stored matrix and the features that its models use."""

    matrix: DataFrame
    names: list[str]
    selected: list[str]
    selection: DataFrame


def select_features(spark: SparkSession, feats: DataFrame, cohort: str, config: TrainingConfig) -> Prepared:
    """Store the feature matrix, prune correlated features and keep those that carry one fit's gain."""
    params = config.params[cohort]
    names = tables.numeric_feature_columns(feats)
    matrix = cut_lineage(feature_matrix(feats, names))
    pruned = prune_by_correlation(matrix, names, config.corr_threshold)
    probe = models.fit_boosted_trees(models.bounded(project(matrix, names, pruned), params.fit_rows), params, params.selection_rounds)
    imp = spark.createDataFrame(models.importances(probe, pruned), "feature string, importance double")
    chosen = cut_lineage(selection.select_by_importance(imp, share=config.importance_share, feature_order=pruned))
    kept = {r[0] for r in chosen.filter("kept").select("feature").collect()}
    return Prepared(matrix, names, [n for n in pruned if n in kept], chosen)


def with_folds(rows: DataFrame, config: TrainingConfig, label: str = "label") -> DataFrame:
    """Add each row's ``fold``; copies of a sitting share one."""
    return rows.join(selection.sitting_folds(rows, label, "Test_id", config.folds, config.seed), "Test_id")


@dataclass
class CrossValidation:
    """The fit of each fold, every row's score by the model that did not see it, and the rows fitted on."""

    fits: list[models.StoppedFit]
    oof: DataFrame
    fitted_rows: dict


def cross_validate(data: DataFrame, params: models.BoostParams, config: TrainingConfig) -> CrossValidation:
    """Fit a model for each ``fold`` of ``data`` on the other folds and score that fold with it."""
    fitted_rows = {}

    def sides(k: int) -> tuple[DataFrame, DataFrame]:
        train = data.filter(F.col("fold") != k)
        if config.oversample:  # only the training side, so that nothing stems from a held-out row
            train, fitted_rows[k + 1] = oversample_vectors(train, seed=config.seed)
            train = cut_lineage(train)
        return train, data.filter(F.col("fold") == k)

    with ThreadPoolExecutor(max_workers=max(1, config.parallelism)) as pool:
        folds = list(pool.map(sides, range(config.folds)))
    fits = models.fit_side_by_side(folds, params, threads=config.parallelism)
    oof_parts = []
    for k, fit in enumerate(fits):
        val = data.filter(F.col("fold") == k)
        scored = models.positive_probability(fit.model, val, "score").select(
            "__rid", "Test_id", *[c for c in DESCRIPTIVE if c in data.columns], (F.col("fold") + 1).alias("fold"), "label", "score"
        )
        oof_parts.append(scored)
    return CrossValidation(fits, cut_lineage(reduce(DataFrame.unionByName, oof_parts)), fitted_rows)


def train_cohort(spark: SparkSession, feats: DataFrame, cohort: str, config: TrainingConfig, prepared: Prepared | None = None) -> CohortResult:
    params = config.params[cohort]
    prepared = prepared or select_features(spark, feats, cohort, config)
    selected, sel_table = prepared.selected, prepared.selection
    data = cut_lineage(with_folds(project(prepared.matrix, prepared.names, selected), config))
    validated = cross_validate(data, params, config)
    oof = validated.oof
    histories = {k: fit for k, fit in enumerate(validated.fits, 1)}
    fold_models = {k: fit.model for k, fit in histories.items()}

    fold_metrics = metrics.combined_score(oof, "score", "label", groups=["fold"])
    fold_rows = fold_metrics.collect()
    fold_df = spark.createDataFrame([(int(r["fold"]), r["auc"], r["brier"], r["ece"], r["combined"]) for r in fold_rows],
                                    "fold int, auc double, brier double, ece double, combined double")
    k = config.ensemble_size if config.ensemble else 1
    chosen_folds = [r["fold"] for r in selection.top_k_folds(fold_df, k).orderBy("rank").collect()]
    members = [fold_models[f] for f in chosen_folds]

    ens = models.ensemble_probability(members, data, "score").select("__rid", "Test_id", "label", "score")
    ens = cut_lineage(ens)
    calibrator = None
    stage_parts = [
        fold_df.select(F.concat(F.lit("fold_"), F.col("fold")).alias("stage"), "auc", "brier", "ece", "combined"),
        metrics.combined_score(oof, "score", "label").select(F.lit("oof").alias("stage"), "auc", "brier", "ece", "combined"),
        metrics.combined_score(ens, "score", "label").select(F.lit("ensemble").alias("stage"), "auc", "brier", "ece", "combined"),
    ]
    if config.calibrate:
        fit_on = ens if config.calibrate_on == "ensemble" else oof
        calibrator = fit_isotonic(fit_on, "score", "label")
        cal = apply_calibration(ens, calibrator, "score", "cal")
        stage_parts.append(
            metrics.combined_score(cal, "cal", "label").select(F.lit("calibrated").alias("stage"), "auc", "brier", "ece", "combined")
        )
    stages = stage_parts[0]
    for p in stage_parts[1:]:
        stages = stages.unionByName(p)
    stages = stages.select(F.lit(cohort).alias("cohort"), "*")

    member_imp = spark.createDataFrame(
        [(cohort, i, n, v) for i, m in enumerate(members) for n, v in models.importances(m, selected)],
        "cohort string, member int, feature string, importance double",
    )
    top = selection.rank_importances(member_imp, 15, groups=["cohort"])
    bundle = Bundle(cohort=cohort, members=members, calibrator=calibrator, features=selected)
    return CohortResult(
        cohort=cohort,
        bundle=bundle,
        stage_metrics=stages,
        fold_metrics=fold_df.select(F.lit(cohort).alias("cohort"), "*"),
        oof=oof,
        importances=top,
        histories=histories,
        selection=sel_table,
        fitted_rows=validated.fitted_rows,
    )


@dataclass
class TrainingResult:
    cohorts: dict
    metrics: DataFrame
    out_dir: str

    def bundle_path(self, cohort: str) -> str:
        return self.cohorts[cohort].bundle_path


def training_job(
    spark: SparkSession,
    roster: DataFrame,
    details_by_cohort: dict[str, DataFrame],
    out_dir: str,
    config: TrainingConfig | None = None,
) -> TrainingResult:
    """Train every cohort, write bundles and importances, return per-stage metrics."""
    config = config or TrainingConfig()

    def run(cohort: str) -> CohortResult:
        result = train_cohort(spark, labelled_features(roster, details_by_cohort[cohort], cohort), cohort, config)
        result.bundle_path = f"{out_dir}/bundle_{cohort}"
        save_bundle(spark, result.bundle, result.bundle_path)
        return result

    return finish(spark, side_by_side(run, list(details_by_cohort)), out_dir)


def side_by_side(run: Callable[[str], CohortResult], cohorts: list[str]) -> dict[str, CohortResult]:
    """Train cohorts at once; they share nothing but the roster."""
    with ThreadPoolExecutor(max_workers=max(1, len(cohorts))) as pool:
        return dict(zip(cohorts, pool.map(run, cohorts)))


def finish(spark: SparkSession, results: dict[str, CohortResult], out_dir: str) -> TrainingResult:
    """Write the importances, log the fold statistics and gather the metrics of trained cohorts."""
    together = lambda part: reduce(DataFrame.unionByName, (getattr(r, part) for r in results.values()))
    write_importances(together("importances"), f"{out_dir}/importances")
    for row in metrics.fold_summary(together("fold_metrics"), ["auc", "brier", "ece", "combined"], ["cohort"]).collect():
        log.info("cohort %s %s across folds: mean=%s std=%s", row["cohort"], row["metric"], row["mean"], row["std"])
    stages = spark.createDataFrame(
        [tuple(r) for r in together("stage_metrics").collect()], "cohort string, stage string, auc double, brier double, ece double, combined double"
    )
    return TrainingResult(cohorts=results, metrics=stages, out_dir=out_dir)


def fold_summary(result: TrainingResult) -> DataFrame:
    """Mean and sample std of each validation metric across folds, per cohort."""
    folds = None
    for res in result.cohorts.values():
        folds = res.fold_metrics if folds is None else folds.unionByName(res.fold_metrics)
    return metrics.fold_summary(folds, ["auc", "brier", "ece", "combined"], ["cohort"])
