"""Reports that train or apply the boosted-tree models.

Training is the expensive step, so a session trains a cohort once for the
present files of its tables and reuses the result; after any change to them it
trains again. Reports on one cohort or one step train no more than that.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.operators import metrics, models, selection, tables
from seqscore.operators.features import features_a as build_features_a
from seqscore.plans import backtest, drivers, scoring, training
from seqscore.plans.workspace import cut_lineage, fresh_dir
from seqscore.sources.bundle import Bundle, load_bundle, save_bundle
from seqscore.sources.tables import balanced, read_details, read_roster, read_table, table_version

CONFIG = training.TrainingConfig()
#: The single hold-out fit learns in small steps, to show the validation AUC round by round.
SLOW_STEPS = replace(models.PRESETS["A"], step_size=0.03)
_DONE: dict = {}


def _once(spark: SparkSession, step: str, root: str, names: list[str], make):
    """The result of ``make`` for this session and the present state of the named tables."""
    version = table_version(spark, *(f"{root}/{n}.parquet" for n in names))
    key = (spark.sparkContext.applicationId, step, version)
    if key not in _DONE:
        _DONE[key] = make()
    return _DONE[key]


def _labelled(spark: SparkSession, root: str, cohort: str) -> DataFrame:
    """The feature table of a cohort's training roster rows."""
    roster = read_roster(spark, f"{root}/train_roster.parquet", training=True)
    details = balanced(read_details(spark, f"{root}/train_{cohort.lower()}.parquet", cohort))
    return training.labelled_features(roster, details, cohort)


def _training_tables(cohort: str) -> list[str]:
    return ["train_roster", f"train_{cohort.lower()}"]


def _prepared(spark: SparkSession, root: str, cohort: str) -> training.Prepared:
    make = lambda: training.select_features(spark, _labelled(spark, root, cohort), cohort, CONFIG)
    return _once(spark, f"features {cohort}", root, _training_tables(cohort), make)


def cohort_result(spark: SparkSession, root: str, cohort: str, config: training.TrainingConfig = CONFIG) -> training.CohortResult:
    """One cohort, cross-validated, calibrated and written as a bundle."""

    def make() -> training.CohortResult:
        result = training.train_cohort(spark, None, cohort, config, _prepared(spark, root, cohort))
        result.bundle_path = fresh_dir(spark, f"bundle-{cohort}")
        save_bundle(spark, result.bundle, result.bundle_path)
        return result

    return _once(spark, f"cohort {cohort} {config}", root, _training_tables(cohort), make)


def _trained(spark: SparkSession, root: str) -> training.TrainingResult:
    """The whole training job on the tables under ``root``."""

    def make() -> training.TrainingResult:
        prepared = lambda cohort: cohort_result(spark, root, cohort)
        return training.finish(spark, training.side_by_side(prepared, ["A", "B"]), fresh_dir(spark, "training"))

    return _once(spark, "training", root, ["train_roster", "train_a", "train_b"], make)


def _both(spark: SparkSession, root: str, part: str) -> DataFrame:
    return reduce(DataFrame.unionByName, (getattr(r, part) for r in _trained(spark, root).cohorts.values()))


def training_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort and stage (fold_1..fold_5, oof, ensemble, calibrated): auc, brier, ece, combined."""
    return _trained(spark, root).metrics


def oversampled_training(spark: SparkSession, root: str) -> DataFrame:
    """Cohort B trained with synthetic positives on each fold's training side: rows fitted on and metrics per stage."""
    result = cohort_result(spark, root, "B", replace(CONFIG, oversample=True))
    rows = [(f"fold_{fold}", n["positives"], n["negatives"], n["synthetic"]) for fold, n in result.fitted_rows.items()]
    fitted = spark.createDataFrame(rows, "stage string, positives long, negatives long, synthetic long")
    return result.stage_metrics.drop("cohort").join(fitted, "stage", "left").select("stage", "positives", "negatives", "synthetic", "auc", "brier", "ece", "combined")


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample std of each validation metric across the five folds, per cohort."""
    return training.fold_summary(_trained(spark, root))


def top_k_folds(spark: SparkSession, root: str) -> DataFrame:
    """The three folds with the lowest combined score per cohort (the ensemble members)."""
    return selection.top_k_folds(_both(spark, root, "fold_metrics"), 3, groups=["cohort"])


def importance_report(spark: SparkSession, root: str) -> DataFrame:
    """Top fifteen features per cohort by mean normalised gain across ensemble members."""
    return _both(spark, root, "importances")


def fold_assignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort, label and fold of the training run: held-out sittings and rows, training rows and the label's share of either side."""
    parts = []
    for cohort, result in _trained(spark, root).cohorts.items():
        rows = result.oof.select("Test_id", "fold", F.col("label").cast("int").alias("Label"))
        parts.append(selection.fold_balance(rows, CONFIG.folds).select(F.lit(cohort).alias("cohort"), "*"))
    return reduce(DataFrame.unionByName, parts)


def oof_scores(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold score of every cohort A labelled row (fold 0..4)."""
    oof = cohort_result(spark, root, "A").oof
    return oof.select("Test_id", (F.col("fold") - 1).cast("int").alias("fold"), F.col("label").cast("int").alias("Label"), "score")


def quality_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold quality of the risk models per cohort and age group; each row counts under its own age."""
    parts = []
    for cohort, result in _trained(spark, root).cohorts.items():
        aged = result.oof.withColumn("age_group", tables.age_group(F.col("Age")))
        parts.append(metrics.group_quality(aged, "age_group").select(F.lit(cohort).alias("cohort"), "*"))
    return reduce(DataFrame.unionByName, parts)


def period_backtest(spark: SparkSession, root: str, first_month: int = 202401) -> DataFrame:
    """Quality per month of models that were trained on earlier months only, per cohort."""

    def run(cohort: str) -> DataFrame:
        roster = read_roster(spark, f"{root}/train_roster.parquet", training=True)
        details = balanced(read_details(spark, f"{root}/train_{cohort.lower()}.parquet", cohort))
        return backtest.period_backtest(spark, tables.cohort_table(roster, details, cohort), cohort, first_month, CONFIG)

    return _once(spark, f"backtest {first_month}", root, ["train_roster", "train_a", "train_b"], lambda: reduce(DataFrame.unionByName, training.side_by_side(run, ["A", "B"]).values()))


def unseen_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort, how well the models do on drivers that they never saw, beside the usual random folds."""

    def run(cohort: str) -> DataFrame:
        roster = read_roster(spark, f"{root}/train_roster.parquet", training=True)
        keys = read_details(spark, f"{root}/train_{cohort.lower()}.parquet", cohort).select("Test_id", "PrimaryKey")
        labelled = tables.cohort_table(roster, keys, cohort)
        return cut_lineage(drivers.unseen_drivers(labelled, _prepared(spark, root, cohort), cohort_result(spark, root, cohort).oof, cohort, CONFIG))

    return _once(spark, "unseen drivers", root, ["train_roster", "train_a", "train_b"], lambda: reduce(DataFrame.unionByName, training.side_by_side(run, ["A", "B"]).values()))


def mixed_model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Exam A sittings scored by a saved bundle of boosted trees, a random forest and a logistic regression."""

    def make() -> str:
        feats = _labelled(spark, root, "A")
        names = tables.numeric_feature_columns(feats)
        rows = cut_lineage(models.bounded(training.feature_matrix(feats, names), models.PRESETS["A"].fit_rows))
        path = fresh_dir(spark, "mixed-bundle")
        save_bundle(spark, Bundle("A", models.fit_different_classifiers(rows, models.PRESETS["A"]), None, names), path)
        return path

    bundle = load_bundle(spark, _once(spark, "mixed bundle", root, _training_tables("A"), make), "A")
    return scoring.member_scores(balanced(read_table(spark, root, "exam_a")), "A", bundle)


def select_by_importance(spark: SparkSession, root: str) -> DataFrame:
    """Cohort A features after correlation pruning, with gain share, rank and whether they are kept."""
    return _prepared(spark, root, "A").selection


def _holdout_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Cohort A: the stored rows of folds 0 to 3 and those of fold 4."""

    def make() -> DataFrame:
        feats = _labelled(spark, root, "A")
        matrix = training.feature_matrix(feats, tables.numeric_feature_columns(feats))
        return cut_lineage(training.with_folds(matrix, CONFIG))

    folded = _once(spark, "holdout rows", root, _training_tables("A"), make)
    return folded.filter(F.col("fold") < 4), folded.filter(F.col("fold") == 4)


def resumed_boosting(spark: SparkSession, root: str, first: int = 20, rounds: int = 40) -> DataFrame:
    """Validation AUC per round of a model saved after ``first`` rounds and extended to ``rounds``, and of one long fit."""

    def make() -> DataFrame:
        train, held_out = _holdout_rows(spark, root)
        train = cut_lineage(models.bounded(train, SLOW_STEPS.fit_rows))
        path = fresh_dir(spark, "boosting-so-far")
        save_bundle(spark, Bundle("A", [models.fit_boosted_trees(train, SLOW_STEPS, first)]), path)
        resumed = models.resume_boosting(load_bundle(spark, path, "A").members[0], train, SLOW_STEPS, rounds - first)
        single = models.fit_boosted_trees(train, SLOW_STEPS, rounds)
        auc = lambda model, name: models.staged_auc(model, held_out).withColumnRenamed("val_auc", name)
        both = auc(resumed, "resumed_auc").join(auc(single, "single_auc"), "round")
        return cut_lineage(both.select("round", (F.col("round") > first).alias("added"), "resumed_auc", "single_auc"))

    return _once(spark, f"resumed boosting {first} {rounds}", root, _training_tables("A"), make)


def _holdout(spark: SparkSession, root: str) -> tuple[models.StoppedFit, DataFrame]:
    """Cohort A: an early-stopped fit on folds 0 to 3, and the rows of fold 4 that validated it."""

    def make() -> tuple[models.StoppedFit, DataFrame]:
        train, held_out = _holdout_rows(spark, root)
        return models.fit_with_early_stopping(train, held_out, SLOW_STEPS), held_out

    return _once(spark, "holdout", root, _training_tables("A"), make)


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted boosted trees fitted on cohort A folds 0-3, scoring the sittings of fold 4.

    A sitting with several detail rows has their mean score.
    """
    fit, val = _holdout(spark, root)
    scored = models.positive_probability(fit.model, val, "score")
    return scored.groupBy("Test_id").agg(F.max("label").cast("int").alias("Label"), F.avg("score").alias("score"))


def early_stopping(spark: SparkSession, root: str) -> DataFrame:
    """Validation AUC per boosting round until 50 rounds pass without improvement."""
    fit, _ = _holdout(spark, root)
    rows = [(r, auc, r == fit.best_round) for r, auc in fit.history]
    return spark.createDataFrame(rows, "round int, val_auc double, best boolean")


def _scored_exam(spark: SparkSession, root: str) -> scoring.ScoringResult:
    def make() -> scoring.ScoringResult:
        bundles = {c: load_bundle(spark, cohort_result(spark, root, c).bundle_path, c) for c in ("A", "B")}
        roster = read_roster(spark, f"{root}/exam_roster.parquet", training=False)
        details = {c: balanced(read_details(spark, f"{root}/exam_{c.lower()}.parquet", c, required=False)) for c in ("A", "B")}
        return scoring.scoring_job(spark, roster, details, bundles, output=fresh_dir(spark, "scores"))

    return _once(spark, "scores", root, ["train_roster", "train_a", "train_b", "exam_roster", "exam_a", "exam_b"], make)


def scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """One validated risk probability per exam roster sitting, from the trained bundles."""
    return _scored_exam(spark, root).scores


def score_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Every exam risk score explained: what each model feature adds to the sitting's log-odds."""
    roster, parts = read_roster(spark, f"{root}/exam_roster.parquet", training=False), []
    for cohort in ("A", "B"):
        details = balanced(read_details(spark, f"{root}/exam_{cohort.lower()}.parquet", cohort, required=False))
        if not details.isEmpty():
            trained = cohort_result(spark, root, cohort)
            parts.append(scoring.score_reasons(roster, details, cohort, trained.bundle, trained.bundle_path))
    return reduce(DataFrame.unionByName, parts)


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, both stds, min and max of the exam scores per cohort and overall."""
    return _scored_exam(spark, root).summary


def bundle_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Exam A scores from the in-memory cohort A bundle and from the same bundle saved and loaded."""
    trained = cohort_result(spark, root, "A")
    loaded = load_bundle(spark, trained.bundle_path, "A")
    exam = balanced(read_table(spark, root, "exam_a"))
    before = scoring.score_cohort(exam, "A", trained.bundle).withColumnRenamed("Label", "before")
    after = scoring.score_cohort(exam, "A", loaded).withColumnRenamed("Label", "after")
    return before.join(after, "Test_id")


def align_features(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Exam A feature table aligned to a model's ordered feature list; all numeric features without one."""
    feats = build_features_a(balanced(read_table(spark, root, "exam_a")))
    return tables.align_features(feats, names or tables.numeric_feature_columns(feats))


def oversample_minority(spark: SparkSession, root: str) -> DataFrame:
    """Cohort B labelled rows plus synthetic positives interpolated between near positive neighbours.

    Vector per row: mean B1_2 and B3_2 reaction times and the raw-token
    task-2 rate of B1_3.
    """
    from seqscore.operators import profiles as P
    from seqscore.operators.sampling import oversample_minority as smote

    roster = read_table(spark, root, "train_roster")
    details = balanced(read_table(spark, root, "train_b")).select("Test_id", "B1_2", "B1_3", "B3_2")
    joined = tables.split_cohort(roster, "B").select("Test_id", "Label").join(details, "Test_id", "left")
    spec = P.Spec(
        outputs=[("f1", P.Plain("B1_2", "mean")), ("f2", P.Plain("B3_2", "mean")), ("f3", P.Rate("B1_3"))], decode_keys=False
    )
    feats = P.profile(joined, spec, keep=["Test_id", "Label"])
    return smote(feats, ["f1", "f2", "f3"], label="Label", key="Test_id").select("Test_id", "synthetic", "f1", "f2", "f3", "Label")
