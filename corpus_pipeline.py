"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and mix ``documents``.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` over all rows
that the stage before it kept, where ``folder`` holds the tables ``labels`` and
``benchmark``. ``run`` applies the stages in order to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqscore.llm import decontamination, mixing, privacy, simhash, toxicity
from seqscore.llm.reports import SOURCE_WEIGHTS, TOXIC_FROM
from seqscore.plans.workspace import stored
from seqscore.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model trained on the folder's labels finds toxic."""
    model = toxicity.train_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(docs["text"], model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group with close SimHash fingerprints."""
    groups = simhash.near_duplicates(docs)
    return docs.join(stored(groups.where("doc_id <> component_id").select("doc_id"), "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain a passage of the folder's benchmark."""
    leaks = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = docs.withColumn("text", privacy.masked(docs["text"], privacy.train_tagger(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents so that the sources reach their target weights."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus of a folder's ``documents``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
