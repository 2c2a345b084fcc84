"""Streaming reports: the exam detail tables read as streams of files.

Each report starts a Structured Streaming query that processes every file
available now into a parquet sink under the shared work folder, with its
checkpoint beside it, and returns the sink's committed rows as a batch table.
Running a report again resumes from the checkpoint, so rows already delivered
are not delivered twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqscore.plans.model_reports import cohort_result
from seqscore.plans.workspace import lasting_dir
from seqscore.sources.tables import DETAIL_SCHEMAS, table_version
from seqscore.streaming import jobs


def _paths(spark: SparkSession, name: str, version: str) -> tuple[str, str]:
    """Sink and checkpoint of a report, the same in every run over the same files, so that a rerun resumes."""
    base = lasting_dir(spark, f"streams/{name}-{version}")
    return f"{base}/sink", f"{base}/checkpoint"


def stream_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """A1 speed and response statistics of every exam_a row, computed as the rows stream in."""
    source = jobs.read_stream(spark, f"{root}/exam_a.parquet", DETAIL_SCHEMAS["A"])
    sink, checkpoint = _paths(spark, "a1_block_stats", table_version(spark, f"{root}/exam_a.parquet"))
    jobs.run_to_files(jobs.a1_block_stats(source), sink, checkpoint)
    return jobs.read_sink(spark, sink, jobs.A1_STATS_SCHEMA)


def stream_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the exam_b sittings under the trained cohort B bundle, as their rows stream in."""
    trained = cohort_result(spark, root, "B")
    source = jobs.read_stream(spark, f"{root}/exam_b.parquet", DETAIL_SCHEMAS["B"])
    sink, checkpoint = _paths(spark, "scores_b", table_version(spark, f"{root}/exam_b.parquet", trained.bundle_path))
    jobs.run_to_files(jobs.score_stream(source, "B", trained.bundle), sink, checkpoint)
    return jobs.read_sink(spark, sink, jobs.SCORE_SCHEMA)
