"""Structured Streaming versions of the per-sitting reports and of scoring.

Sequence profiles, feature derivation and model scoring are all narrow,
stateless projections, so the batch code runs unchanged on a streaming
DataFrame. What streaming adds is delivery: detail rows arrive as files, each
micro-batch is written to a file sink, and the query's checkpoint records
which source files and which output batches are done. A query stopped (or a
driver lost) part-way resumes from the checkpoint and neither loses nor
repeats rows: the file sink commits every batch exactly once.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seqscore.functions import scalars as S
from seqscore.operators import profiles as P
from seqscore.plans.scoring import score_cohort
from seqscore.sources.bundle import Bundle
from seqscore.sources.tables import path_exists


def _file_pattern(path: str) -> str:
    """A glob that matches exactly ``path``; the file source needs a pattern, not a single file."""
    head, tail = os.path.split(path.rstrip("/"))
    return f"{head}/{re.escape(tail[:-1])}[{tail[-1]}]" if tail else path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None, is_dir: bool | None = None
) -> DataFrame:
    """A parquet folder (or one parquet file) read as a stream of new files, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir is None:
        is_dir = _is_dir(spark, path)
    return reader.parquet(path if is_dir else _file_pattern(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def start_to_files(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start writing ``stream`` to a parquet file sink with its checkpoint.

    With ``available_now`` the query processes every file present at start (in
    as many micro-batches as the source's limits make) and then stops.
    """
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_files(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now into ``sink`` and wait until done."""
    start_to_files(stream, sink, checkpoint).awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a file sink (an empty table if nothing was committed yet)."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


A1_STATS = P.Spec(
    outputs=[
        ("A1_rt_mean", P.Plain("A1_4", "mean")),
        ("A1_rt_std", P.Plain("A1_4", "std")),
        ("A1_resp_rate", P.Rate("A1_3")),
    ],
    decode_keys=False,
)

A1_STATS_SCHEMA = T.StructType(
    [T.StructField("Test_id", T.StringType())] + [T.StructField(n, T.DoubleType()) for n, _ in A1_STATS.outputs]
)

SCORE_SCHEMA = T.StructType([T.StructField("Test_id", T.StringType()), T.StructField("score", T.DoubleType())])


def a1_block_stats(details: DataFrame) -> DataFrame:
    """A1 mean and population std of the reaction times and the response rate, per detail row."""
    return P.profile(details, A1_STATS, keep=["Test_id"])


def score_stream(details: DataFrame, cohort: str, bundle: Bundle) -> DataFrame:
    """``Test_id`` and ``score`` of each arriving detail row, as the batch scoring job scores it."""
    scored = score_cohort(details, cohort, bundle)
    return scored.select("Test_id", S.finite(scored["Label"]).alias("score"))
