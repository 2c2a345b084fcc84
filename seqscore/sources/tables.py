"""Readers and writers for rosters, detail tables, scores and importances.

Every reader declares its schema, so nothing is inferred from the data and a
malformed file fails loudly instead of changing column types. Parquet and
headed CSV are both accepted; CSV sequence cells are quoted text.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqscore.operators.profiles import A_SEQUENCE_COLUMNS, B_SEQUENCE_COLUMNS
from seqscore.operators.tables import ValidationError
from seqscore.plans.workspace import stored

KEY_FIELDS = [
    T.StructField("Test_id", T.StringType()),
    T.StructField("PrimaryKey", T.StringType()),
    T.StructField("Age", T.StringType()),
    T.StructField("TestDate", T.IntegerType()),
]

DETAIL_SCHEMAS = {
    "A": T.StructType(KEY_FIELDS + [T.StructField(c, T.StringType()) for c in A_SEQUENCE_COLUMNS]),
    "B": T.StructType(KEY_FIELDS + [T.StructField(c, T.StringType()) for c in B_SEQUENCE_COLUMNS]),
}

TRAIN_ROSTER_SCHEMA = T.StructType(
    [T.StructField("Test_id", T.StringType()), T.StructField("Test", T.StringType()), T.StructField("Label", T.IntegerType())]
)
EXAM_ROSTER_SCHEMA = T.StructType(
    [T.StructField("Test_id", T.StringType()), T.StructField("Test", T.StringType()), T.StructField("line_no", T.LongType())]
)


def balanced(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the cluster has cores.

    Sequence profiles are CPU-bound per row, so a source stored as one large
    row group would otherwise run as a single task. A table that already has
    enough partitions is returned unchanged (no shuffle).
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.isStreaming:
        return df
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _csv_parts(spark: SparkSession, path: str) -> list[DataFrame]:
    """The CSV files under ``path`` with their text cells, one table for each different header."""
    # An unquoted empty cell is NULL, a quoted one is empty text.
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("nullValue", "\0")
    files: dict[tuple[str, ...], list[str]] = {}
    for file in data_files(spark, path) or [path]:
        files.setdefault(tuple(reader.csv(file).columns), []).append(file)
    return [reader.csv(some) for some in files.values()]


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None, required: tuple[str, ...] = (), order_col: str | None = None) -> DataFrame:
    """The schema's columns by name; with ``order_col``, also the place of each row where the files don't have that column."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    parts = []
    for part in _csv_parts(spark, path) if fmt == "csv" else [spark.read.parquet(path)]:
        missing = [c for c in required if c not in part.columns]
        if missing:
            raise ValidationError(f"{path} lacks required columns: {missing}")
        cells = [F.col(f.name).try_cast(f.dataType) if fmt == "csv" else F.col(f.name).cast(f.dataType) for f in schema.fields if f.name in part.columns]
        named = [c.alias(f.name) for c, f in zip(cells, [f for f in schema.fields if f.name in part.columns])]
        place = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__block"), F.monotonically_increasing_id().alias("__row")]
        parts.append(part.select(*named, *(place if order_col and order_col not in part.columns else [])))
    rows = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    return _in_file_order(rows, order_col) if "__row" in rows.columns else rows


def _in_file_order(rows: DataFrame, order_col: str) -> DataFrame:
    """Number rows from 1 by file name and place in the file. A task reads a block of a file from start to end."""
    rows = stored(rows, "rows-of-files")
    blocks = rows.groupBy("__file", "__block").agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    before = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows")
    numbered = rows.join(blocks, ["__file", "__block"]).withColumn(order_col, F.col("__before") + F.col("__row") - F.col("__first") + 1)
    return numbered.drop("__file", "__block", "__row", "__first", "__before")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_roster(spark: SparkSession, path: str, training: bool = False, fmt: str | None = None) -> DataFrame:
    """A roster with its declared schema (``Label`` for training, ``line_no`` for scoring).

    Columns are found by name, in any order. A scoring roster without ``line_no`` is
    numbered in file order, its files in name order. One without ``Test_id`` or ``Test`` is refused.
    """
    schema = TRAIN_ROSTER_SCHEMA if training else EXAM_ROSTER_SCHEMA
    return _read(spark, path, schema, fmt, ("Test_id", "Test"), None if training else "line_no")


def read_details(spark: SparkSession, path: str, cohort: str, fmt: str | None = None, required: bool = True) -> DataFrame:
    """A cohort's detail table with its declared schema.

    When ``required`` is false and the path does not exist, an empty table of
    the same schema is returned, so a cohort without a detail file scores its
    roster ids as defaults instead of failing the run.
    """
    schema = DETAIL_SCHEMAS[cohort]
    if not required and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _read(spark, path, schema, fmt)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files under ``path`` in name order, without hidden ones and markers."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = [], fs.listFiles(hpath, True) if fs.exists(hpath) else None
    while files and files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")):
            found.append(file.toString())
    return sorted(found)


def table_version(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of the files under ``paths``: another one after any change."""
    jvm = spark.sparkContext._jvm
    seen = hashlib.sha1()
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            f = files.next()
            seen.update(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}\n".encode())
    return seen.hexdigest()[:16]


def write_scores(scores: DataFrame, path: str, order_col: str = "line_no", single_file: bool = False) -> None:
    """Write ``Test_id,Label`` as headed CSV in ``order_col`` order.

    The sort is a range-partitioned global sort, so part files are in roster
    order when read back by name; ``single_file`` coalesces to one file for
    small deliveries.
    """
    out = scores.orderBy(order_col).select("Test_id", "Label")
    if single_file:
        out = out.coalesce(1)
    # An existing output is never replaced: the path belongs to the caller.
    out.write.mode("errorifexists").option("header", True).csv(path)


def write_importances(importances: DataFrame, path: str) -> None:
    """Write one headed ``feature,importance`` CSV per cohort (``cohort=`` folders)."""
    (
        importances.select("cohort", "feature", "importance")
        .repartition("cohort")
        .sortWithinPartitions("cohort", F.desc("importance"), "feature")
        .write.mode("errorifexists")
        .partitionBy("cohort")
        .option("header", True)
        .csv(path)
    )
