"""Where jobs put intermediate tables, bundles and outputs.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so lost executors can recompute from it and
nothing lands on a machine-local disk. On one machine the session's warehouse
folder stands in when the setting is absent; a cluster without it is refused.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_RUN = uuid.uuid4().hex[:12]


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this library's files; the same path for the whole session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_seqscore"


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` that is unique to this process."""
    return f"{shared_root(spark)}/seqscore-{_RUN}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` that no earlier call has returned."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` that stays the same across runs (stream sinks and checkpoints)."""
    return f"{shared_root(spark)}/seqscore-lasting/{name}"


def folder_key(path: str) -> str:
    """A short name for a table folder that is the same in every process."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set from the configuration (or the shared root) if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = f"{shared_root(spark)}/checkpoints"
    sc.setCheckpointDir(target)
    return target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the stored copy.

    Used before work that reads the same table many times (model fitting over
    several folds), so a lost executor re-reads stored files instead of
    replaying the whole feature plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet in the shared folder and read it back.

    Like ``cut_lineage``, but compressed and column-pruned on later reads, and
    the planner knows the size of the stored files: a small table is broadcast
    to its joins and a large one is not, without a hint.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Cache a small, often-read result in memory with disk spill."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
