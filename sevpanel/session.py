"""Helpers that depend on the caller's Spark session.

The library never changes a session's configuration except in one place:
when a local session has no ``spark.checkpoint.dir``, :func:`work_root`
creates a private folder for it, as a test session would. On a cluster the
checkpoint folder must be configured by the caller, because it has to be a
shared, reliable file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, or None when unset."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return conf or None


def work_root(spark: SparkSession) -> str:
    """A shared folder for checkpoints, stream progress and written tables.

    It is the session's ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a new private folder is created and set as the
    checkpoint folder; on a cluster an unset folder is an error.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example on HDFS or object storage) for checkpoints and results"
        )
    local = tempfile.mkdtemp(prefix="sevpanel-")
    spark.sparkContext.setCheckpointDir(local)
    return checkpoint_dir(spark) or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    root = work_root(spark).rstrip("/")
    return f"{root}/sevpanel/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Fix a DataFrame's contents and partitioning for several later actions.

    With a checkpoint folder the data is written there and lineage is cut, so
    a lost executor cannot make two actions see different partitions. Without
    one it is persisted to memory and disk; lost blocks are then recomputed
    from the same physical plan, which keeps the same partitioning.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = [
    "checkpoint_dir",
    "work_root",
    "new_run_dir",
    "materialize",
    "path_exists",
]
