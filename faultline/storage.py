"""Shared storage helpers: the session's checkpoint folder, write-once tables and
lineage cuts.

Long plans are cut with ``DataFrame.checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``, so that a lost executor costs a re-read of
the checkpoint, not a recomputation from the raw files.
"""

from __future__ import annotations

import hashlib
import logging
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder configured for checkpoints, or None when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir to a location every executor can reach"
        )
    return f"{root}/faultline/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it once and reading it back.

    The rows go to a new Parquet table below the shared checkpoint folder, so
    the plan is computed exactly once, later reads get column pruning, and a
    lost executor costs a re-read instead of a recomputation. Without a
    shared folder the rows are persisted to memory and disk instead, which
    Spark recomputes from the lineage if an executor is lost.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder matches a path with wildcards."""
    fs, path = _fs(spark, pattern)
    return bool(fs.globStatus(path))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose write was finished."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def stable_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job's output for one source path; the same in every run with this checkpoint folder."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{os.path.dirname(work_dir(spark, name))}/{name}-{key}"


def write_once(df: DataFrame, target: str, compression: str = "snappy") -> bool:
    """Write ``df`` as Parquet to ``target`` unless a complete table is already there.

    The data is first written to a staging folder beside the target and then
    renamed onto the target in one step. A run stopped half-way leaves at most
    a staging folder; the next run writes a new one. What stands at the target
    without a finished write is moved aside, never deleted. Returns True when
    this call wrote the table.
    """
    spark = df.sparkSession
    if is_complete(spark, target):
        return False
    staging = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", compression).parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    if is_complete(spark, target):
        return False
    if fs.exists(dst):
        aside = f"{target.rstrip('/')}.partial-{uuid.uuid4().hex}"
        logging.getLogger(__name__).warning("moved the unfinished table %s to %s", target, aside)
        fs.rename(dst, _fs(spark, aside)[1])
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move the written table {staging} to {target}")
    return True
