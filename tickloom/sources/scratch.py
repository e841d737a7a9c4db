"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import TemporaryFolder

_SCRATCH_DIR_CONF = "spark.tickloom.workingSpace"


def scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    default_dir = f"{scratch_root(spark)}/tickloom-{spark.sparkContext.applicationId}"
    return f"{spark.conf.get(_SCRATCH_DIR_CONF, '') or default_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch_dir(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's scratch paths to a temporary directory that is deleted on exit."""
    temp_dir = TemporaryFolder(spark, scratch_root(spark), "tickloom")
    previous_dir = spark.conf.get(_SCRATCH_DIR_CONF, "")
    spark.conf.set(_SCRATCH_DIR_CONF, temp_dir.path)
    try:
        yield
    finally:
        spark.conf.set(_SCRATCH_DIR_CONF, previous_dir)
        temp_dir.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, truncating its lineage.

    The copy survives executor loss and gives downstream plans size statistics and column pruning.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


@contextmanager
def temporary_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy on exit."""
    temp_dir = TemporaryFolder(df.sparkSession, scratch_root(df.sparkSession), label)
    try:
        yield _write_and_reload(df, f"{temp_dir.path}/rows")
    finally:
        temp_dir.remove()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
