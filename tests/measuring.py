"""Helpers for measuring job counts and shuffle disk usage in a local Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of Spark jobs that an action starts, from any of its threads."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for path in Path(spark.conf.get("spark.local.dir")).glob(
        "blockmgr-*/*/shuffle_*.data"
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def shuffle_bytes_retained(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files written by an action that remain on disk when it returns."""
    existing_files = _shuffle_file_sizes(spark)
    action()
    return sum(
        size
        for path, size in _shuffle_file_sizes(spark).items()
        if path not in existing_files
    )


def shuffle_bytes_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of new shuffle files seen during an action, even if Spark deletes them before it ends."""
    existing_files, observed_sizes = _shuffle_file_sizes(spark), {}
    with ThreadPoolExecutor(1) as pool:
        future, is_done = pool.submit(action), False
        while not is_done:
            is_done = bool(wait([future], 0.02).done)
            observed_sizes |= _shuffle_file_sizes(spark)
        future.result()
    return sum(
        size for path, size in observed_sizes.items() if path not in existing_files
    )
