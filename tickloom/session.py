"""Utilities for creating and configuring a Spark session and running concurrent jobs."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Whole-stage codegen over about 70 columns produces methods larger than 8000 bytes, which the JVM never
# JIT-compiles, so they run at a third of the speed. This limit makes Spark generate smaller methods instead.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = "8000"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the UI and progress bar disabled; `settings` override the defaults."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        METHOD_LIMIT: COMPILED_METHOD_BYTES,
    }
    builder = SparkSession.builder.appName("tickloom").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session config value and restore its previous state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def low_disk_usage(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each action."""
    with temporary_conf(spark, SHUFFLE_CLEANUP_CONF, "true"), temporary_conf(
        spark, "spark.sql.parquet.compression.codec", "zstd"
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark actions from separate threads and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class _CloudpickleWrapper:
    """Unpickles to the wrapped value. Needed because a plain broadcast pickles functions and classes by reference."""

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


@contextmanager
def broadcast_functions(
    context: SparkContext, *functions: Callable
) -> Iterator[list[Callable]]:
    """Broadcast task functions to avoid shipping them with every job, and yield lightweight proxies valid until exit."""
    broadcast = context.broadcast(_CloudpickleWrapper(functions))
    try:
        yield [
            partial(lambda index, *args: broadcast.value[index](*args), index)
            for index in range(len(functions))
        ]
    finally:
        broadcast.destroy()
