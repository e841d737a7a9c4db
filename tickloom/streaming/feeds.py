"""Helpers for reading Parquet file streams and starting streaming queries."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources import files


def read_feed(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The streaming file source accepts a single file only through a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query. `process_batch` must be idempotent, as a restart can replay a micro-batch.

    The query triggers every `interval`. Without one, it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    return writer.trigger(**trigger).start()
