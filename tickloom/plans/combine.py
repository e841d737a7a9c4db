"""Combine the raw partition directories into a single table for downstream stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import nullify_non_finite
from tickloom.sources.partitions import read_partition_folders
from tickloom.sources.schemas import OBSERVATION
from tickloom.sources.tables import write_parquet
from tickloom.spec import PANEL, PanelSpec


def combine_partitions(
    spark: SparkSession,
    source: str,
    output: str,
    schema: str = OBSERVATION,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Overwrite `output` with all rows from the `partition_id=N` directories, replacing NaN and infinities with null.

    Every directory is validated before anything is written. An interrupted run leaves the table marked as
    incomplete and without `_SUCCESS`, so downstream stages reject it.
    """
    return write_parquet(
        nullify_non_finite(read_partition_folders(spark, source, schema, spec.period)),
        output,
    )
