"""Readers and writers for Parquet and CSV tables."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.frames import collect_bounded, create_local_df, require_columns
from tickloom.sources import files
from tickloom.sources.keyed import KeyedTable, is_keyed_table

MAX_PARAMETER_ROWS = 100_000
MIN_TASK_BYTES = 1 << 20

# Use RFC 4180 quoting and preserve leading and trailing whitespace in names.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    required: Iterable[str] = (),
    spread_by: str | None = None,
) -> DataFrame:
    """Read a Parquet file, directory or `KeyedTable`, raising if it is incomplete or missing a `required` column.

    A single file may have too few row groups to use all cores. Compute-heavy jobs can set `spread_by`
    to repartition by that column in this case. Other inputs are never repartitioned.
    """
    if files.exists(spark, _in_progress_marker_path(path)):
        raise ValueError(
            f"{path} is incomplete: the job writing it stopped or is still running"
        )
    if is_keyed_table(spark, path):
        snapshot_df = require_columns(KeyedTable(spark, path).read(), required, path)
        return snapshot_df.to(StructType.fromDDL(schema)) if schema else snapshot_df
    df = require_columns(
        (spark.read.schema(schema) if schema else spark.read).parquet(path),
        required,
        path,
    )
    if spread_by and files.is_file(spark, path):
        size_bytes, num_row_groups = files.parquet_layout(spark, path)
        if (
            num_partitions := min(
                size_bytes // MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
            )
        ) > 2 * num_row_groups:
            return df.repartition(num_partitions, spread_by)
    return df


def _in_progress_marker_path(path: str) -> str:
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}.unfinished"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back. A marker file flags it as incomplete until the write succeeds."""
    with files.in_progress_marker(df.sparkSession, _in_progress_marker_path(path)):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Replace only the partitions present in `df` (dynamic partition overwrite) and return the full table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_column
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory of CSV files with headers and read it back."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema.toDDL())


def write_report(spark: SparkSession, rows: Iterable[Sequence], path: str) -> None:
    """Write a header and a few rows as a single CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    files.write_text(spark, path, buffer.getvalue())


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).options(multiLine=True, **CSV_OPTIONS).csv(path)


def write_parameters(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> None:
    """Write fitted parameters as a single-file Parquet table."""
    create_local_df(spark, rows, schema).coalesce(1).write.mode("overwrite").parquet(
        path
    )


def collect_parameters(df: DataFrame) -> pa.Table:
    """Collect fitted parameters to the driver. Their size depends on the model, not on the data volume."""
    table = collect_bounded(df, MAX_PARAMETER_ROWS)
    if table is None:
        raise ValueError(
            f"a parameter table may have at most {MAX_PARAMETER_ROWS} rows"
        )
    return table


def read_parameters(spark: SparkSession, schema: str, path: str) -> pa.Table:
    """Read a table written by `write_parameters`, sorted by its first column."""
    table = collect_parameters(read_parquet(spark, path, schema))
    return table.sort_by(table.column_names[0])
