"""Read raw Parquet data with one partition directory per period, named `<column>=<number>`."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.expressions import quote
from tickloom.session import run_concurrently
from tickloom.sources import files


def read_partition_folders(
    spark: SparkSession, root: str, schema: str, partition_column: str
) -> DataFrame:
    """Read all partitions with the given schema, deriving `partition_column` from the directory names.

    Spark silently reads missing columns as null when given an explicit schema, so each partition's
    Parquet footers are validated against it first.
    """
    names = [
        name
        for name in files.list_subfolders(spark, root)
        if re.fullmatch(rf"{re.escape(partition_column)}=-?\d+", name)
    ]
    if not names:
        raise ValueError(f"{root} has no {partition_column}=N folders")
    paths = [f"{root}/{name}" for name in names]
    declared = _column_signatures(StructType.fromDDL(schema))
    run_concurrently(
        spark,
        *(partial(_validate_folder_schema, spark, path, declared) for path in paths),
    )
    return (
        spark.read.schema(f"{schema}, {quote(partition_column)} int")
        .option("basePath", root)
        .parquet(*paths)
    )


def _column_signatures(schema: StructType) -> set[str]:
    return {f"{field.name} {field.dataType.simpleString()}" for field in schema}


def _validate_folder_schema(
    spark: SparkSession, folder: str, declared: set[str]
) -> None:
    actual = _column_signatures(
        spark.read.option("mergeSchema", True).parquet(folder).schema
    )
    if actual != declared:
        raise ValueError(
            f"{folder} differs from the declared schema: "
            f"lacks {sorted(declared - actual)}, has {sorted(actual - declared)}"
        )
