"""Read corpus tables and materialize intermediate results between the phases of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import SHUFFLE_CLEANUP_CONF, temporary_conf, low_disk_usage
from tickloom.sources.scratch import materialize, temporary_table
from tickloom.sources.tables import read_parquet

Materializer = Callable[[DataFrame, str], DataFrame]


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    return read_parquet(
        spark,
        f"{directory}/documents.parquet",
        required=["doc_id", "text"],
        spread_by="doc_id",
    )


def read_labels(spark: SparkSession, directory: str) -> DataFrame:
    return read_parquet(
        spark, f"{directory}/labels.parquet", required=["doc_id", "quality"]
    )


def materialize_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to Parquet on shared storage, so it survives executor loss, and clean up its shuffle files."""
    with temporary_conf(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label)


@contextmanager
def temporary_tables() -> Iterator[Materializer]:
    """Yield a function like `materialize_to_parquet` whose tables are highly compressed and deleted on exit."""
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame, label: str) -> DataFrame:
            with low_disk_usage(df.sparkSession):
                return stack.enter_context(temporary_table(df, label))

        yield materialize_temp
