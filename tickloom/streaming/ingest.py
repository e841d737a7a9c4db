"""Streaming ingestion of the arrivals feed using row-level upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.frames import select_columns
from tickloom.operators.arrivals import (
    ARRIVAL_VERSION,
    get_latest_records,
    invalid_arrivals,
)
from tickloom.plans.merge import quarantine_table
from tickloom.plans.refresh import FeatureTable
from tickloom.session import run_concurrently
from tickloom.sources.keyed import KeyedTable
from tickloom.spec import PANEL, PanelSpec
from tickloom.streaming.feeds import for_each_batch


def get_current_table(
    spark: SparkSession, output: str, spec: PanelSpec = PANEL
) -> KeyedTable:
    """Return the table that holds the latest valid record for each row ID."""
    return KeyedTable(spark, f"{output}/current_rows", [spec.row_id], ARRIVAL_VERSION)


def start_ingest(
    arrivals: DataFrame,
    output: str,
    spec: PanelSpec = PANEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert valid records into the `get_current_table` table and quarantine those with missing identifiers."""
    spark = arrivals.sparkSession
    current = get_current_table(spark, output, spec)
    quarantine = quarantine_table(spark, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: current.upsert(get_latest_records(batch_df, spec)),
            lambda: quarantine.upsert(invalid_arrivals(batch_df, spec)),
        )

    return for_each_batch(arrivals, process_batch, output, interval)


def start_series_features(
    arrivals: DataFrame,
    output: str,
    spec: PanelSpec = PANEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the `FeatureTable` under `output`. Series are ordered by event time, not arrival time."""
    table = FeatureTable(arrivals.sparkSession, output, spec)
    projected_df = select_columns(
        arrivals, [*spec.identifiers, spec.target, *ARRIVAL_VERSION]
    )
    return for_each_batch(
        projected_df, lambda batch_df, _: table.apply(batch_df), output, interval
    )
