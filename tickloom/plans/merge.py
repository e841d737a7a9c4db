"""Upsert the feed's new and corrected rows into a stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import quote
from tickloom.functions.frames import select_columns, nullify_non_finite, with_columns
from tickloom.operators.arrivals import (
    ARRIVAL_ID,
    ARRIVAL_VERSION,
    with_null_version,
    get_latest_records,
    invalid_arrivals,
)
from tickloom.session import run_concurrently
from tickloom.sources.keyed import STORED, KeyedTable
from tickloom.sources.schemas import PANEL_ARRIVALS
from tickloom.sources.tables import read_parquet
from tickloom.spec import PANEL, PanelSpec

MERGED_TABLE = "merged_panel"
QUARANTINE_TABLE = "quarantine"


def quarantine_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return the table of rejected messages and their rejection reasons, deduplicated by arrival id."""
    return KeyedTable(spark, f"{base_path}/{QUARANTINE_TABLE}", [ARRIVAL_ID])


def merge_arrivals(
    spark: SparkSession,
    source: str,
    arrivals: str,
    output: str,
    schema: str = PANEL_ARRIVALS,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Upsert the arrivals into the copy of the panel stored under `output`, and return that table.

    The copy is created from `source` on the first call. Each row stores the version of its source message, so
    duplicate or out-of-order deliveries do not affect the result. It also stores its `origin` relative to
    `source`: 'kept', 'updated' or 'inserted'. Messages have no period column: a row retains its stored period
    if its date is unchanged, and otherwise the period is derived from the date.
    """
    arrivals_df = read_parquet(spark, arrivals, schema)
    columns = [*spec.identifiers, *spec.values(arrivals_df.columns)]
    table = KeyedTable(
        spark, f"{output}/{MERGED_TABLE}", [spec.row_id], ARRIVAL_VERSION
    )

    def upsert_valid_arrivals() -> None:
        if not table.exists:
            panel_df = nullify_non_finite(read_parquet(spark, source, required=columns))
            table.create(
                with_null_version(with_columns(panel_df, {"origin": "'kept'"}))
            )
        derived_exprs = {
            "origin": f"IF({STORED}.origin IN ('kept', 'updated'), 'updated', 'inserted')"
        }
        if period_type := dict(table.read().dtypes).get(spec.period):
            date_column = quote(spec.date)
            period_expr = (
                f"CAST(floor({date_column} / {spec.dates_per_period}) AS {period_type})"
            )
            derived_exprs[spec.period] = (
                f"IF({STORED}.{date_column} = {date_column}, {STORED}.{quote(spec.period)}, {period_expr})"
            )
        latest_df = get_latest_records(
            select_columns(arrivals_df, [*columns, *ARRIVAL_VERSION]), spec
        )
        upserts_df = table.look_up(
            latest_df, [*derived_exprs, spec.date, *ARRIVAL_VERSION]
        ).filter(table.supersedes())
        table.append(with_columns(upserts_df, derived_exprs))

    run_concurrently(
        spark,
        upsert_valid_arrivals,
        lambda: quarantine_table(spark, output).upsert(
            invalid_arrivals(arrivals_df, spec)
        ),
    )
    return table.read()
