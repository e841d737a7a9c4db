"""Validation and deduplication of feed messages, each containing a complete new or corrected panel row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.expressions import quote, text
from tickloom.functions.frames import last_rows, nullify_non_finite, with_columns
from tickloom.spec import PANEL, PanelSpec

ARRIVAL_ID = "arrival_id"
RECEIVED_AT = "received_at"
ARRIVAL_VERSION = (RECEIVED_AT, ARRIVAL_ID)


def _has_identifiers(spec: PanelSpec) -> str:
    return " AND ".join(f"{quote(name)} IS NOT NULL" for name in spec.identifiers)


def valid_arrivals(arrivals: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return the messages whose identifiers are all non-null."""
    return arrivals.filter(_has_identifiers(spec))


def invalid_arrivals(arrivals: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return messages with a null identifier, deduplicated but otherwise unchanged, with a rejection `reason`."""
    missing_id_exprs = ", ".join(
        f"IF({quote(name)} IS NULL, {text(name)}, NULL)" for name in spec.identifiers
    )
    deduplicated_df = last_rows(
        arrivals.filter(f"NOT ({_has_identifiers(spec)})"), [ARRIVAL_ID], [RECEIVED_AT]
    )
    return with_columns(
        deduplicated_df,
        {"reason": f"concat('missing ', concat_ws(', ', {missing_id_exprs}))"},
    )


def get_latest_records(arrivals: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return the latest valid message for each row ID, replacing NaN and infinite values with null."""
    return nullify_non_finite(
        last_rows(valid_arrivals(arrivals, spec), [spec.row_id], ARRIVAL_VERSION)
    )


def with_null_version(panel: DataFrame) -> DataFrame:
    """Add null version columns to panel rows, so that any message supersedes them."""
    return with_columns(
        panel,
        {RECEIVED_AT: "CAST(NULL AS TIMESTAMP)", ARRIVAL_ID: "CAST(NULL AS BIGINT)"},
    )
