"""Readers for the market tables in a data directory, and the packed array layout for wide query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import array_of
from tickloom.functions.frames import select_columns
from tickloom.models.linear import LinearModel, load_linear_models
from tickloom.sources import schemas
from tickloom.sources.schemas import FEATURES, RESPONDERS
from tickloom.sources.tables import read_parquet
from tickloom.spec import PANEL

IDENTIFIERS = PANEL.identifiers
TARGET = PANEL.target
OTHER_RESPONDERS = tuple(name for name in RESPONDERS if name != TARGET)
CANDIDATES = (*FEATURES, *OTHER_RESPONDERS)

# Select expressions for all value columns, with features and responders packed into two arrays.
PACKED_VALUES = {
    "weight": "weight",
    "features": array_of(FEATURES),
    "responders": array_of(RESPONDERS),
}


def table_path(sf_dir: str, table_name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{table_name}.parquet"


def panel_path(sf_dir: str) -> str:
    return table_path(sf_dir, "market_panel")


def panel(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Read the raw panel, optionally selecting only the given columns."""
    panel_df = read_parquet(spark, panel_path(sf_dir), schemas.MARKET_PANEL)
    return select_columns(panel_df, columns) if columns else panel_df


def read_repartitioned_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the panel, repartitioned so compute-heavy queries use all cores even if it is one small file."""
    return read_parquet(
        spark, panel_path(sf_dir), schemas.MARKET_PANEL, spread_by=PANEL.row_id
    )


def read_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_parquet(
        spark, table_path(sf_dir, "model_forecasts"), schemas.MODEL_FORECASTS
    )


def saved_linear_models(spark: SparkSession, sf_dir: str) -> dict[str, LinearModel]:
    return load_linear_models(
        read_parquet(spark, table_path(sf_dir, "linear_terms"), schemas.LINEAR_TERMS)
    )
