"""Operators for a forecast log, in which a model may forecast the same row more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.frames import (
    aggregate,
    select_columns,
    last_rows,
    nullify_non_finite,
)
from tickloom.operators.metrics import PREDICTION
from tickloom.spec import PANEL, PanelSpec

MODEL = "model_name"
FORECAST_VERSION = ("issued_at", "forecast_id")


def latest_forecasts(forecast_log: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return the latest forecast for each model and row ID, even if its prediction is missing."""
    return last_rows(forecast_log, [MODEL, spec.row_id], FORECAST_VERSION)


def with_outcomes(
    forecasts: DataFrame, panel: DataFrame, spec: PanelSpec = PANEL
) -> DataFrame:
    """Inner join forecasts to the panel on row ID, adding the date, target and weight columns."""
    return forecasts.join(
        select_columns(panel, [spec.row_id, spec.date, spec.target, spec.weight]),
        spec.row_id,
    )


def blend(forecast_log: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Return the count and unweighted mean of the models' latest predictions for each row ID."""
    latest_df = nullify_non_finite(latest_forecasts(forecast_log, spec))
    return aggregate(
        latest_df,
        [spec.row_id],
        n_models=f"count({PREDICTION})",
        blended=f"avg({PREDICTION})",
    )
