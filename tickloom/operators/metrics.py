"""Weighted evaluation metrics for predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.expressions import (
    has_value,
    partition_by,
    finite_column,
    quote,
    is_non_constant,
)
from tickloom.functions.frames import aggregate, select_columns
from tickloom.operators.quantiles import with_bin
from tickloom.spec import PANEL, PanelSpec

PREDICTION = "prediction"

_ERROR = "sum(w * (y - p) * (y - p))"
_ENERGY = "sum(w * y * y)"

# The sum of w * (y - weighted mean)^2. Covariances give it in one pass with far less floating-point
# cancellation than sum(w * y^2) - sum(w * y)^2 / sum(w).
_TOTAL_SUM_OF_SQUARES = "count(1) * (covar_pop(w * y, y) - try_divide(sum(w * y), sum(w)) * covar_pop(w, y))"


def _select_metric_inputs(
    df: DataFrame, by: Sequence[str], spec: PanelSpec
) -> DataFrame:
    """Select target `y`, prediction `p` and weight `w`. The weight is null for rows that cannot be scored."""
    weight_expr = f"IF({has_value(spec.target)} AND {has_value(PREDICTION)}, double({finite_column(spec.weight)}), NULL)"
    return select_columns(
        df, by, y=f"double({quote(spec.target)})", p=PREDICTION, w=weight_expr
    )


def weighted_metrics(
    df: DataFrame, by: Sequence[str] = (), spec: PanelSpec = PANEL
) -> DataFrame:
    """Compute weighted metrics per group, over rows with a prediction, target and weight.

    `weighted_r2` uses the weighted mean as its baseline, and `zero_mean_r2` uses a constant
    prediction of 0. Division by zero returns null.
    """
    return aggregate(
        _select_metric_inputs(df, by, spec).filter("w IS NOT NULL"),
        by,
        n_scored="count(1)",
        weight_sum="sum(w)",
        weighted_mse=f"try_divide({_ERROR}, sum(w))",
        weighted_r2=f"IF({is_non_constant('IF(w = 0, NULL, y)')}, 1 - try_divide({_ERROR}, {_TOTAL_SUM_OF_SQUARES}), NULL)",
        zero_mean_r2=f"1 - try_divide({_ERROR}, {_ENERGY})",
    )


def error_sums(df: DataFrame, by: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """Compute per-group partial sums for weighted MSE and zero-mean R2. They are additive across groups."""
    return aggregate(
        _select_metric_inputs(df, by, spec),
        by,
        n_scored="count(w)",
        weight_sum="sum(w)",
        squared_error=_ERROR,
        energy=_ENERGY,
    )


def daily_scores(
    df: DataFrame, by: Sequence[str] = (), spec: PanelSpec = PANEL
) -> DataFrame:
    """Compute the daily and cumulative zero-mean R2 for each date."""
    cumulative_window = f"OVER ({partition_by(by)} ORDER BY {quote(spec.date)})"
    return select_columns(
        error_sums(df, [*by, spec.date], spec).filter("n_scored > 0"),
        [*by, spec.date, "n_scored"],
        daily_r2="1 - try_divide(squared_error, energy)",
        running_r2=f"1 - try_divide(sum(squared_error) {cumulative_window}, sum(energy) {cumulative_window})",
    )


def error_by_weight(
    df: DataFrame,
    edges: Sequence[float],
    by: Sequence[str] = (),
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Compute each weight bin's share of the squared error and how much it reduces zero-mean R2."""
    binned_df = with_bin(df, spec.weight, edges, "weight_band")
    group_window = f"OVER ({partition_by(by)})"
    return select_columns(
        error_sums(binned_df, [*by, "weight_band"], spec).filter("n_scored > 0"),
        [*by, "weight_band", "n_scored", "squared_error"],
        error_share=f"try_divide(squared_error, sum(squared_error) {group_window})",
        lost_r2=f"try_divide(squared_error, sum(energy) {group_window})",
    )
