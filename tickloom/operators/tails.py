"""Upper-tail statistics for heavy-tailed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.expressions import (
    constant_array,
    has_value,
    double_literal,
    finite_column,
    quote,
    sample_std,
    is_non_constant,
)
from tickloom.functions.frames import aggregate, select_columns, stack, with_columns
from tickloom.operators.blocks import with_positions
from tickloom.operators.joins import skew_safe_join
from tickloom.operators.profiling import aggregate_per_column
from tickloom.operators.quantiles import exact_quantiles, grouped_quantile
from tickloom.sources.scratch import materialize
from tickloom.spec import PANEL, PanelSpec

# Aggregate expressions for the Hill estimator. Input rows need a `value` and their group's `threshold`.
_HILL_AGGREGATES = {
    "threshold": "max(threshold)",
    "n_tail": "count_if(value > threshold)",
    "tail_index": (
        "try_divide(count_if(value > threshold), "
        "sum(IF(value > threshold AND threshold > 0, ln(value / threshold), NULL)))"
    ),
}


def hill_tail_index(
    df: DataFrame, columns: Sequence[str], quantile: float = 0.95
) -> DataFrame:
    """Estimate each column's Hill tail index from values strictly above a quantile. Lower means a heavier tail."""
    quantiles_by_column = exact_quantiles(df, columns, [quantile])
    thresholds = constant_array(
        [quantiles_by_column.get(name, [None])[0] for name in columns], "double"
    )
    unpivoted_df = stack(df, columns).selectExpr(
        "*", f"{thresholds}[slot] AS threshold"
    )
    return aggregate_per_column(unpivoted_df, columns, ["n_tail"], **_HILL_AGGREGATES)


def tail_rows(df: DataFrame, column: str, quantile: float = 0.95) -> DataFrame:
    """Return the rows where `column` is strictly above a quantile, adding the quantile's value as `threshold`."""
    threshold = double_literal(
        exact_quantiles(df, [column], [quantile]).get(column, [None])[0]
    )
    return with_columns(
        df.filter(f"{has_value(column)} AND {quote(column)} > {threshold}"),
        {"threshold": threshold},
    )


def survival_curve(df: DataFrame, column: str, row_id: str = PANEL.row_id) -> DataFrame:
    """Return each non-missing value's ascending rank and the fraction of values at or above that rank."""
    values_df = select_columns(df, [row_id, column]).filter(has_value(column))
    return select_columns(
        with_positions(values_df, [], [column, row_id]),
        [row_id, column],
        sort_index="position",
        survival="(series_rows - position) / series_rows",
    )


def tail_profile(
    df: DataFrame, spec: PanelSpec = PANEL, quantile: float = 0.95
) -> DataFrame:
    """Compute the target's mean, volatility, kurtosis and Hill tail index per entity."""
    values_df = select_columns(
        df, [spec.entity, spec.row_id], value=finite_column(spec.target)
    )
    thresholds_df = materialize(
        grouped_quantile(values_df, spec.series, "value", quantile, spec.row_id),
        "thresholds",
    )
    return aggregate(
        skew_safe_join(
            values_df,
            thresholds_df.withColumnRenamed("quantile", "threshold"),
            spec.series,
            spec.row_id,
        ),
        spec.series,
        n_present="count(value)",
        mean_target="avg(value)",
        std_target=sample_std("value"),
        excess_kurtosis=f"IF({is_non_constant('value')}, kurtosis(value), NULL)",
        **_HILL_AGGREGATES,
    )
