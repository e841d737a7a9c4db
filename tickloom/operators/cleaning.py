"""Data cleaning: uninformative column detection, type downcasting, imputation and outlier clipping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickloom.functions.expressions import (
    filled,
    has_value,
    double_literal,
    finite_column,
    quote,
    is_non_constant,
)
from tickloom.functions.frames import aggregate, with_columns
from tickloom.operators.joins import skew_safe_join
from tickloom.operators.profiling import INTEGER_TYPES, column_statistics
from tickloom.operators.quantiles import exact_quantiles
from tickloom.spec import PANEL

FLOAT_TOLERANCE = 5e-4

# Mean of an unpivoted column, clamped to its range so that rounding cannot shift the mean of a constant column.
MEAN = "least(greatest(avg(value), min(value)), max(value))"


def classify_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Classify each column as 'empty', 'constant' (ignoring missing values) or 'varies'."""
    dtypes = dict(df.dtypes)
    # Large integers lose precision as doubles, so compare their low bits as well.
    low_bits = {
        f"_low_bits_{name}": f"{quote(name)} & 65535"
        for name in columns
        if dtypes[name] == "bigint"
    }
    stats = column_statistics(
        with_columns(df, low_bits),
        [*columns, *low_bits],
        varies=is_non_constant("value"),
    )
    non_constant = {
        name.removeprefix("_low_bits_") for name, row in stats.items() if row["varies"]
    }
    return {
        name: (
            "varies"
            if name in non_constant
            else "constant" if name in stats else "empty"
        )
        for name in columns
    }


def uninformative_columns(classifications: Mapping[str, str]) -> list[str]:
    """Return the columns classified as empty or constant."""
    return [
        name
        for name, classification in classifications.items()
        if classification != "varies"
    ]


def narrowest_types(
    df: DataFrame, tolerance: float = FLOAT_TOLERANCE
) -> dict[str, str]:
    """Return the narrowest type that each integer or double column can be downcast to.

    Integers get the smallest signed type that fits their range. Doubles become floats if the cast
    changes no finite value by more than `tolerance`.
    """
    dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in (*INTEGER_TYPES, "double")
    }
    stats = column_statistics(
        df,
        list(dtypes),
        low="min(value)",
        high="max(value)",
        error="max(abs(value - CAST(value AS FLOAT)))",
    )

    def get_narrowest_type(name: str) -> str:
        row = stats.get(name, {"low": 0, "high": 0, "error": 0})
        if dtypes[name] == "double":
            return "float" if row["error"] <= tolerance else "double"
        limits = zip(INTEGER_TYPES, (1 << 7, 1 << 15, 1 << 31))
        return next(
            (
                dtype
                for dtype, limit in limits
                if -limit <= row["low"] and row["high"] < limit
            ),
            "bigint",
        )

    return {name: get_narrowest_type(name) for name in dtypes}


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    return with_columns(
        df, {name: f"CAST({quote(name)} AS {dtype})" for name, dtype in dtypes.items()}
    )


def column_means(
    df: DataFrame, columns: Sequence[str], default: float | None = 0.0
) -> dict[str, float | None]:
    """Return the mean of each column's non-missing values, or `default` if there are none."""
    stats = column_statistics(df, columns, mean=MEAN)
    return {name: stats[name]["mean"] if name in stats else default for name in columns}


def fill_missing(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Replace missing values in each column of `fills` with its fill value."""
    return with_columns(df, {name: filled(name, fill) for name, fill in fills.items()})


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the column mean. An entirely missing column stays null."""
    return fill_missing(df, column_means(df, columns, default=None))


def clip_outliers(
    df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> DataFrame:
    """Clip each column to its exact `lower` and `upper` quantiles. Missing values become null."""

    def build_clip_expr(name: str, low: float, high: float) -> str:
        return f"IF({has_value(name)}, least(greatest({quote(name)}, {double_literal(low)}), {double_literal(high)}), NULL)"

    bounds = exact_quantiles(df, columns, [lower, upper])
    return with_columns(
        df,
        {
            name: build_clip_expr(name, *bounds.get(name, (0.0, 0.0)))
            for name in columns
        },
    )


def demean(
    df: DataFrame,
    column: str,
    by: str,
    mean_output: str,
    output: str,
    row_id: str = PANEL.row_id,
) -> DataFrame:
    """Add the group mean of `column` and each row's deviation from it."""
    means_df = aggregate(df, [by], **{mean_output: f"avg({finite_column(column)})"})
    return with_columns(
        skew_safe_join(df, means_df, [by], row_id),
        {output: f"{finite_column(column)} - {quote(mean_output)}"},
    )
