"""Summary tables for distribution plots: histograms, densities, box plots and bins."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.expressions import (
    constant_array,
    has_value,
    double_literal,
    finite_column,
    quote,
    sample_std,
)
from tickloom.functions.frames import (
    aggregate,
    select_columns,
    create_local_df,
    slot_name,
    stack,
    with_columns,
)
from tickloom.operators.profiling import QUARTILES, column_statistics
from tickloom.operators.quantiles import (
    exact_quantiles,
    quantile_edges,
    with_bin,
    with_interval_indices,
)
from tickloom.spec import PANEL, PanelSpec

# Beyond this many bandwidths a Gaussian kernel is below 1e-21 of its peak, which is negligible in double precision.
KERNEL_REACH = 10


def _column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the (min, max) range of each non-empty column, padded to a width of 1 for constant columns."""
    stats = column_statistics(df, columns, low="min(value)", high="max(value)")
    margins = {
        name: 0.5 if row["low"] == row["high"] else 0.0 for name, row in stats.items()
    }
    return {
        name: (row["low"] - margins[name], row["high"] + margins[name])
        for name, row in stats.items()
    }


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Count each column's values in equal-width bins, including empty bins.

    Each bin includes its lower edge. The last bin also includes its upper edge.
    """
    edges = {
        name: [low + index * (high - low) / bins for index in range(bins + 1)]
        for name, (low, high) in _column_ranges(df, columns).items()
    }
    inner_edges = {name: sorted(set(edges.get(name, [])[1:-1])) for name in columns}
    interval_cols = [f"_interval_{index}" for index in range(len(columns))]
    counts_df = aggregate(
        stack(with_interval_indices(df, inner_edges, interval_cols), interval_cols),
        ["slot", "value"],
        n="count(1)",
    )

    def get_interval_index(name: str, index: int) -> int | None:
        """Return the bin's interval index, or None if the bin is empty because rounding made its edges equal."""
        if index < bins - 1 and edges[name][index] == edges[name][index + 1]:
            return None
        return bisect_right(inner_edges[name], edges[name][index])

    grid_df = create_local_df(
        df.sparkSession,
        [
            (
                columns.index(name),
                get_interval_index(name, index),
                name,
                index,
                bounds[index],
                bounds[index + 1],
            )
            for name, bounds in edges.items()
            for index in range(bins)
        ],
        "slot int, value double, column_name string, bin int, lower_edge double, upper_edge double",
    )
    joined_df = grid_df.join(F.broadcast(counts_df), ["slot", "value"], "left")
    return select_columns(
        joined_df,
        ["column_name", "bin", "lower_edge", "upper_edge"],
        n_values="coalesce(n, 0)",
    )


def joint_histogram(df: DataFrame, axes: dict[str, str], bins: int = 50) -> DataFrame:
    """Count rows with no missing axis value on an equal-width grid. `axes` maps output names to input columns."""
    complete_df = df.filter(" AND ".join(map(has_value, axes.values())))
    ranges = _column_ranges(complete_df, list(axes.values()))

    def build_bin_expr(name: str) -> str:
        low, high = ranges.get(name, (0.0, 1.0))
        scaled = f"try_divide({bins} * ({quote(name)} - {double_literal(low)}), {double_literal(high - low)})"
        return f"CAST(least(floor({scaled}), {bins - 1}) AS INT)"

    binned_df = select_columns(
        complete_df,
        [],
        **{output: build_bin_expr(name) for output, name in axes.items()},
    )
    return aggregate(binned_df, list(axes), n_rows="count(1)")


def kernel_density(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Evaluate a Gaussian KDE of each non-constant column on a uniform grid over its range, using Scott's rule.

    Each value is paired only with the grid points within the kernel's cutoff radius. The bandwidth shrinks
    as the row count grows, so on large tables that is one or two points.
    """
    stats = column_statistics(
        df,
        columns,
        n="count(1)",
        std="stddev_samp(value)",
        low="min(value)",
        high="max(value)",
    )
    params_df = create_local_df(
        df.sparkSession,
        [
            (
                columns.index(name),
                row["n"],
                row["low"],
                row["high"] - row["low"],
                row["std"] * row["n"] ** -0.2,
            )
            for name, row in stats.items()
            if row["low"] < row["high"]
        ],
        "slot int, n bigint, low double, extent double, bandwidth double",
    )
    max_index = n_points - 1
    grid_value = f"(low + point * extent / {max_index})"

    def snap_to_grid(offset: int) -> str:
        return f"CAST(least(greatest(rint((value - low + {offset} * bandwidth) / extent * {max_index}), 0), {max_index}) AS INT)"

    values_df = (
        stack(df, columns)
        .filter("value IS NOT NULL")
        .join(F.broadcast(params_df), "slot")
    )
    pairs_df = values_df.selectExpr(
        "*",
        f"explode(sequence({snap_to_grid(-KERNEL_REACH)}, {snap_to_grid(KERNEL_REACH)})) AS point",
    )
    sums_df = aggregate(
        pairs_df,
        ["slot", "point"],
        mass=f"sum(exp(-0.5D * pow(({grid_value} - value) / bandwidth, 2)))",
    )
    grid_df = params_df.selectExpr("*", f"explode(sequence(0, {max_index})) AS point")
    return select_columns(
        grid_df.join(F.broadcast(sums_df), ["slot", "point"], "left"),
        [],
        column_name=slot_name(columns),
        point="point",
        grid_value=grid_value,
        density=f"coalesce(mass, 0) / (n * bandwidth * {double_literal(math.sqrt(math.tau))})",
    )


def box_summary(df: DataFrame, column: str, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute quartiles, whiskers at the furthest values within `iqr_multiplier` IQRs of the box, and outlier counts."""
    q1, median, q3 = map(
        double_literal, exact_quantiles(df, [column], QUARTILES).get(column, [None] * 3)
    )
    value = finite_column(column)
    margin = f"{double_literal(iqr_multiplier)} * ({q3} - {q1})"
    lower_fence = f"({q1} - {margin})"
    upper_fence = f"({q3} + {margin})"
    return aggregate(
        df,
        [],
        n_present=f"count({value})",
        q1=q1,
        median_value=median,
        q3=q3,
        lower_whisker=f"least(min(IF({value} >= {lower_fence}, {value}, NULL)), {q1})",
        upper_whisker=f"greatest(max(IF({value} <= {upper_fence}, {value}, NULL)), {q3})",
        n_low=f"count_if({value} < {lower_fence})",
        n_high=f"count_if({value} > {upper_fence})",
    )


def quantile_bins(
    df: DataFrame, column: str, output: str, bins: int = 100
) -> DataFrame:
    """Add each row's equal-frequency bin of `column`, with its `lower_edge` and `upper_edge`."""
    edges = quantile_edges(df, column, bins)
    bounds = constant_array(edges + edges[-1:], "double")
    return with_columns(
        with_bin(df, column, edges, output),
        {
            "lower_edge": f"get({bounds}, {quote(output)})",
            "upper_edge": f"get({bounds}, {quote(output)} + 1)",
        },
    )


def weight_profile(
    df: DataFrame, spec: PanelSpec = PANEL, bins: int = 100
) -> DataFrame:
    """Compute weight statistics per date and per target quantile bin (bin -1 for missing targets)."""
    binned_df = with_bin(df, spec.target, quantile_edges(df, spec.target, bins), "_bin")
    groups_expr = f"stack(2, 'date', CAST({quote(spec.date)} AS INT), 'target_bin', coalesce(_bin, -1))"
    return aggregate(
        binned_df.selectExpr(
            f"{finite_column(spec.weight)} AS value",
            f"{groups_expr} AS (grouped_by, group_id)",
        ),
        ["grouped_by", "group_id"],
        n_rows="count(1)",
        n_weights="count(value)",
        mean_weight="avg(value)",
        std_weight=sample_std("value"),
        min_weight="min(value)",
        max_weight="max(value)",
    )
