"""Pearson correlations over pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.expressions import (
    constant_array,
    double_array,
    finite_or_null,
    has_value,
    finite_column,
    is_non_constant,
)
from tickloom.functions.frames import (
    aggregate,
    select_columns,
    create_local_df,
    slot_name,
    stack,
    with_columns,
)
from tickloom.operators.indicators import Lags
from tickloom.operators.moments import table_moments
from tickloom.operators.series import add_series_features, output_names
from tickloom.spec import PANEL, PanelSpec

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
MIN_RELIABLE_FRACTION = 1e-5


def pearson(x: str, y: str) -> str:
    """Return a SQL aggregate for the correlation, which is null unless both values vary over the complete pairs."""
    x, y = finite_or_null(x), finite_or_null(y)
    both_vary = f"{is_non_constant(f'IF({y} IS NULL, NULL, {x})')} AND {is_non_constant(f'IF({x} IS NULL, NULL, {y})')}"
    return _correlation_from_sums(
        both_vary, f"regr_sxy({y}, {x})", f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})"
    )


def _correlation_from_sums(both_vary: str, xy: str, xx: str, yy: str) -> str:
    return f"IF({both_vary}, try_divide({xy}, sqrt({xx}) * sqrt({yy})), NULL)"


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the upper triangle of the correlation matrix, including the diagonal, with columns sorted by name.

    A single scan computes all pairs from matrix products. This is numerically unstable when a column is
    constant, or nearly so, over a pair's complete rows, so those pairs are recomputed exactly in a second pass.
    """
    names = sorted(columns)
    moments = table_moments(df, names)
    counts = moments.pair_weights
    sums = moments.pair_sums
    with np.errstate(divide="ignore", invalid="ignore"):
        centred_squares = moments.squares - sums * sums / counts
        centred_products = (
            moments.products[: len(names), : len(names)] - sums * sums.T / counts
        )
        corr = np.clip(
            centred_products / np.sqrt(centred_squares) / np.sqrt(centred_squares.T),
            -1,
            1,
        )
    is_defined = (counts > 1) & (moments.squares > 0) & (moments.squares.T > 0)
    is_unstable = centred_squares < MIN_RELIABLE_FRACTION * moments.squares
    exact_corr = _correlate_pairs(
        df,
        names,
        np.argwhere(np.triu(is_defined & (is_unstable | is_unstable.T))).tolist(),
    )
    rows = [
        (
            names[a],
            names[b],
            round(counts[a, b]),
            exact_corr.get((a, b), corr[a, b]) if is_defined[a, b] else None,
        )
        for a, b in zip(*np.triu_indices(len(names)))
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, n_pairs bigint, correlation double",
    )


def _correlate_pairs(
    df: DataFrame, names: Sequence[str], pairs: list[list[int]]
) -> dict[tuple, float | None]:
    if not pairs:
        return {}
    pairs_expr = constant_array(
        [{"a": a, "b": b} for a, b in pairs], "struct<a: int, b: int>"
    )
    pairs_df = df.selectExpr(f"{double_array(names)} AS cells", f"inline({pairs_expr})")
    rows = aggregate(
        pairs_df, ["a", "b"], correlation=pearson("cells[a]", "cells[b]")
    ).collect()
    return {(row.a, row.b): row.correlation for row in rows}


def correlation_drift(
    df: DataFrame, features: Sequence[str], target: str, period: str
) -> DataFrame:
    """Compute the missing rate, mean, target correlation and `drift` for each period and feature.

    Drift is the period's correlation minus the overall correlation. The overall correlation is pooled
    from the per-period sums, so the data is scanned only once.
    """
    long_df = stack(
        select_columns(df, [period, *features], _target=finite_column(target)),
        features,
        [period, "_target"],
    )
    pairs_df = long_df.selectExpr(
        "*",
        "IF(_target IS NULL, NULL, value) AS x",
        "IF(value IS NULL, NULL, _target) AS y",
    )
    stats_df = aggregate(
        pairs_df,
        [period, "slot"],
        missing_share="count_if(value IS NULL) / count(1)",
        mean_value="avg(value)",
        n="count(x)",
        xy="regr_sxy(y, x)",
        xx="regr_sxx(y, x)",
        yy="regr_syy(y, x)",
        **{
            f"{agg}_{axis}": f"{agg}({axis})"
            for agg in ("avg", "min", "max")
            for axis in "xy"
        },
    )
    over = "OVER (PARTITION BY slot)"
    centred_df = with_columns(
        stats_df,
        {
            f"d{axis}": f"avg_{axis} - try_divide(sum(n * avg_{axis}) {over}, sum(n) {over})"
            for axis in "xy"
        },
    )
    period_corr = _correlation_from_sums(
        "min_x < max_x AND min_y < max_y", "xy", "xx", "yy"
    )
    overall_corr = _correlation_from_sums(
        " AND ".join(
            f"min(min_{axis}) {over} < max(max_{axis}) {over}" for axis in "xy"
        ),
        *(f"sum({a}{b} + n * d{a} * d{b}) {over}" for a, b in ("xy", "xx", "yy")),
    )
    return select_columns(
        centred_df,
        [period],
        feature=slot_name(features),
        missing_share="missing_share",
        mean_value="mean_value",
        correlation=period_corr,
        drift=f"{period_corr} - {overall_corr}",
    )


def lag_correlations(
    df: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int] = Lags.lags,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Compute each column's autocorrelation and target correlation at each lag, measured in rows within a series.

    All series are pooled. The columns are lagged as one array, so the rows are shuffled once.
    """
    lag_feature = Lags(["cells"], lags)
    array_df = select_columns(
        df,
        spec.identifiers,
        cells=double_array(columns),
        _target=finite_column(spec.target),
    )
    stack_args = ", ".join(
        f"{lag}, {name}" for lag, name in zip(lags, output_names([lag_feature]))
    )
    pairs_df = (
        add_series_features(array_df, [lag_feature], spec.series, spec.order)
        .selectExpr(
            "cells", "_target", f"stack({len(lags)}, {stack_args}) AS (lag_rows, past)"
        )
        .selectExpr(
            "cells", "_target", "lag_rows", "posexplode(past) AS (slot, earlier)"
        )
        .filter(has_value("earlier"))
        .selectExpr(
            "slot",
            "lag_rows",
            "earlier",
            f"{finite_or_null('cells[slot]')} AS value",
            "_target",
        )
    )
    stats_df = aggregate(
        pairs_df,
        ["slot", "lag_rows"],
        n_pairs="count(value)",
        autocorrelation=pearson("earlier", "value"),
        n_target_pairs="count(_target)",
        target_correlation=pearson("earlier", "_target"),
    )
    grid_df = create_local_df(
        df.sparkSession, product(range(len(columns)), lags), "slot int, lag_rows int"
    )
    joined_df = grid_df.join(stats_df, ["slot", "lag_rows"], "left").fillna(
        0, ["n_pairs", "n_target_pairs"]
    )
    return joined_df.selectExpr(
        f"{slot_name(columns)} AS column_name", "* EXCEPT (slot)"
    )
