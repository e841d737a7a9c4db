"""Time-series features computed with a single shuffle, regardless of series length.

Rows are partitioned by series and block (see `tickloom.operators.blocks`). A block that continues a
series is prefixed with a few context rows, which feed the window functions and are dropped afterwards:
one summary of the earlier history, and copies of the latest rows before the block boundary. When no series
is long enough to be split, the plan is a plain window per series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tickloom.functions.expressions import has_value, partition_by, quote, quote_all
from tickloom.functions.frames import (
    aggregate,
    select_columns,
    last_rows,
    nullify_non_finite,
    with_columns,
)
from tickloom.operators.blocks import BLOCK, BlockPlan, plan_blocks
from tickloom.operators.exponential import Ema, ExponentialFeature, Macd
from tickloom.operators.indicators import (
    BollingerBands,
    Drawdown,
    Lags,
    RollingStats,
    Rsi,
    SeriesWindow,
    WindowFeature,
)
from tickloom.operators.recurrences import (
    CARRY,
    CARRY_STATE_TYPE,
    IS_OWN,
    OPENS_BLOCK,
    Channel,
    propagate_carry_states,
    get_channels,
    run_recurrences,
)
from tickloom.operators.sliding import ROW_NUMBER
from tickloom.spec import PANEL

SeriesFeature = WindowFeature | ExponentialFeature

STATE = "series_state"

_ROLE = "_role"
_CARRY_ROW, _SUMMARY_ROW, _RECENT_ROW, _OWN_ROW = range(4)


def standard_features(columns: Sequence[str]) -> list[SeriesFeature]:
    """Return the 17 standard features per column: lags, rolling statistics, moving averages and indicators."""
    return [
        feature_cls(columns)
        for feature_cls in (
            Lags,
            RollingStats,
            Ema,
            Rsi,
            Macd,
            BollingerBands,
            Drawdown,
        )
    ]


def output_names(features: Sequence[SeriesFeature]) -> list[str]:
    """Return the features' output column names, in order."""
    names: list[str] = []
    for feature in features:
        if isinstance(feature, WindowFeature):
            names += feature.outputs(SeriesWindow())
        else:
            names += [
                name for column in feature.columns for name in feature.names(column)
            ]
    return names


def lookback(features: Sequence[SeriesFeature]) -> int:
    """Return the maximum number of preceding rows that any window feature needs."""
    return max(
        (
            feature.lookback
            for feature in features
            if isinstance(feature, WindowFeature)
        ),
        default=0,
    )


def add_series_features(
    df: DataFrame,
    features: Sequence[SeriesFeature],
    series: Sequence[str] = PANEL.series,
    order: Sequence[str] = PANEL.order,
    *,
    keep_state: bool = False,
    history: DataFrame | None = None,
    blocks: BlockPlan | None = None,
    extras: DataFrame | None = None,
) -> DataFrame:
    """Add the feature columns to every row. `order` must be unique within a series.

    If `series` is empty, the whole table is one series. `keep_state` also adds the `STATE` column, from
    which exponential averages can be resumed. Rows stored with it can later be passed as `history` for an
    incremental run: the rows of `df` must then come after the history, and only they are computed.

    A precomputed `blocks` plan must cover at least the features' `lookback`. `extras` holds the `series` and
    `order` keys of every row, plus additional columns that are joined to `df` within the same shuffle.
    """
    window_features = [
        feature for feature in features if isinstance(feature, WindowFeature)
    ]
    channels = get_channels(
        [feature for feature in features if isinstance(feature, ExponentialFeature)]
    )
    input_columns = {name for feature in features for name in feature.columns}
    df = nullify_non_finite(df, input_columns)
    blocks = blocks or plan_blocks(df, series, order, min_rows=lookback(features))
    non_final_df = (
        blocks.assign(df).filter(blocks.has_successor()) if blocks.n_cuts else None
    )
    # History rows sort before the first boundary of their series, so treat them as the block before the first.
    history_df = (
        None
        if history is None
        else with_columns(blocks.assign(history), {BLOCK: f"{BLOCK} - 1"})
    )

    context_by_role = (
        _window_context(non_final_df, history_df, blocks, window_features)
        if window_features
        else {}
    )
    if channels:
        context_by_role |= _exponential_context(
            non_final_df, history_df, blocks, channels
        )
    all_doubles = all(
        dtype == "double" for name, dtype in df.dtypes if name in input_columns
    )
    blocks_df, window = _build_block_window(
        df, context_by_role, blocks, extras, defer=bool(channels) and all_doubles
    )
    passthrough_columns = list(
        dict.fromkeys([*df.columns, *(() if extras is None else extras.columns)])
    )

    output_exprs = {
        name: sql
        for feature in window_features
        for name, sql in feature.outputs(window).items()
    }
    state_columns = [STATE] if keep_state and channels else []
    if channels:
        is_block_start = (
            f"{window.aggregate(f'count_if({_ROLE} = {_OWN_ROW})', None)} = 1"
        )
        carry_expr = (
            window.aggregate(f"first({CARRY})", None)
            if _CARRY_ROW in context_by_role
            else "NULL"
        )
        helper_exprs = {
            IS_OWN: f"{_ROLE} = {_OWN_ROW}",
            ROW_NUMBER: window.aggregate("count(1)", None),
            OPENS_BLOCK: is_block_start,
            CARRY: f"CAST(IF({is_block_start}, {carry_expr}, NULL) AS {CARRY_STATE_TYPE})",
        }
        sorted_df = window.compute(blocks_df).sortWithinPartitions(
            *map(quote, [*window.partition, *window.order])
        )
        blocks_df = with_columns(
            run_recurrences(
                with_columns(sorted_df, helper_exprs),
                channels,
                window.slides,
                *state_columns,
            ),
            output_exprs,
        )
    else:
        blocks_df = _evaluate_windows(blocks_df, window, output_exprs)
    return select_columns(
        blocks_df, [*passthrough_columns, *output_names(features), *state_columns]
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    series: Sequence[str] = PANEL.series,
    order: Sequence[str] = PANEL.order,
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill missing values in `columns` within each series. Leading nulls are left unfilled.

    If `series` is empty, the whole table is one series. Block boundaries and context rows take a few extra scans.
    If `df` is expensive to compute, pass a cheaper `source` for those scans, with the same rows and the columns to fill.
    """
    if not columns:
        return df
    source = df if source is None else source
    blocks = plan_blocks(source, series, order)
    context_by_role = {}
    if blocks.n_cuts:
        non_final_df = blocks.assign(source).filter(blocks.has_successor())
        preceding_df = non_final_df.selectExpr(
            "*", f"struct({quote_all(order)}) AS _when"
        )
        latest_exprs = {
            name: f"max_by({quote(name)}, _when) FILTER (WHERE {has_value(name)})"
            for name in columns
        }
        running_exprs = {
            name: f"last({quote(name)}, true) {blocks.over_series(running=True)}"
            for name in columns
        }
        context_by_role[_SUMMARY_ROW] = _shift_to_next_block(
            with_columns(
                aggregate(preceding_df, blocks.keys, **latest_exprs), running_exprs
            )
        )
    blocks_df, window = _build_block_window(
        nullify_non_finite(df, columns), context_by_role, blocks
    )
    output_exprs = {
        name: window.aggregate(f"last({quote(name)}, true)", None) for name in columns
    }
    return select_columns(
        _evaluate_windows(blocks_df, window, output_exprs), df.columns
    )


def _shift_to_next_block(df: DataFrame) -> DataFrame:
    return with_columns(df, {BLOCK: f"{BLOCK} + 1"})


def _window_context(
    non_final_df: DataFrame | None,
    history_df: DataFrame | None,
    blocks: BlockPlan,
    features: Sequence[WindowFeature],
) -> dict[int, DataFrame]:
    """Return the context rows for each block boundary: the lookback rows and a summary row of running maxima."""
    sources = [df for df in (non_final_df, history_df) if df is not None]
    if not sources:
        return {}
    required_columns = dict.fromkeys(
        [
            *blocks.keys,
            *blocks.order,
            *(name for feature in features for name in feature.columns),
        ]
    )
    preceding_df = reduce(
        DataFrame.unionByName,
        (select_columns(source, required_columns) for source in sources),
    )
    context_by_role = {
        _RECENT_ROW: _shift_to_next_block(
            last_rows(preceding_df, blocks.keys, blocks.order, lookback(features))
        )
    }
    max_exprs = {
        name: f"max({quote(name)})" for feature in features for name in feature.peaks
    }
    if max_exprs:
        running_window = blocks.over_series(running=True)
        summary_df = with_columns(
            aggregate(preceding_df, blocks.keys, _rows="count(1)", **max_exprs),
            {
                name: f"{sql} {running_window}"
                for name, sql in (max_exprs | {"_rows": "sum(_rows)"}).items()
            },
        )
        # Skip the summary row when all preceding rows are already copied, as it would fall inside the window frames.
        context_by_role[_SUMMARY_ROW] = _shift_to_next_block(
            summary_df.filter(f"_rows > {lookback(features)}").drop("_rows")
        )
    return context_by_role


def _exponential_context(
    non_final_df: DataFrame | None,
    history_df: DataFrame | None,
    blocks: BlockPlan,
    channels: Sequence[Channel],
) -> dict[int, DataFrame]:
    """Return one context row per block boundary with the carry state of the exponential averages."""
    carry_dfs, initial_df = [], None
    if history_df is not None:
        states_df = select_columns(
            history_df, [*blocks.keys, *blocks.order], **{CARRY: STATE}
        )
        initial_df = _shift_to_next_block(
            select_columns(
                last_rows(states_df, blocks.keys, blocks.order), [*blocks.keys, CARRY]
            )
        )
        carry_dfs.append(initial_df)
    if non_final_df is not None:
        carry_dfs.append(
            propagate_carry_states(non_final_df, blocks, channels, initial_df)
        )
    return {_CARRY_ROW: reduce(DataFrame.unionByName, carry_dfs)} if carry_dfs else {}


def _build_block_window(
    df: DataFrame,
    context_by_role: Mapping[int, DataFrame],
    blocks: BlockPlan,
    extras: DataFrame | None = None,
    defer: bool = False,
) -> tuple[DataFrame, SeriesWindow]:
    """Return the data and context rows tagged by role, and a window that sorts each block's context rows first.

    Each `extras` row is unioned in as a separate row that sorts immediately after its matching data row.
    """
    if extras is not None:
        join_keys = [*blocks.series, *blocks.order]
        packed_df = select_columns(
            extras,
            join_keys,
            _extras=f"struct({quote_all(extras.drop(*join_keys).columns)})",
        )
        df = df.unionByName(packed_df, allowMissingColumns=True)
    blocks_df = blocks.assign(df).selectExpr("*", f"{_OWN_ROW} AS {_ROLE}")
    for role, context_df in context_by_role.items():
        blocks_df = blocks_df.unionByName(
            context_df.selectExpr("*", f"{role} AS {_ROLE}"), allowMissingColumns=True
        )
    blocks_df = blocks.distribute(blocks_df)
    order = [_ROLE, *blocks.order] if context_by_role else blocks.order
    if extras is not None:
        extras_window = f"OVER ({partition_by(blocks.partition)} ORDER BY {quote_all(order)}, _extras IS NOT NULL)"
        paired_df = blocks_df.selectExpr(
            "*", f"lead(_extras) {extras_window} AS _own_extras"
        ).filter("_extras IS NULL")
        blocks_df = paired_df.selectExpr("*", "_own_extras.*").drop(
            "_extras", "_own_extras"
        )
    return blocks_df, SeriesWindow(
        blocks.partition, order, observed=f"{_ROLE} >= {_RECENT_ROW}", defer=defer
    )


def _evaluate_windows(
    df: DataFrame, window: SeriesWindow, output_exprs: Mapping[str, str]
) -> DataFrame:
    """Evaluate the window functions over all rows, then drop the context rows and add the output columns."""
    return with_columns(
        window.compute(df).filter(f"{_ROLE} = {_OWN_ROW}"), output_exprs
    )
