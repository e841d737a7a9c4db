"""Exact, parallel computation of exponential moving averages over the blocks of a series.

Regardless of its length, a block applies one small affine transform to its incoming state. Tasks compute
the block transforms independently, the transforms of each series are applied in order to get the state at
each block boundary, and every block is then evaluated from its exact initial state. This is the parallel
prefix scan of Blelloch, "Prefix Sums and Their Applications" (1990).

A channel is a (feature, column) pair. Its carry state is [rows since the last non-missing value, *state].
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.expressions import quote
from tickloom.functions.frames import select_columns
from tickloom.functions.matrices import extend_batches, to_vector
from tickloom.operators.blocks import BLOCK, BlockPlan
from tickloom.operators.exponential import ExponentialFeature
from tickloom.operators.sliding import (
    ROW_NUMBER,
    SlidingAggregate,
    with_sliding_aggregates,
)

CARRY = "_carry"
OPENS_BLOCK = "_opens_block"
IS_OWN = "_is_own"
CARRY_STATE_TYPE = "array<array<double>>"

_ARROW_CARRY_STATE_TYPE = pa.list_(pa.list_(pa.float64()))

Channel = tuple[ExponentialFeature, str]


def get_channels(features: Sequence[ExponentialFeature]) -> list[Channel]:
    return [(feature, column) for feature in features for column in feature.columns]


def _initial_carry_state(feature: ExponentialFeature) -> np.ndarray:
    return np.append(np.inf, np.zeros(feature.width))


def _compute_states(
    feature: ExponentialFeature,
    values: np.ndarray,
    gaps: np.ndarray,
    reset_idx: np.ndarray,
    reset_states: np.ndarray,
) -> np.ndarray:
    """Return the state after each value. Entries at `reset_idx` are placeholders that reset it to `reset_states`."""

    def solve_recurrence(
        component: int, decay: np.ndarray, increment: np.ndarray
    ) -> np.ndarray:
        decay, result = decay.copy(), increment.copy()
        decay[reset_idx], result[reset_idx] = 0.0, reset_states[:, component]
        stride = 1
        while decay.any():
            result[stride:] += decay[stride:] * result[:-stride]
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
        return result

    return np.array(feature.advance(values, gaps, solve_recurrence))


def _final_state(
    feature: ExponentialFeature, state: np.ndarray, values: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    return _compute_states(
        feature,
        np.append(0.0, values),
        np.append(1.0, gaps),
        np.array([0]),
        state[None],
    )[:, -1]


def _build_block_transform(
    feature: ExponentialFeature, values: np.ndarray
) -> np.ndarray:
    """Encode a block's effect on the carry state as a flat array.

    The layout is [rows up to the first value, first value, rows after the last value, affine transform of
    the remaining values]. The first value is stored separately because its weight depends on the incoming
    gap. A block with only missing values is encoded as [block length].
    """
    valid_idx = np.flatnonzero(~np.isnan(values))
    if not len(valid_idx):
        return np.array([len(values)], float)
    remaining_values = values[valid_idx[1:]]
    gaps = np.diff(valid_idx)
    offset = _final_state(feature, np.zeros(feature.width), remaining_values, gaps)
    responses = [
        _decay_state(feature, basis_vector, gaps)
        for basis_vector in np.eye(feature.width)
    ]
    return np.concatenate(
        [
            [valid_idx[0] + 1, values[valid_idx[0]], len(values) - 1 - valid_idx[-1]],
            offset,
            *responses,
        ]
    )


def _decay_state(
    feature: ExponentialFeature,
    state: np.ndarray,
    gaps: np.ndarray,
    chunk_size: int = 4096,
) -> np.ndarray:
    """Return the remaining contribution of `state` after `gaps`. In a long block it underflows to zero."""
    for start in range(0, len(gaps), chunk_size):
        if state.any():
            chunk = gaps[start : start + chunk_size]
            values = np.zeros(len(chunk))
            state = _final_state(feature, state, values, chunk) - _final_state(
                feature, 0 * state, values, chunk
            )
    return state


def _apply_block_transform(
    feature: ExponentialFeature, carry: np.ndarray, transform: np.ndarray
) -> np.ndarray:
    gap = carry[0] + transform[0]
    if len(transform) == 1:
        return np.append(gap, carry[1:])
    state = _final_state(feature, carry[1:], transform[1:2], np.array([gap]))
    affine = transform[3:].reshape(-1, feature.width)
    return np.append(transform[2], affine[0] + state @ affine[1:])


def propagate_carry_states(
    df: DataFrame,
    blocks: BlockPlan,
    channels: Sequence[Channel],
    initial_df: DataFrame | None = None,
) -> DataFrame:
    """Return the outgoing carry state of each block in `df`, keyed by the next block.

    `initial_df` uses the same keys and holds the first block's incoming carry state for each series with history.
    """
    columns = list(dict.fromkeys(column for _, column in channels))
    keys = blocks.keys
    sort_keys = [(name, "ascending") for name in blocks.order]
    key_schema = select_columns(df, keys).schema.toNullable().toDDL()

    def build_transforms(block: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys, null_placement="at_start")
        transforms = [
            _build_block_transform(feature, to_vector(block[column]).astype(float))
            for feature, column in channels
        ]
        return (
            block.select(keys)
            .slice(0, 1)
            .append_column("maps", pa.array([transforms], _ARROW_CARRY_STATE_TYPE))
        )

    def apply_transforms(summaries: pa.Table) -> pa.Table:
        initial = summaries[CARRY].drop_null().to_pylist()
        carry = (
            list(map(np.array, initial[0]))
            if initial
            else [_initial_carry_state(feature) for feature, _ in channels]
        )
        summaries = summaries.filter(summaries["maps"].is_valid()).sort_by(BLOCK)
        carries = []
        for transforms in summaries["maps"]:
            carry = [
                _apply_block_transform(
                    feature, previous_carry, to_vector(transform.values)
                )
                for (feature, _), previous_carry, transform in zip(
                    channels, carry, transforms
                )
            ]
            carries.append(carry)
        return summaries.select(keys).append_column(
            CARRY, pa.array(carries, _ARROW_CARRY_STATE_TYPE)
        )

    projected_df = select_columns(df, dict.fromkeys([*keys, *blocks.order, *columns]))
    transforms_df = projected_df.groupBy(*map(quote, keys)).applyInArrow(
        build_transforms, f"{key_schema}, maps {CARRY_STATE_TYPE}"
    )
    transforms_df = transforms_df.selectExpr(
        "*", f"CAST(NULL AS {CARRY_STATE_TYPE}) AS {CARRY}"
    )
    if initial_df is not None:
        transforms_df = transforms_df.unionByName(initial_df, allowMissingColumns=True)
    carry_df = transforms_df.groupBy(*map(quote, blocks.series)).applyInArrow(
        apply_transforms, f"{key_schema}, {CARRY} {CARRY_STATE_TYPE}"
    )
    return select_columns(carry_df, [*blocks.series, CARRY], **{BLOCK: f"{BLOCK} + 1"})


def _evaluate_channel(
    feature: ExponentialFeature,
    values: np.ndarray,
    segment_starts: np.ndarray,
    carries: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the outputs and carry state for every row of a batch that is split at `segment_starts`.

    A placeholder row before each segment holds its incoming carry state, so all segments are solved at once.
    """
    padded = np.insert(values, segment_starts, 0.0)
    placeholder_idx = segment_starts + np.arange(len(segment_starts))
    is_valid = ~np.isnan(padded)
    valid_idx = np.flatnonzero(is_valid)
    state_idx = np.cumsum(is_valid) - 1
    last_value_positions = valid_idx.astype(float)
    last_value_positions[state_idx[placeholder_idx]] -= carries[:, 0]
    gaps = np.append(1.0, valid_idx[1:] - last_value_positions[:-1])
    states = _compute_states(
        feature, padded[valid_idx], gaps, state_idx[placeholder_idx], carries[:, 1:]
    )

    row_idx = np.delete(np.arange(len(padded)), placeholder_idx)
    delayed_idx = state_idx[row_idx - feature.delay]
    current_idx = state_idx[row_idx]
    state_age = row_idx - last_value_positions[delayed_idx]
    outputs = [
        np.where(np.isfinite(state_age), output, np.nan)
        for output in feature.read(states[:, delayed_idx], state_age)
    ]
    return (
        outputs,
        np.vstack(
            [row_idx - last_value_positions[current_idx], states[:, current_idx]]
        ).T,
    )


def _carry_states_to_arrow(carries: Sequence[np.ndarray]) -> pa.ListArray:
    n_rows = len(carries[0])
    end_offsets = np.cumsum(np.tile([carry.shape[1] for carry in carries], n_rows))
    inner = pa.ListArray.from_arrays(
        np.append(0, end_offsets).astype(np.int32), np.hstack(carries).ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * len(carries), inner
    )


def run_recurrences(
    df: DataFrame,
    channels: Sequence[Channel],
    sliding_aggs: Mapping[SlidingAggregate, str],
    carry_column: str | None = None,
) -> DataFrame:
    """Append sliding aggregates and channel outputs. `df` must be sorted by block and time within each partition.

    Rows where `IS_OWN` is false only provide lookback context for the sliding aggregates and are dropped.
    The first non-context row of a block has `OPENS_BLOCK` set and holds the block's incoming `CARRY`, if any.
    Batches are streamed, so memory usage does not depend on block size.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_carries = [_initial_carry_state(feature) for feature, _ in channels]
        previous_carries = initial_carries
        filtered_batches = (
            batch.filter(batch[IS_OWN])
            for batch in with_sliding_aggregates(batches, sliding_aggs)
        )
        for batch in filter(len, filtered_batches):
            is_block_start = to_vector(batch[OPENS_BLOCK])
            segment_starts = np.union1d([0], np.flatnonzero(is_block_start))
            incoming_carries = [
                carry or initial_carries
                for carry in batch[CARRY].take(segment_starts).to_pylist()
            ]
            if not is_block_start[0]:
                incoming_carries[0] = previous_carries
            arrays, carries = batch.columns, []
            for (feature, column), channel_carries in zip(
                channels, zip(*incoming_carries)
            ):
                values = to_vector(batch[column]).astype(float)
                outputs, carry = _evaluate_channel(
                    feature, values, segment_starts, np.array(channel_carries)
                )
                arrays += [
                    pa.array(output, mask=~np.isfinite(output)) for output in outputs
                ]
                carries.append(carry)
            previous_carries = [carry[-1] for carry in carries]
            arrays += [_carry_states_to_arrow(carries)] if carry_column else []
            yield pa.record_batch(arrays, names=[*batch.column_names, *output_types])

    output_types = {
        name: "double" for feature, column in channels for name in feature.names(column)
    }
    output_types |= {carry_column: CARRY_STATE_TYPE} if carry_column else {}
    input_columns = {
        *(column for _, column in channels),
        *(agg.column for agg in sliding_aggs),
    }
    added_types = dict.fromkeys(sliding_aggs.values(), "double") | output_types
    return extend_batches(
        df,
        process_batches,
        {IS_OWN, ROW_NUMBER, OPENS_BLOCK, CARRY, *input_columns},
        added_types,
    )
