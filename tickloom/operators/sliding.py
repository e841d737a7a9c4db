"""Vectorised sliding-window aggregates for sorted rows that are already being processed in Python.

A SQL window re-aggregates its whole frame for every row, one value at a time. This module vectorises each of
those steps across a batch. The operations and their order are the same, so the results are identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.functions.matrices import to_vector

ROW_NUMBER = "_row_number"

AggregateKind = Literal["count", "sum", "avg", "stddev_samp"]


class SlidingAggregate(NamedTuple):
    """An aggregate of a column's non-missing values over the frame from `first` to `last` rows preceding."""

    kind: AggregateKind
    column: str
    first: int
    last: int

    def over(self, values: np.ndarray, row_numbers: np.ndarray) -> pa.Array:
        """Compute the aggregate for each of `row_numbers`. `values` must start with at least `first` lookback rows."""
        count, total, mean, sum_sq_dev = (np.zeros(len(row_numbers)) for _ in range(4))
        is_present = ~np.isnan(values)
        for lag in range(self.first, self.last - 1, -1):
            lag_slice = slice(len(values) - len(row_numbers) - lag, len(values) - lag)
            is_valid = is_present[lag_slice] & (row_numbers > lag)
            count += is_valid
            if self.kind == "stddev_samp":
                deviation = np.where(is_valid, values[lag_slice] - mean, 0.0)
                mean_delta = deviation / np.maximum(count, 1)
                mean += mean_delta
                sum_sq_dev += deviation * (deviation - mean_delta)
            elif self.kind != "count":
                np.add(total, values[lag_slice], out=total, where=is_valid)
        if self.kind == "count":
            return pa.array(count)
        if self.kind == "stddev_samp":
            return pa.array(
                np.sqrt(sum_sq_dev / np.maximum(count - 1, 1)), mask=count < 2
            )
        return pa.array(
            total if self.kind == "sum" else total / np.maximum(count, 1),
            mask=count < 1,
        )


def with_sliding_aggregates(
    batches: Iterable[pa.RecordBatch], sliding_aggs: Mapping[SlidingAggregate, str]
) -> Iterator[pa.RecordBatch]:
    """Append each sliding aggregate as a named column. `ROW_NUMBER` must start at 1 in every window partition."""
    max_lookback = max((agg.first for agg in sliding_aggs), default=0)
    lookback_buffers = {
        agg.column: np.full(max_lookback, np.nan) for agg in sliding_aggs
    }
    for batch in batches:
        values = {
            name: np.append(buffer, to_vector(batch[name]))
            for name, buffer in lookback_buffers.items()
        }
        lookback_buffers = {
            name: column[len(batch) :] for name, column in values.items()
        }
        for agg, name in sliding_aggs.items():
            batch = batch.append_column(
                name, agg.over(values[agg.column], to_vector(batch[ROW_NUMBER]))
            )
        yield batch
