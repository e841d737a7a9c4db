"""Exact quantiles without sorting, and quantile binning.

Spark's `percentile` collects every distinct value of a column in one task. Here each scan only builds
a histogram using map-side aggregation, and the next scan splits just the buckets that contain a
target rank. A million rows take two scans and a trillion take four; only counts are shuffled.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.expressions import (
    constant_array,
    has_value,
    finite_column,
    quote,
)
from tickloom.functions.frames import (
    aggregate,
    select_columns,
    create_local_df,
    stack,
    with_columns,
)
from tickloom.operators.blocks import with_positions

MAX_BUCKETS_PER_SCAN = 2_000_000
MIN_FAN_OUT, MAX_FAN_OUT = 64, 8192

# The first scan needs no min/max: log-scale buckets (32 per power of two, symmetric around zero) cover all doubles.
_LOG_BUCKET_EXPR = "CAST(IF(value = 0, 0, sign(value) * (floor(log2(abs(value)) * 32) + 40000)) AS INT)"


class _Bucket(NamedTuple):
    """A histogram bucket for one column: `size` values from `low` to `high`, starting at rank `start`."""

    slot: int
    band: int
    low: float
    high: float
    start: int
    size: int


class SortedValues(NamedTuple):
    """A column's non-missing count and its values at the requested zero-based ranks."""

    size: int
    at: dict[int, float]


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    fill_values: Mapping[str, float] | None = None,
) -> dict[str, SortedValues]:
    """Find each column's values at ranks `get_ranks(n)`, where n is its count. Empty columns are omitted.

    Missing values are imputed from `fill_values` if provided, and ignored otherwise.
    """
    cells = stack(df, columns)
    if fill_values:
        fill_array = constant_array([fill_values[name] for name in columns], "double")
        cells = with_columns(cells, {"value": f"coalesce(value, {fill_array}[slot])"})
    values = cells.where("value IS NOT NULL").selectExpr(
        "*", f"{_LOG_BUCKET_EXPR} AS band"
    )
    results: dict[str, SortedValues] = {}
    pending_buckets: dict[_Bucket, list[int]] = defaultdict(list)

    def resolve_ranks(
        column_index: int,
        histogram: pd.DataFrame,
        start: int,
        target_ranks: Iterable[int],
    ) -> None:
        band, low, high, size = (
            histogram[name].tolist() for name in ("band", "low", "high", "n")
        )
        ends = start + np.cumsum(size)
        for rank in target_ranks:
            i = int(np.searchsorted(ends, rank, side="right"))
            bucket = _Bucket(
                column_index, band[i], low[i], high[i], int(ends[i]) - size[i], size[i]
            )
            if rank == bucket.start or bucket.low == bucket.high:
                results[columns[column_index]].at[rank] = bucket.low
            elif rank == ends[i] - 1:
                results[columns[column_index]].at[rank] = bucket.high
            else:
                pending_buckets[bucket].append(rank)

    for column_index, histogram in _count_buckets(values, ["slot", "band"]).groupby(
        "slot"
    ):
        size = int(histogram["n"].sum())
        results[columns[column_index]] = SortedValues(size, {})
        resolve_ranks(column_index, histogram, 0, set(get_ranks(size)))
    while pending_buckets:
        parents = list(pending_buckets.items())
        pending_buckets.clear()
        for parent_index, histogram in _split_buckets(
            values, [bucket for bucket, _ in parents]
        ).groupby("parent"):
            bucket, target_ranks = parents[parent_index]
            resolve_ranks(bucket.slot, histogram, bucket.start, target_ranks)
    return results


def _count_buckets(values: DataFrame, by: Sequence[str]) -> pd.DataFrame:
    counts = aggregate(values, by, n="count(1)", low="min(value)", high="max(value)")
    return counts.toArrow().sort_by("low").to_pandas()


def _split_buckets(values: DataFrame, cells: Sequence[_Bucket]) -> pd.DataFrame:
    """Build a histogram within each bucket: by distinct value if small, by equal-width sub-bucket if large."""
    fan_out = min(max(MAX_BUCKETS_PER_SCAN // len(cells), MIN_FAN_OUT), MAX_FAN_OUT)
    bounds_df = create_local_df(
        values.sparkSession,
        [
            (index, bucket.slot, bucket.band, bucket.low, bucket.high, bucket.size)
            for index, bucket in enumerate(cells)
        ],
        "parent int, slot int, band int, bottom double, top double, size bigint",
    )
    in_range_df = values.join(F.broadcast(bounds_df), ["slot", "band"]).where(
        "value >= bottom AND value <= top"
    )
    sub_bucket_expr = f"IF(size <= {fan_out}, value, floor((value - bottom) / (top - bottom) * {fan_out}))"
    return _count_buckets(
        in_range_df.selectExpr("*", f"{sub_bucket_expr} AS part"),
        ["parent", "band", "part"],
    )


def as_fraction(proportion: float | Fraction) -> Fraction:
    """Convert a proportion to a fraction to avoid floating-point error, so that 0.29 of 100 is exactly 29."""
    return Fraction(proportion).limit_denominator(1_000_000)


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    fill_values: Mapping[str, float] | None = None,
) -> dict[str, list[float]]:
    """Compute exact quantiles by linearly interpolating `order_statistics` at rank q * (n - 1)."""
    if not all(0 <= q <= 1 for q in probabilities):
        raise ValueError("quantiles lie between 0 and 1")

    def get_fractional_ranks(size: int) -> list[Fraction]:
        return [as_fraction(q) * (size - 1) for q in probabilities]

    def get_adjacent_ranks(size: int) -> list[int]:
        return [
            round_fn(rank)
            for rank in get_fractional_ranks(size)
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(by_rank: Mapping[int, float], rank: Fraction) -> float:
        lower = Fraction(by_rank[math.floor(rank)])
        upper = Fraction(by_rank[math.ceil(rank)])
        return float(lower + (upper - lower) * (rank % 1))

    stats = order_statistics(df, columns, get_adjacent_ranks, fill_values)
    return {
        name: [interpolate(by_rank, rank) for rank in get_fractional_ranks(size)]
        for name, (size, by_rank) in stats.items()
    }


def grouped_quantile(
    df: DataFrame, by: Sequence[str], column: str, probability: float, row_id: str
) -> DataFrame:
    """Compute the exact `quantile` of each group with non-missing values, for any number and size of groups."""
    values = select_columns(
        df.where(has_value(column)), [*by, row_id], value=quote(column)
    )
    ratio = as_fraction(probability)
    scaled_rank = f"(series_rows - 1) * {ratio.numerator}"
    ranked_df = with_columns(
        with_positions(values, by, ["value", row_id]),
        {
            "step": f"position - ({scaled_rank} DIV {ratio.denominator})",
            "rest": f"{scaled_rank} % {ratio.denominator}",
        },
    )
    interpolation_expr = (
        f"min(value) + (max(value) - min(value)) * (max(rest) / {ratio.denominator})"
    )
    return aggregate(ranked_df.where("step IN (0, 1)"), by, quantile=interpolation_expr)


def quantile_edges(df: DataFrame, column: str, bins: int) -> list[float]:
    """Return the distinct edges of up to `bins` equal-frequency bins, or an empty list for an empty column."""
    probabilities = [Fraction(index, bins) for index in range(bins + 1)]
    return sorted(set(exact_quantiles(df, [column], probabilities).get(column, [])))


def with_interval_indices(
    df: DataFrame, boundaries: Mapping[str, Sequence[float]], outputs: Sequence[str]
) -> DataFrame:
    """Add each column's interval index: the number of its strictly ascending boundaries at or below the value."""
    inputs = {
        f"_value_{index}": f"{finite_column(name)} + 0D"
        for index, name in enumerate(boundaries)
    }
    # Bucketizer requires an inner split, so the lowest finite double starts the first real interval.
    splits = [
        [
            -math.inf,
            *sorted({-sys.float_info.max, *(edge + 0.0 for edge in edges), math.inf}),
        ]
        for edges in boundaries.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(inputs), outputCols=list(outputs)
    )
    bucketed_df = bucketizer.transform(with_columns(df, inputs)).drop(*inputs)
    return with_columns(
        bucketed_df, {name: f"CAST({quote(name)} AS INT) - 1" for name in outputs}
    )


def with_bin(
    df: DataFrame, column: str, edges: Sequence[float], output: str
) -> DataFrame:
    """Add the zero-based bin index defined by `edges`. Bins include their upper edge; nulls are preserved."""
    return with_interval_indices(
        df, {column: [math.nextafter(edge, math.inf) for edge in edges[1:-1]]}, [output]
    )
