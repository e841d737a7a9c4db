"""Conversion between Arrow batches and NumPy inside tasks, and tree aggregation of partial results."""

from __future__ import annotations

import math
import pickle
from collections.abc import (
    Callable,
    Collection,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.expressions import array_of, double_array, quote
from tickloom.functions.frames import cached, select_columns, with_columns

MERGE_FAN_IN = 16

Partials = Iterable[tuple[Hashable, Any]]


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy vector, mapping null to NaN."""
    return column.to_numpy(zero_copy_only=False)


def from_lists(column: pa.Array | pa.ChunkedArray, num_cols: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, mapping null to NaN."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return to_vector(list_array.flatten()).reshape(len(column), num_cols)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def fill_matrix(values: np.ndarray, fill_values: np.ndarray | float) -> np.ndarray:
    """Replace a matrix's non-finite values with each column's fill value."""
    return np.where(np.isfinite(values), values, fill_values)


def map_rows(
    func: Callable[[np.ndarray], pa.Array], columns: Sequence[str], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF, passing each batch of numeric `columns` as a matrix with NaN for null."""
    num_cols = len(columns)

    def apply_to_batch(rows: pa.Array) -> pa.Array:
        return func(from_lists(rows, num_cols))

    return F.arrow_udf(apply_to_batch, return_type)(F.expr(double_array(columns)))


def extend_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    input_cols: Collection[str],
    output_types: Mapping[str, str],
) -> DataFrame:
    """Run `mapInArrow` with a function that reads `input_cols` and appends the columns in `output_types`.

    Spark checks the size of every column in the current batch after each row, which costs more than writing the
    values. To reduce this overhead, columns are packed into one array per type and only `input_cols` are
    unpacked for `func`.
    """
    cols_by_type: dict[str, list[str]] = {}
    for name, dtype in df.dtypes:
        cols_by_type.setdefault(dtype, []).append(name)
    col_groups = {
        f"_packed_{index}": names
        for index, names in enumerate(cols_by_type.values())
        if len(names) > 2
    }
    positions = {
        name: (array_col, offset)
        for array_col, names in col_groups.items()
        for offset, name in enumerate(names)
    }
    standalone_cols = [name for name in df.columns if name not in positions]
    cols_to_unpack = [name for name in positions if name in input_cols]

    def unpack_inputs(batch: pa.RecordBatch) -> pa.RecordBatch:
        for name in cols_to_unpack:
            array_col, offset = positions[name]
            values = batch[array_col].flatten()
            batch = batch.append_column(
                name,
                values.take(np.arange(offset, len(values), len(col_groups[array_col]))),
            )
        return batch

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns(cols_to_unpack)
            for batch in func(map(unpack_inputs, batches))
        )

    packed_df = select_columns(
        df,
        standalone_cols,
        **{array_col: array_of(names) for array_col, names in col_groups.items()},
    )
    schema = ", ".join(
        f"{quote(name)} {dtype}"
        for name, dtype in (*packed_df.dtypes, *output_types.items())
    )
    unpack_exprs = {
        name: f"{array_col}[{offset}]"
        for name, (array_col, offset) in positions.items()
    }
    return select_columns(
        with_columns(packed_df.mapInArrow(process_partition, schema), unpack_exprs),
        [*df.columns, *output_types],
    )


def tree_aggregate(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Partials],
    merge: Callable[[Any, Any], Any],
    num_partitions: int | None = None,
    max_keys: float = math.inf,
) -> dict:
    """Aggregate a DataFrame into a few fixed-size summaries, such as matrices or model weights.

    `summarize` maps a partition's batches to (key, partial aggregate) pairs of plain Python and NumPy
    values, and `merge` combines two partials with the same key. Partials are merged within each task and
    then through a tree of shuffles, so no process receives input from more than `MERGE_FAN_IN` tasks.
    Pass `num_partitions` when it is known, and `max_keys` when key cardinality depends on the data.
    """

    def merge_by_key(partials: Partials) -> dict:
        merged: dict = {}
        for key, partial in partials:
            merged[key] = merge(merged[key], partial) if key in merged else partial
            if len(merged) > max_keys:
                raise ValueError(
                    f"the summaries of more than {max_keys} groups are too large to collect"
                )
        return merged

    def merge_and_serialize(partials: Partials) -> Iterator[pa.RecordBatch]:
        for item in merge_by_key(partials).items():
            yield pa.record_batch(
                [pa.array([pickle.dumps(item)], pa.binary())], ["partial"]
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Partials:
        return (
            pickle.loads(item.as_buffer())
            for batch in batches
            for item in batch.column(0)
        )

    def tree_reduce(partials_df: DataFrame, num_tasks: int) -> dict:
        while num_tasks > MERGE_FAN_IN:
            num_tasks = math.ceil(num_tasks / MERGE_FAN_IN)
            shuffled_df = partials_df.selectExpr(
                "partial", "spark_partition_id() AS task"
            ).repartitionById(num_tasks, "task")
            partials_df = shuffled_df.mapInArrow(
                lambda batches: merge_and_serialize(deserialize(batches)),
                "partial binary",
            )
        return merge_by_key(deserialize(partials_df.toArrow().to_batches()))

    summaries_df = df.mapInArrow(
        lambda batches: merge_and_serialize(summarize(batches)), "partial binary"
    )
    if num_partitions is not None:
        return tree_reduce(summaries_df, num_partitions)
    # Getting the partition count triggers upstream shuffles. Cache to avoid recomputing them.
    with cached(summaries_df):
        return tree_reduce(summaries_df, summaries_df.rdd.getNumPartitions())
