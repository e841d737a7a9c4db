"""Cross-product sums for columns with missing values, computed in a single scan.

The sums cover both the values and each column's presence indicator. These are sufficient statistics
for covariances over pairwise complete rows or under any choice of fill values, so the data need not
be scanned again. Sums from separate groups can be merged, so one scan covers every cross-validation
fold. Their size depends only on the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.expressions import double_array
from tickloom.functions.frames import select_columns
from tickloom.functions.matrices import Partials, from_lists, tree_aggregate, to_vector

MAX_COLLECTED_SUMS = 100_000_000


class Scatter(NamedTuple):
    """Total weight, column means and centred cross-product sums of a table with no missing values."""

    weight: float
    means: np.ndarray
    products: np.ndarray


class Moments(NamedTuple):
    """Weighted sums over the vector [value - origin, or 0 if missing; presence indicators; 1].

    `products` sums the vector's outer product, and `squares[i, j]` sums the square of shifted column i
    over rows where column j is present. The origin is an observed value near the mean, which avoids
    floating-point cancellation and makes the sums of a constant column exactly zero.
    """

    rows: int
    origin: np.ndarray
    products: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> Moments:
        present = np.isfinite(values)
        zero_filled = np.where(present, values, 0.0)
        column_means = zero_filled.sum(axis=0) / np.maximum(present.sum(axis=0), 1)
        nearest_indices = np.where(
            present, np.abs(zero_filled - column_means), np.inf
        ).argmin(axis=0)
        origin = zero_filled[nearest_indices, np.arange(values.shape[1])]
        shifted = (zero_filled - origin) * present
        vectors = (
            np.column_stack([shifted, present, np.ones(len(values))])
            * np.sqrt(weights)[:, None]
        )
        squared = np.square(vectors[:, : len(origin)])
        return cls(
            len(values), origin, vectors.T @ vectors, squared.T @ present.astype(float)
        )

    @classmethod
    def empty(cls, n_columns: int) -> Moments:
        return cls(
            0,
            np.zeros(n_columns),
            np.zeros((2 * n_columns + 1,) * 2),
            np.zeros((n_columns, n_columns)),
        )

    @property
    def pair_weights(self) -> np.ndarray:
        """Entry [i, j] is the total weight (or count, if unweighted) of rows where both columns are present."""
        return self.products[len(self.origin) : -1, len(self.origin) : -1]

    @property
    def pair_sums(self) -> np.ndarray:
        """Entry [i, j] is the sum of shifted column i over rows where column j is present."""
        return self.products[: len(self.origin), len(self.origin) : -1]

    def means(self) -> np.ndarray:
        """Return the mean of each column's non-missing values, or 0 if it has none."""
        weights = self.pair_weights.diagonal()
        return self.origin + self.pair_sums.diagonal() / np.where(
            weights > 0, weights, 1
        )

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at `indices`."""
        indices = np.array(indices)
        entries = np.concatenate([indices, indices + len(self.origin), [-1]])
        products = self.products[np.ix_(entries, entries)]
        squares = self.squares[np.ix_(indices, indices)]
        return Moments(self.rows, self.origin[indices], products, squares)

    def filled(self, fill_values: np.ndarray) -> Scatter:
        """Return the scatter statistics with missing values imputed from `fill_values`."""
        weight = self.products[-1, -1]
        shifted_fills = fill_values - self.origin
        transform = np.column_stack(
            [np.eye(len(shifted_fills)), -np.diag(shifted_fills), shifted_fills]
        )
        mean_offsets = transform @ self.products[:, -1] / (weight or 1)
        products = transform @ self.products @ transform.T - weight * np.outer(
            mean_offsets, mean_offsets
        )
        return Scatter(weight, self.origin + mean_offsets, products)

    def merge(self, other: Moments) -> Moments:
        origin = np.where(
            self.pair_weights.diagonal() >= other.pair_weights.diagonal(),
            self.origin,
            other.origin,
        )
        left = self._moved_to(origin)
        right = other._moved_to(origin)
        return Moments(
            self.rows + other.rows,
            origin,
            left.products + right.products,
            left.squares + right.squares,
        )

    def _moved_to(self, origin: np.ndarray) -> Moments:
        n_columns = len(origin)
        shift = (self.origin - origin)[:, None]
        squares = self.squares + shift * (
            2 * self.pair_sums + shift * self.pair_weights
        )
        products = self.products.copy()
        products[:n_columns] += shift * products[n_columns:-1]
        products[:, :n_columns] += shift.T * products[:, n_columns:-1]
        return Moments(self.rows, origin, products, squares)


def merge_moments(partials: Iterable[Moments], n_columns: int) -> Moments:
    """Merge the moments of several groups of rows."""
    return reduce(Moments.merge, partials, Moments.empty(n_columns))


def grouped_moments(
    df: DataFrame, columns: Sequence[str], group: str, weight: str = "1"
) -> dict[int, Moments]:
    """Compute moments for each value of a low-cardinality `group`, such as a fold or period.

    `group` is a SQL expression for a non-null integer, and `weight` is one for a non-negative number.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Partials:
        for batch in batches:
            values = from_lists(batch["values"], len(columns))
            groups = to_vector(batch["group"])
            weights = to_vector(batch["weight"])
            for key in np.unique(groups):
                mask = groups == key
                yield int(key), tuple(Moments.of(values[mask], weights[mask]))

    def merge(left: tuple, right: tuple) -> tuple:
        return tuple(Moments(*left).merge(Moments(*right)))

    input_df = select_columns(
        df, [], values=double_array(columns), group=group, weight=f"double({weight})"
    )
    sums = tree_aggregate(
        input_df,
        summarize,
        merge,
        max_keys=MAX_COLLECTED_SUMS // (2 * len(columns) + 1) ** 2,
    )
    return {key: Moments(*sums[key]) for key in sorted(sums)}


def table_moments(df: DataFrame, columns: Sequence[str], weight: str = "1") -> Moments:
    """Compute moments over all rows."""
    return merge_moments(
        grouped_moments(df, columns, "0", weight).values(), len(columns)
    )
