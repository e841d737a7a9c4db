"""Exponential moving averages, computed as recurrences over the non-missing values of a series.

Each average has a small state vector, and the state after a value is a linear function of the
previous state. Missing rows only increase the gap to the next value. No SQL window can express
this, so the formulas are written for NumPy; `tickloom.operators.recurrences` runs them on Spark.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# solve(state_index, decay, increment) returns y with y[i] = decay[i] * y[i - 1] + increment[i],
# resuming from the state component at `state_index`.
Solver = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def _decay_factor(span: float, elapsed_rows: np.ndarray) -> np.ndarray:
    """Return the weight remaining after `elapsed_rows`. The gap before a series' first value is infinite."""
    return np.power(1 - 2 / (span + 1), elapsed_rows)


def _recursive_average(
    span: float, state_index: int, values: np.ndarray, gaps: np.ndarray, solve: Solver
) -> np.ndarray:
    decay = _decay_factor(span, gaps)
    alpha = 2 / (span + 1)
    return solve(state_index, decay / (decay + alpha), alpha / (decay + alpha) * values)


class ExponentialFeature(ABC):
    """Base class for features computed from a running state for each of `columns`."""

    columns: Sequence[str]

    #: Number of rows by which the outputs lag the input: 1 to exclude the current row's value.
    delay = 0

    @property
    @abstractmethod
    def width(self) -> int:
        """Number of components in the state vector."""

    @abstractmethod
    def names(self, column: str) -> list[str]:
        """Return the output column names for one input column."""

    @abstractmethod
    def advance(
        self, values: np.ndarray, gaps: np.ndarray, solve: Solver
    ) -> list[np.ndarray]:
        """Return the state components after each value. `gaps` counts the rows since the previous value."""

    @abstractmethod
    def read(self, state: np.ndarray, elapsed_rows: np.ndarray) -> Sequence[np.ndarray]:
        """Compute the outputs from a state that was last updated `elapsed_rows` rows earlier."""


@dataclass(frozen=True)
class Ema(ExponentialFeature):
    """`<column>_ema_<span>`: the mean of all values so far, weighted by (1 - 2 / (span + 1)) ** age."""

    columns: Sequence[str]
    spans: Sequence[int] = (7, 14, 21)

    @property
    def width(self) -> int:
        return 2 * len(self.spans)

    def names(self, column: str) -> list[str]:
        return [f"{column}_ema_{span}" for span in self.spans]

    def advance(
        self, values: np.ndarray, gaps: np.ndarray, solve: Solver
    ) -> list[np.ndarray]:
        state = []
        for index, span in enumerate(self.spans):
            decay = _decay_factor(span, gaps)
            alpha = np.full(len(values), 2 / (span + 1))
            state += [
                solve(2 * index, decay, alpha * values),
                solve(2 * index + 1, decay, alpha),
            ]
        return state

    def read(self, state: np.ndarray, elapsed_rows: np.ndarray) -> Sequence[np.ndarray]:
        return state[0::2] / np.where(state[1::2] > 0, state[1::2], 1)


@dataclass(frozen=True)
class RecursiveEma(ExponentialFeature):
    """`<column>_smooth_<span>`: a recursive EMA with alpha = 2 / (span + 1), seeded with the first value.

    The previous average decays across a gap, so the next value gets a higher relative weight.
    """

    columns: Sequence[str]
    spans: Sequence[int] = (12, 26)

    @property
    def width(self) -> int:
        return len(self.spans)

    def names(self, column: str) -> list[str]:
        return [f"{column}_smooth_{span}" for span in self.spans]

    def advance(
        self, values: np.ndarray, gaps: np.ndarray, solve: Solver
    ) -> list[np.ndarray]:
        return [
            _recursive_average(span, index, values, gaps, solve)
            for index, span in enumerate(self.spans)
        ]

    def read(self, state: np.ndarray, elapsed_rows: np.ndarray) -> Sequence[np.ndarray]:
        return state


@dataclass(frozen=True)
class Macd(ExponentialFeature):
    """`<column>_macd`: the fast minus the slow recursive EMA as of the previous row, and its `_signal` line.

    The MACD line is constant across missing values, while the signal line keeps converging to it each row.
    """

    columns: Sequence[str]
    fast: int = 12
    slow: int = 26
    signal: int = 9

    delay = 1

    @property
    def width(self) -> int:
        return 3

    def names(self, column: str) -> list[str]:
        return [f"{column}_macd", f"{column}_macd_signal"]

    def advance(
        self, values: np.ndarray, gaps: np.ndarray, solve: Solver
    ) -> list[np.ndarray]:
        fast = _recursive_average(self.fast, 0, values, gaps, solve)
        slow = _recursive_average(self.slow, 1, values, gaps, solve)
        decay = _decay_factor(self.signal, gaps)
        previous_macd = np.append(0.0, (fast - slow)[:-1])
        return [fast, slow, solve(2, decay, (1 - decay) * previous_macd)]

    def read(self, state: np.ndarray, elapsed_rows: np.ndarray) -> Sequence[np.ndarray]:
        fast, slow, signal = state
        macd = fast - slow
        return [macd, macd + _decay_factor(self.signal, elapsed_rows) * (signal - macd)]
