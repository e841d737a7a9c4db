"""Time-series features defined as SQL window expressions.

Offsets and window lengths are measured in rows, not days. `tickloom.operators.series` computes
any combination of these features with a single shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.expressions import (
    finite_or_null,
    double_literal,
    partition_by,
    quote,
    quote_all,
)
from tickloom.functions.frames import with_columns
from tickloom.operators.sliding import AggregateKind, SlidingAggregate

RSI_EPSILON = 1e-5


class SeriesWindow:
    """Registers the window expressions that features need and returns a SQL reference to each.

    Spark evaluates every occurrence of a window expression, so expressions are deduplicated. It also
    generates classes for every lag, overflowing its codegen cache, so lags with the same offset are
    packed into one struct. `observed` is a SQL predicate that identifies actual rows of the series.

    With `defer`, sliding aggregates are only recorded in `slides`, and the caller must add their columns.
    """

    def __init__(
        self,
        partition: Sequence[str] = (),
        order: Sequence[str] = (),
        observed: str = "true",
        defer: bool = False,
    ):
        self.partition = partition
        self.order = order
        self.observed = observed
        self._defer = defer
        self.slides: dict[SlidingAggregate, str] = {}
        self._slid: dict[str, str] = {}
        self._lagged: dict[int, dict[str, str]] = {}
        self._frames: dict[str, str] = {}

    def lag(self, expr: str, offset: int) -> str:
        fields = self._lagged.setdefault(offset, {})
        return f"_lag_{offset}.{fields.setdefault(expr, f'value_{len(fields)}')}"

    def aggregate(self, agg_expr: str, start: int | None, end: int = 0) -> str:
        """Register an aggregate from `start` (unbounded if None) to `end` rows preceding. It may reference lags."""
        frame = f"ROWS BETWEEN {'UNBOUNDED' if start is None else start} PRECEDING AND {end} PRECEDING"
        return self._frames.setdefault(
            f"{agg_expr} {self._over(frame)}", f"_frame_{len(self._frames)}"
        )

    def sliding(self, kind: AggregateKind, expr: str, start: int, end: int = 0) -> str:
        """Register a sliding aggregate of `expr` from `start` to `end` rows preceding."""
        if not self._defer:
            return self.aggregate(f"{kind}({expr})", start, end)
        column = self._slid.setdefault(expr, f"_slid_{len(self._slid)}")
        return self.slides.setdefault(
            SlidingAggregate(kind, column, start, end), f"_slide_{len(self.slides)}"
        )

    def compute(self, df: DataFrame) -> DataFrame:
        """Add the intermediate columns for all registered expressions."""

        def lag_expr(offset: int, fields: dict[str, str]) -> str:
            struct_fields = ", ".join(
                f"{expr} AS {name}" for expr, name in fields.items()
            )
            return f"lag(struct({struct_fields}), {offset}) {self._over()}"

        lagged_df = with_columns(
            df,
            {
                f"_lag_{offset}": lag_expr(offset, fields)
                for offset, fields in self._lagged.items()
            },
        )
        return with_columns(
            lagged_df, {name: sql for sql, name in (self._frames | self._slid).items()}
        )

    def _over(self, frame: str = "") -> str:
        return f"OVER ({partition_by(self.partition)} ORDER BY {quote_all(self.order)} {frame})"


class WindowFeature(ABC):
    """Base class for features computed from a trailing window over `columns`."""

    columns: Sequence[str]

    @property
    @abstractmethod
    def lookback(self) -> int:
        """Number of preceding rows an output can depend on, excluding running peaks."""

    @abstractmethod
    def outputs(self, window: SeriesWindow) -> dict[str, str]:
        """Return the SQL expression for each output column."""

    @property
    def peaks(self) -> Sequence[str]:
        """Columns that need a running maximum from the start of the series."""
        return ()


@dataclass(frozen=True)
class Lags(WindowFeature):
    """`<column>_lag_<k>`: the value exactly k rows earlier. Works for columns of any type."""

    columns: Sequence[str]
    lags: Sequence[int] = (1, 2, 3, 7, 14, 21)

    def __post_init__(self) -> None:
        if min(self.lags) < 1:
            raise ValueError(
                "a lag must be at least 1, or it would not look at the past"
            )

    @property
    def lookback(self) -> int:
        return max(self.lags)

    def outputs(self, window: SeriesWindow) -> dict[str, str]:
        return {
            f"{name}_lag_{lag}": window.lag(quote(name), lag)
            for name in self.columns
            for lag in self.lags
        }


@dataclass(frozen=True)
class RollingStats(WindowFeature):
    """Rolling mean and sample standard deviation through the current row; null without a full window of values."""

    columns: Sequence[str]
    rows: int = 7

    @property
    def lookback(self) -> int:
        return self.rows - 1

    def outputs(self, window: SeriesWindow) -> dict[str, str]:
        def full_window_expr(function: str, name: str) -> str:
            count, result = (
                window.sliding(kind, quote(name), self.lookback)
                for kind in ("count", function)
            )
            return f"IF({count} = {self.rows}, {result}, NULL)"

        return {
            f"{name}_rolling_{label}_{self.rows}": full_window_expr(function, name)
            for name in self.columns
            for label, function in (("mean", "avg"), ("std", "stddev_samp"))
        }


@dataclass(frozen=True)
class Rsi(WindowFeature):
    """`<column>_rsi`: the relative strength index from mean gains and losses, as of the previous row.

    A change to or from a missing value counts as zero, and a constant series has an RSI of 0.
    """

    columns: Sequence[str]
    rows: int = 14

    @property
    def lookback(self) -> int:
        return self.rows + 1

    def outputs(self, window: SeriesWindow) -> dict[str, str]:
        observed_count = window.aggregate(f"count_if({window.observed})", None)

        def rsi_expr(value: str) -> str:
            lag_1 = window.lag(value, 1)
            lag_2 = window.lag(value, 2)
            gains = window.sliding(
                "sum", f"greatest({lag_1} - {lag_2}, 0D)", self.rows - 1
            )
            losses = window.sliding(
                "sum", f"greatest({lag_2} - {lag_1}, 0D)", self.rows - 1
            )
            denominator = (
                f"({gains} + {losses} + {double_literal(self.rows * RSI_EPSILON)})"
            )
            return f"IF({observed_count} >= {self.rows}, 100 * {gains} / {denominator}, NULL)"

        return {f"{name}_rsi": rsi_expr(quote(name)) for name in self.columns}


@dataclass(frozen=True)
class BollingerBands(WindowFeature):
    """Mean plus and minus `deviations` standard deviations of the non-missing values in the preceding rows."""

    columns: Sequence[str]
    rows: int = 20
    deviations: float = 2.0

    @property
    def lookback(self) -> int:
        return self.rows

    def outputs(self, window: SeriesWindow) -> dict[str, str]:
        def band_expr(value: str, sign: str) -> str:
            mean, stddev = (
                window.sliding(kind, value, self.rows, 1)
                for kind in ("avg", "stddev_samp")
            )
            return f"{mean} {sign} {double_literal(self.deviations)} * {stddev}"

        return {
            f"{name}_bollinger_{side}": band_expr(quote(name), sign)
            for name in self.columns
            for side, sign in (("upper", "+"), ("lower", "-"))
        }


@dataclass(frozen=True)
class RunningPeak(WindowFeature):
    """`<column>_peak`: the running maximum of the series, including the current row."""

    columns: Sequence[str]

    @property
    def lookback(self) -> int:
        return 1

    @property
    def peaks(self) -> Sequence[str]:
        return self.columns

    def outputs(self, window: SeriesWindow) -> dict[str, str]:
        return {
            f"{name}_peak": window.aggregate(f"max({quote(name)})", None)
            for name in self.columns
        }


@dataclass(frozen=True)
class Drawdown(WindowFeature):
    """`<column>_drawdown`: (value - running peak) / running peak, as of the previous row."""

    columns: Sequence[str]

    @property
    def lookback(self) -> int:
        return 1

    @property
    def peaks(self) -> Sequence[str]:
        return self.columns

    def outputs(self, window: SeriesWindow) -> dict[str, str]:
        def drawdown_expr(value: str) -> str:
            peak = window.aggregate(f"max({value})", None, 1)
            return finite_or_null(
                f"try_divide({window.lag(value, 1)} - {peak}, {peak})"
            )

        return {f"{name}_drawdown": drawdown_expr(quote(name)) for name in self.columns}


@dataclass(frozen=True)
class AverageTrueRange(WindowFeature):
    """`true_range` of each bar and its rolling mean, `<close>_atr`, which ignores missing values."""

    high: str
    low: str
    close: str
    rows: int = 14

    @property
    def columns(self) -> Sequence[str]:
        return (self.high, self.low, self.close)

    @property
    def lookback(self) -> int:
        return self.rows

    def outputs(self, window: SeriesWindow) -> dict[str, str]:
        high = quote(self.high)
        low = quote(self.low)
        prev_close = window.lag(quote(self.close), 1)
        true_range = f"greatest({high} - {low}, abs({high} - {prev_close}), abs({low} - {prev_close}))"
        return {
            "true_range": true_range,
            f"{self.close}_atr": window.aggregate(f"avg({true_range})", self.rows - 1),
        }


def breakout_expr(value: str, lower: str, upper: str, tolerance: float = 1e-9) -> str:
    """Build SQL that labels a column 'above', 'below' or 'inside' a band. `tolerance` allows for rounding error."""
    value, lower, upper = map(quote, (value, lower, upper))
    return (
        f"CASE WHEN {value} - {upper} > {double_literal(tolerance)} THEN 'above' "
        f"WHEN {lower} - {value} > {double_literal(tolerance)} THEN 'below' "
        f"WHEN {value} IS NOT NULL AND {upper} IS NOT NULL THEN 'inside' END"
    )
