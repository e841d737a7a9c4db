"""Spark SQL expression builders.

Panels have hundreds of columns. Every `Column` method call is a round trip to the JVM, whereas a
projection written as SQL text needs only one, so wide plans are built from strings.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(columns: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(map(quote, columns))


def partition_by(columns: Sequence[str]) -> str:
    """Build a window's PARTITION BY clause, or an empty string if there are no columns."""
    return f"PARTITION BY {quote_all(columns)}" if columns else ""


def text(value: str) -> str:
    """Build an escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Build a double literal that parses back to exactly `value`."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def constant_array(values: Iterable, element_type: str) -> str:
    """Build an array literal. Catalyst constant-folds the JSON much faster than it parses a long `array(...)`."""
    return (
        f"from_json({text(json.dumps(list(values)))}, {text(f'array<{element_type}>')})"
    )


def array_of(columns: Iterable[str]) -> str:
    """Pack the given columns into an array, preserving the positions of nulls."""
    return f"array({quote_all(columns)})"


def double_array(columns: Iterable[str]) -> str:
    """Cast numeric columns to double and pack them into an array."""
    return f"CAST(array({', '.join(f'double({quote(name)})' for name in columns)}) AS ARRAY<DOUBLE>)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite results of `value` with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < {double_literal(math.inf)}, {value}, NULL)"


def finite_column(column: str) -> str:
    """Normalize a column's missing values (null, NaN or infinite) to null."""
    return finite_or_null(quote(column))


def has_value(column: str) -> str:
    """Build a predicate that matches non-missing values. Uses a range to allow Parquet predicate pushdown."""
    return f"({quote(column)} > {double_literal(-math.inf)} AND {quote(column)} < {double_literal(math.inf)})"


def filled(column: str, fill_value: float | None) -> str:
    """Replace a column's missing values with `fill_value`."""
    return f"IF(abs({quote(column)}) < {double_literal(math.inf)}, {quote(column)}, {double_literal(fill_value)})"


def is_non_constant(value: str) -> str:
    """Build an aggregate that checks for at least two distinct values. Unlike a variance check, this is exact."""
    return f"min({value}) < max({value})"


def sample_std(value: str) -> str:
    """Build a sample standard deviation aggregate: exactly 0 for constant input, null for fewer than two values."""
    return f"CASE WHEN {is_non_constant(value)} THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def hash_fraction(column: str, seed: int) -> str:
    """Hash a column to a deterministic number in [0, 1) using the first 32 bits of the MD5 of '<seed>:<value>'.

    MD5 is available in every engine, so a split can be reproduced outside Spark.
    """
    digest = f"md5(concat('{seed}:', CAST({quote(column)} AS STRING)))"
    return f"(CAST(conv(substr({digest}, 1, 8), 16, 10) AS BIGINT) / 4294967296D)"


def count_at_most(sorted_array: str, length: int, key: str) -> str:
    """Count the elements <= `key` in an ascending array of known length, using binary search."""
    steps = ", ".join(
        str(1 << power) for power in reversed(range(max(length.bit_length(), 1)))
    )
    step_expr = (
        f"IF(get({sorted_array}, _seen + _step - 1) <= _key, _seen + _step, _seen)"
    )
    # The outer aggregate only binds the key, so it is evaluated once instead of at every step.
    search_lambda = f"(_start, _key) -> aggregate(array({steps}), _start, (_seen, _step) -> {step_expr})"
    return f"coalesce(aggregate(array({key}), 0, {search_lambda}), 0)"
