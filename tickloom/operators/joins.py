"""Joins between a row-level table and per-key results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.expressions import quote
from tickloom.functions.frames import aggregate, collect_bounded, select_columns

MAX_BROADCAST_CELLS = 2_000_000
MAX_HOT_KEYS = 100_000
MIN_LANE_ROWS = 50_000

SALT_COLUMN = "_lane"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, so null keys match each other as they do in GROUP BY."""
    aliases = {name: f"_key_{index}" for index, name in enumerate(keys)}
    condition = " AND ".join(
        f"{quote(name)} <=> {alias}" for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    min_lane_rows: int,
    source: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides of a join to mitigate key skew.

    For each hot key, `rows` is hashed into salt buckets and `lookup_df` is replicated to every bucket.
    A key is hot when its row count exceeds both `min_lane_rows` and 1 / `MAX_HOT_KEYS` of all rows,
    which bounds the size of the broadcast hot-key list. Pass `source` to count keys in a table that
    has the same keys as `rows` but is cheaper to scan.
    """
    source = rows if source is None else source
    rows_per_salt = max(math.ceil(source.count() / MAX_HOT_KEYS), min_lane_rows)
    salt_counts = aggregate(
        source, keys, _lanes=f"ceil(count(1) / {rows_per_salt})"
    ).filter("_lanes > 1")
    hot_keys_df = F.broadcast(
        rows.sparkSession.createDataFrame(salt_counts.toArrow(), salt_counts.schema)
    )
    salt_expr = f"pmod(xxhash64({quote(row_id)}), coalesce(_lanes, 1))"
    explode_salts_expr = "explode(sequence(0L, coalesce(_lanes, 1) - 1))"
    return (
        select_columns(
            null_safe_join(rows, hot_keys_df, keys),
            rows.columns,
            **{SALT_COLUMN: salt_expr},
        ),
        select_columns(
            null_safe_join(lookup_df, hot_keys_df, keys),
            lookup_df.columns,
            **{SALT_COLUMN: explode_salts_expr},
        ),
    )


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, handling skewed join keys.

    Uses a broadcast join if `lookup_df` is small enough, and otherwise salts the join with `salt_hot_keys`.
    """
    collected = collect_bounded(
        lookup_df, MAX_BROADCAST_CELLS // len(lookup_df.columns)
    )
    if collected is not None:
        return null_safe_join(
            rows,
            F.broadcast(rows.sparkSession.createDataFrame(collected, lookup_df.schema)),
            keys,
            how,
        )
    return null_safe_join(
        *salt_hot_keys(rows, lookup_df, keys, row_id, MIN_LANE_ROWS, source),
        [*keys, SALT_COLUMN],
        how,
    ).drop(SALT_COLUMN)
