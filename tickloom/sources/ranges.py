"""Range predicates that enable data skipping when looking up a small batch of IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.expressions import quote
from tickloom.functions.frames import collect_bounded

ID_BUCKET_BITS = 16
MAX_CELLS = 100_000
MAX_RANGES = 128


def id_bucket_expr(column: str, bits: int = ID_BUCKET_BITS) -> str:
    """Return a SQL expression that maps an integer column to buckets of 2 ** `bits` consecutive IDs."""
    return f"shiftright(bigint({quote(column)}), {bits})"


def id_range_predicate(rows: DataFrame, column: str, bits: int = ID_BUCKET_BITS) -> str:
    """Return a SQL range predicate on `column` that fully covers every ID bucket present in `rows`.

    Parquet min/max statistics let scans of sorted files skip data outside the ranges. Above `MAX_RANGES` the
    closest ranges are merged, and above `MAX_CELLS` the buckets are widened. Both can only increase coverage.
    """
    bucket_table = collect_bounded(
        rows.selectExpr(f"{id_bucket_expr(column, bits)} AS cell").dropna().distinct(),
        MAX_CELLS,
    )
    if bucket_table is None:
        return id_range_predicate(rows, column, bits + 8)
    buckets = np.sort(bucket_table["cell"].to_numpy())
    if not len(buckets):
        return "false"
    gaps = np.diff(buckets).view(np.uint64)
    largest_gap_indices = np.sort(
        np.argsort(gaps, kind="stable")[::-1][: MAX_RANGES - 1]
    )
    bucket_groups = np.split(
        buckets, largest_gap_indices[gaps[largest_gap_indices] > 1] + 1
    )
    bounds = [
        (int(group[0]) << bits, ((int(group[-1]) + 1) << bits) - 1)
        for group in bucket_groups
    ]
    return f"({' OR '.join(f'{quote(column)} >= {low} AND {quote(column)} <= {high}' for low, high in bounds)})"
