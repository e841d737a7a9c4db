"""Deterministic train/test splits.

Each split reduces to a row-level predicate, so labelling never shuffles the table and does
not depend on row order or partitioning. Use different seeds for nested splits.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.expressions import (
    constant_array,
    hash_fraction,
    double_literal,
    quote,
)
from tickloom.functions.frames import (
    aggregate,
    select_columns,
    create_local_df,
    with_columns,
)
from tickloom.operators.blocks import with_positions
from tickloom.operators.quantiles import (
    as_fraction,
    order_statistics,
    quantile_edges,
    with_bin,
)
from tickloom.spec import PANEL

SPLIT, FOLD = "split", "fold"
IS_TRAIN = f"{SPLIT} = 'train'"
IS_TEST = f"{SPLIT} = 'test'"
HASH_BUCKETS = 1024

# Splits nested within the training set add these offsets to the outer seed to stay independent of the outer split.
HOLDOUT_OFFSET = 1
FOLD_OFFSET = 2
VALIDATION_OFFSET = 3
SPLIT_SEED = 42
FOLD_SEED = SPLIT_SEED + FOLD_OFFSET


def label_test_rows(df: DataFrame, test_predicate: str) -> DataFrame:
    """Add a `split` column: 'test' where the SQL predicate is true, otherwise 'train'."""
    return with_columns(df, {SPLIT: f"IF({test_predicate}, 'test', 'train')"})


def get_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame that has a `split` column."""
    return df.where(IS_TRAIN).drop(SPLIT), df.where(IS_TEST).drop(SPLIT)


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets into one DataFrame with a `split` column."""
    return label_test_rows(train_df, "false").unionByName(
        label_test_rows(test_df, "true")
    )


def split_by_ids(
    df: DataFrame, test_ids: DataFrame, row_id: str = PANEL.row_id
) -> DataFrame:
    """Label rows whose id is in `test_ids` as test, to apply an existing split to another table."""
    lookup_df = (
        select_columns(test_ids, [row_id]).distinct().selectExpr("*", "true AS _listed")
    )
    return label_test_rows(df.join(lookup_df, row_id, "left"), "_listed").drop(
        "_listed"
    )


def held_out(
    test_share: float, seed: int = SPLIT_SEED, row_id: str = PANEL.row_id
) -> str:
    """Return a SQL predicate that selects about `test_share` of the rows by hashing the row id."""
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must be between 0 and 1")
    return f"({hash_fraction(row_id, seed)} < {double_literal(test_share)})"


def random_split(
    df: DataFrame, test_share: float, seed: int = SPLIT_SEED, row_id: str = PANEL.row_id
) -> DataFrame:
    """Label about `test_share` of the rows as test by hashing the row id."""
    return label_test_rows(df, held_out(test_share, seed, row_id))


def with_folds(
    df: DataFrame, n_folds: int = 5, seed: int = FOLD_SEED, row_id: str = PANEL.row_id
) -> DataFrame:
    """Add a zero-based `fold` column by hashing the row id."""
    return with_columns(
        df, {FOLD: f"CAST({hash_fraction(row_id, seed)} * {n_folds} AS INT)"}
    )


def latest_dates_predicate(
    df: DataFrame, test_share: float = 0.2, date_column: str = PANEL.date
) -> str:
    """Return a SQL predicate that selects the latest `test_share` of the distinct dates, rounded up."""
    if not 0 < test_share <= 1:
        raise ValueError("test_share must be above 0 and at most 1")
    dates_df = select_columns(df, [date_column]).distinct()
    order_stats = order_statistics(
        dates_df,
        [date_column],
        lambda size: [size - math.ceil(as_fraction(test_share) * size)],
    )
    first_test_date = min(order_stats[date_column].at.values()) if order_stats else None
    return f"{quote(date_column)} >= CAST({double_literal(first_test_date)} AS {dict(df.dtypes)[date_column]})"


def time_split(
    df: DataFrame, test_share: float = 0.2, date_column: str = PANEL.date
) -> DataFrame:
    """Label rows matching `latest_dates_predicate` as test, so that every train date precedes every test date."""
    return label_test_rows(df, latest_dates_predicate(df, test_share, date_column))


def allocate_to_strata(sizes: Mapping[int, int], fraction: float) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, across strata using the largest remainder method."""
    total_rows = sum(sizes.values())
    sample_size = math.ceil(as_fraction(fraction) * total_rows)
    quotas = {
        stratum: size * sample_size // total_rows for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes,
        key=lambda stratum: (-(sizes[stratum] * sample_size % total_rows), stratum),
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    column: str,
    test_share: float = 0.2,
    n_bins: int = 100,
    seed: int = SPLIT_SEED,
    row_id: str = PANEL.row_id,
) -> DataFrame:
    """Split into exactly sized train and test sets that both preserve the long-tailed distribution of `column`.

    Adds `stratum` (the quantile bin, or -1 for a missing value) and `split`. Each stratum's test quota is
    filled by its rows with the lowest hashes. A histogram of the hashes identifies the bucket in which each
    quota is reached, and only that bucket is sorted to find the cutoff row.
    """
    binned_df = with_bin(df, column, quantile_edges(df, column, n_bins), "stratum")
    hashed_df = with_columns(
        binned_df,
        {"stratum": "coalesce(stratum, -1)", "_hash": hash_fraction(row_id, seed)},
    )
    keys_df = select_columns(
        hashed_df,
        ["stratum", "_hash"],
        _id=quote(row_id),
        slice=f"CAST(_hash * {HASH_BUCKETS} AS INT)",
    )
    cutoffs = _last_test_keys(keys_df, test_share)
    cutoffs_expr = constant_array(
        [cutoffs.get(stratum) for stratum in range(-1, n_bins)],
        "struct<_hash: double, _id: bigint>",
    )
    key_expr = f"struct(_hash, CAST({quote(row_id)} AS BIGINT) AS _id)"
    return label_test_rows(
        hashed_df, f"{key_expr} <= {cutoffs_expr}[stratum + 1]"
    ).drop("_hash")


def _last_test_keys(keys_df: DataFrame, test_share: float) -> dict[int, dict]:
    counts = (
        aggregate(keys_df, ["stratum", "slice"], n="count(1)")
        .toArrow()
        .sort_by("slice")
        .to_pandas()
    )
    quotas = allocate_to_strata(
        {
            int(key): int(size)
            for key, size in counts.groupby("stratum")["n"].sum().items()
        },
        test_share,
    )
    preceding_counts = counts.groupby("stratum")["n"].cumsum() - counts["n"]
    counts["places"] = counts["stratum"].map(quotas) - preceding_counts
    cutoff_buckets = counts[(counts["places"] > 0) & (counts["places"] <= counts["n"])]
    bucket_rows = cutoff_buckets[["stratum", "slice", "places"]].values.tolist()
    buckets_df = create_local_df(
        keys_df.sparkSession, bucket_rows, "stratum int, slice int, places bigint"
    )
    candidates_df = keys_df.join(F.broadcast(buckets_df), ["stratum", "slice"])
    ranked_df = with_positions(
        candidates_df,
        ["stratum"],
        ["_hash", "_id"],
        total_rows=int(cutoff_buckets["n"].sum()),
    )
    cutoffs_df = ranked_df.where("position = places - 1").select(
        "stratum", "_hash", "_id"
    )
    return {row.pop("stratum"): row for row in cutoffs_df.toArrow().to_pylist()}
