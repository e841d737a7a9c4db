"""Training set preparation and shared helpers for the modelling stages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import select_columns
from tickloom.operators.scaling import fit_standard_scaler
from tickloom.operators.selection import candidate_features
from tickloom.operators.splits import (
    IS_TRAIN,
    SPLIT,
    SPLIT_SEED,
    random_split,
    union_train_test,
    get_train_test,
)
from tickloom.session import run_concurrently
from tickloom.sources.tables import read_parquet, write_parquet
from tickloom.spec import PANEL, PanelSpec

TEST_SHARE = 0.1


def read_split_table(
    spark: SparkSession, source: str, spec: PanelSpec, test_share: float, seed: int
) -> tuple[DataFrame, list[str]]:
    """Return a table and its candidate features, adding a random `split` unless an upstream stage stored one."""
    df = read_parquet(
        spark,
        source,
        required=[spec.row_id, spec.target, spec.weight],
        spread_by=spec.row_id,
    )
    candidates = candidate_features(df.columns, spec)
    return (
        df if SPLIT in df.columns else random_split(df, test_share, seed, spec.row_id)
    ), candidates


def dataset_path(base_path: str, split: str, dataset: str) -> str:
    """Return the path of a named dataset's 'train' or 'test' table."""
    return f"{base_path}/{split}_{dataset}"


def write_dataset(
    df: DataFrame,
    feature_columns: Sequence[str],
    base_path: str,
    dataset: str,
    spec: PanelSpec,
) -> DataFrame:
    """Overwrite a dataset's train and test tables, and return their union with a `split` column."""
    train_df, test_df = get_train_test(
        select_columns(
            df, [spec.row_id, *feature_columns, spec.target, spec.weight, SPLIT]
        )
    )
    written_dfs = run_concurrently(
        df.sparkSession,
        partial(write_parquet, train_df, dataset_path(base_path, "train", dataset)),
        partial(write_parquet, test_df, dataset_path(base_path, "test", dataset)),
    )
    return union_train_test(*written_dfs)


def prepare_training_set(
    spark: SparkSession,
    source: str,
    output: str,
    spec: PanelSpec = PANEL,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Write the imputed and standardised candidate features, the imputed target and weight, and the fitted scaler."""
    df, candidates = read_split_table(spark, source, spec, test_share, seed)
    scaler = fit_standard_scaler(
        df.filter(IS_TRAIN), candidates, fill_only=[spec.target, spec.weight]
    )
    prepared_df = scaler.transform(
        select_columns(df, [spec.row_id, SPLIT, *scaler.columns])
    )
    scaler.save(spark, f"{output}/scaler")
    return write_parquet(prepared_df, f"{output}/training_set")
