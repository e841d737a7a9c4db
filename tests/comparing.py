"""Independent reference implementations for expected results, and table comparison helpers."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "market_panel",
    "panel_arrivals",
    "price_bars",
    "model_forecasts",
    "linear_terms",
    "network_tensors",
)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            if Path(data_dir, f"{name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table()


def read_panel(data_dir: str) -> pd.DataFrame:
    """Read the panel into pandas, sorted by row ID, with nulls and infinities as NaN."""
    panel = pd.read_parquet(f"{data_dir}/market_panel.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return panel.sort_values("row_id").reset_index(drop=True)


def hash_fractions(row_ids: pd.Series, seed: int) -> pd.Series:
    return row_ids.map(
        lambda row_id: int(hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()[:8], 16)
        / 2**32
    )


def fit_ridge(
    train: pd.DataFrame,
    features: Sequence[str],
    alpha: float,
    weights: pd.Series | None = None,
):
    """Fit ridge regression by augmented least squares. Return the coefficients, intercept and a predict function."""
    fill_values = train[list(features)].mean().fillna(0)
    x = train[list(features)].fillna(fill_values).to_numpy()
    y = train.responder_6.to_numpy()
    w = np.ones(len(y)) if weights is None else weights.to_numpy()
    x_mean = np.average(x, 0, w)
    y_mean = np.average(y, 0, w)
    design = np.vstack(
        [(x - x_mean) * np.sqrt(w)[:, None], np.sqrt(alpha) * np.eye(len(features))]
    )
    norms = np.linalg.norm(design, axis=0)
    coefs = (
        np.linalg.lstsq(
            design / norms,
            np.append((y - y_mean) * np.sqrt(w), np.zeros(len(features))),
        )[0]
        / norms
    )
    intercept = y_mean - x_mean @ coefs
    return (
        coefs,
        intercept,
        lambda pdf: pdf[list(features)].fillna(fill_values) @ coefs + intercept,
    )


def mse(y_pred: pd.Series, y_true: pd.Series) -> float:
    return float(np.nanmean(np.square(np.asarray(y_pred) - np.asarray(y_true))))


def _as_arrow(table: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def assert_same_rows(
    actual,
    expected,
    sort_keys: Sequence[str] | None = None,
    rtol: float = 1e-8,
    atol: float = 1e-9,
) -> None:
    """Assert that columns and rows are equal, ignoring order. Nulls must match exactly and are distinct from NaN."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if sort_keys is None:
        sort_keys = [
            field.name
            for field in actual.schema
            if pa.types.is_integer(field.type) or field.type == pa.string()
        ]
    if sort_keys:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_keys])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        np.testing.assert_array_equal(
            left.is_null(), right.is_null(), f"nulls of {name}"
        )
        left, right = left.drop_null(), right.drop_null()
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left, right.cast(left.type), rtol, atol, equal_nan=False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, name)
