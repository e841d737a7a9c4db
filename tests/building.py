"""Builders for synthetic market tables that cover edge cases."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.schemas import FEATURES, RESPONDERS, VALUES

START = pd.Timestamp("2024-01-01", tz="UTC")
FIRST_ROW_ID = 2**53


def to_spark(
    spark: SparkSession, pdf: pd.DataFrame, num_partitions: int = 3
) -> DataFrame:
    """Convert to a multi-partition Spark DataFrame, randomizing row order and mapping NaN to null."""
    shuffled = pa.Table.from_pandas(
        pdf.sample(frac=1, random_state=0), preserve_index=False
    )
    return spark.createDataFrame(shuffled).repartition(num_partitions)


def write(pdf: pd.DataFrame, path: Path) -> str:
    """Write a Parquet file, encoding missing doubles as null, NaN, +inf or -inf depending on row position."""
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    for index, name in enumerate(pdf.columns):
        if pdf[name].dtype == float:
            is_missing = pdf[name].isna().to_numpy()
            variant = np.arange(len(pdf)) % 4
            values = np.where(
                is_missing, np.array([0, np.nan, np.inf, -np.inf])[variant], pdf[name]
            )
            table = table.set_column(
                index, name, pa.array(values, mask=is_missing & (variant == 0))
            )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, coerce_timestamps="us")
    return str(path)


def make_edge_case_panel(rows: int = 600, seed: int = 0) -> pd.DataFrame:
    """Build a skewed panel in which one symbol, one date and one tick each account for about a third of the rows."""
    rng = np.random.default_rng(seed)

    def sample_skewed_keys(hot_key: int, cardinality: int) -> np.ndarray:
        return np.where(
            rng.random(rows) < 1 / 3, hot_key, rng.integers(0, cardinality, rows)
        )

    panel = pd.DataFrame(
        {
            "row_id": FIRST_ROW_ID + rng.permutation(rows),
            "date_id": sample_skewed_keys(30, 60).astype("int32"),
            "time_id": sample_skewed_keys(7, 40_000).astype("int32"),
            "symbol_id": sample_skewed_keys(17, 9),
            "weight": rng.gamma(4, 0.5, rows).round(1) * (rng.random(rows) > 0.03),
            **{name: rng.normal(size=rows).round(3) for name in FEATURES},
            **{name: rng.standard_t(3, rows).clip(-5, 5) for name in RESPONDERS},
        }
    )
    panel["responder_6"] = (
        panel.responder_6 / 3 + panel.feature_00 - 0.5 * panel.feature_01
    ).clip(-2, 2)
    panel["responder_0"] = panel.responder_0.round()
    panel["responder_2"] = -panel.responder_2.abs()
    panel.loc[panel.date_id == 30, "responder_3"] = 0.1
    panel.loc[panel.index % 50 == 0, "responder_4"] = -1e-5
    panel["feature_02"] = 1e6 + panel.feature_02
    panel["feature_03"] = rng.integers(16_777_217, 10**9, rows).astype(float)
    panel["feature_04"], panel["feature_05"] = 0.5, np.nan
    panel[list(VALUES)] = panel[list(VALUES)].mask(
        rng.random((rows, len(VALUES))) < 0.03
    )
    panel.loc[
        (panel.symbol_id == 17) & panel.date_id.between(5, 50),
        ["responder_1", "feature_06"],
    ] = np.nan
    panel.loc[panel.index % 97 == 96, list(RESPONDERS)] = np.nan
    panel.loc[panel.index[:3], "symbol_id"] = [-1, -2, -2][:rows]
    return panel.assign(partition_id=(panel.date_id // 15).astype("int32"))


def make_edge_case_arrivals(
    panel: pd.DataFrame, num_messages: int = 300, seed: int = 1
) -> pd.DataFrame:
    """Build a feed of inserts, updates that move rows, timestamp ties, duplicates, a hot key and invalid messages."""
    rng = np.random.default_rng(seed)
    feed = make_edge_case_panel(num_messages, seed).drop(columns="partition_id")
    existing_ids = FIRST_ROW_ID + rng.integers(0, len(panel) + 1, num_messages)
    new_ids = rng.integers(-2, 3, num_messages) * 5_000_000 + rng.integers(
        0, 40, num_messages
    )
    feed["row_id"] = np.select(
        [feed.index % 3 == 0, feed.index % 3 == 1],
        [FIRST_ROW_ID, existing_ids],
        new_ids,
    )
    feed.insert(
        0,
        "received_at",
        START + pd.to_timedelta(rng.integers(0, 20, num_messages), "min"),
    )
    feed.insert(0, "arrival_id", rng.permutation(num_messages))
    for name, dtype in (
        ("row_id", "Int64"),
        ("date_id", "Int32"),
        ("time_id", "Int32"),
        ("symbol_id", "Int64"),
    ):
        feed[name] = feed[name].astype(dtype).mask(rng.random(num_messages) < 0.02)
    # These remarks are synthetic test data.
    remarks = np.array([None, "", " späte\nKorrektur ", "x" * 25_000], object)
    feed["remark"] = pd.array(rng.choice(remarks, num_messages), "string")
    return (
        pd.concat([feed, feed.iloc[::10]])
        .sample(frac=1, random_state=seed)
        .reset_index(drop=True)
    )


def make_edge_case_forecasts(
    panel: pd.DataFrame, num_forecasts: int = 900, seed: int = 2
) -> pd.DataFrame:
    """Build forecasts with reissues, duplicates, missing values, unknown row IDs and near-identical model names."""
    rng = np.random.default_rng(seed)
    forecasts = pd.DataFrame(
        {
            "forecast_id": rng.permutation(num_forecasts),
            "model_name": pd.array(
                rng.choice(["oak", "Oak ", "größe", "zero"], num_forecasts), "string"
            ),
            "row_id": FIRST_ROW_ID
            + rng.integers(-5, len(panel) // 3 + 1, num_forecasts),
            "prediction": np.where(
                rng.random(num_forecasts) < 0.1, np.nan, rng.normal(size=num_forecasts)
            ),
            "issued_at": START
            + pd.to_timedelta(rng.integers(0, 3, num_forecasts), "h"),
        }
    )
    forecasts.loc[forecasts.model_name == "zero", "prediction"] = 0.0
    forecasts.loc[forecasts.index[:1], "model_name"] = "lone"
    return (
        pd.concat([forecasts, forecasts.iloc[::10]])
        .sample(frac=1, random_state=seed)
        .reset_index(drop=True)
    )


def make_edge_case_terms() -> pd.DataFrame:
    """Build linear models with a duplicate term, terms that match no feature, and a model name that needs escaping."""
    terms = [
        ("plain", "feature_00", 0.5, 0.25),
        ("plain", "feature_00", 0.25, -1.0),
        ("plain", "feature_05", 2.0, 0.125),
        ("plain", "intercept", -0.5, 1.0),
        (' it\'s \\ "${odd}" ', "responder_6", 3.0, 0.5),
        (' it\'s \\ "${odd}" ', "FEATURE_01", 1.5, 2.0),
    ]
    pdf = pd.DataFrame(
        terms, columns=["model_name", "term_name", "coefficient", "fill_value"]
    )
    return pdf.reset_index(names="term_id")


def write_market_tables(data_dir: Path, rows: int) -> str:
    """Write the edge-case market tables, with `rows` panel rows, to `data_dir` and return its path."""
    panel = make_edge_case_panel(rows)
    write(panel, data_dir / "market_panel.parquet")
    write(
        make_edge_case_arrivals(panel, (rows + 1) // 2),
        data_dir / "panel_arrivals.parquet",
    )
    write(
        make_edge_case_forecasts(panel, 3 * rows // 2),
        data_dir / "model_forecasts.parquet",
    )
    write(make_edge_case_terms(), data_dir / "linear_terms.parquet")
    renames = {
        "row_id": "bar_id",
        "responder_7": "px_high",
        "responder_8": "px_low",
        "responder_1": "px_close",
    }
    bars = panel[["symbol_id", "date_id", "time_id", *renames]].rename(columns=renames)
    pd.concat([bars, bars.iloc[::7]]).to_parquet(
        data_dir / "price_bars.parquet", index=False
    )
    return str(data_dir)
