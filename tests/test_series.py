"""Test time-series features against worked examples and pandas, with and without block partitioning."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from tests.building import to_spark
from tests.comparing import assert_same_rows
from tickloom.operators.blocks import BLOCK, plan_blocks, with_positions
from tickloom.operators.exponential import Ema, Macd, RecursiveEma
from tickloom.operators.indicators import (
    AverageTrueRange,
    BollingerBands,
    Drawdown,
    Lags,
    RollingStats,
    Rsi,
)
from tickloom.operators.series import (
    STATE,
    add_series_features,
    forward_fill,
    output_names,
    standard_features,
)
from tickloom.session import temporary_conf

KEYS = {"series": ["key"], "order": ["t"]}
FEATURES = [*standard_features(["x"]), RecursiveEma(["x"])]


def make_series(n_rows: int, seed: int = 0) -> pd.DataFrame:
    """Generate interleaved series with a hot key, scattered nulls, a long run of nulls and a constant segment."""
    rng = np.random.default_rng(seed)
    keys = rng.choice(["hot", "b", "c", "empty"], n_rows, p=[0.7, 0.2, 0.05, 0.05])
    pdf = pd.DataFrame(
        {"key": keys, "t": np.arange(n_rows), "x": rng.standard_t(3, n_rows)}
    )
    pdf.loc[pdf.t.between(0.7 * n_rows, 0.8 * n_rows), "x"] = 0.5
    is_missing = (
        (rng.random(n_rows) < 0.1)
        | pdf.t.between(0.3 * n_rows, 0.5 * n_rows)
        | (pdf.t < 5)
    )
    return pdf.assign(x=pdf.x.mask(is_missing | (pdf.key == "empty")))


def expected_features(series: pd.DataFrame) -> pd.DataFrame:
    x, prev_x = series.x, series.x.shift()
    lags = pd.concat([x.shift(lag) for lag in range(21)], axis=1)
    emas = {span: x.ewm(span=span, adjust=False).mean() for span in (12, 26)}
    macd = (emas[12] - emas[26]).shift()
    delta = prev_x.diff().fillna(0)
    peak = prev_x.cummax()
    gain, loss = (
        change.clip(lower=0).rolling(14).sum() / 14 for change in (delta, -delta)
    )
    rolling_mean = lags.iloc[:, 1:].mean(axis=1)
    rolling_std = lags.iloc[:, 1:].std(axis=1)
    return series.assign(
        **{f"x_lag_{lag}": x.shift(lag) for lag in (1, 2, 3, 7, 14, 21)},
        **{f"x_ema_{span}": x.ewm(span=span).mean() for span in (7, 14, 21)},
        **{f"x_smooth_{span}": values for span, values in emas.items()},
        x_rolling_mean_7=lags.iloc[:, :7].mean(axis=1, skipna=False),
        x_rolling_std_7=lags.iloc[:, :7].std(axis=1, skipna=False),
        x_rsi=100 * gain / (gain + loss + 1e-5),
        x_macd=macd,
        x_macd_signal=macd.ewm(span=9, adjust=False).mean(),
        x_bollinger_upper=rolling_mean + 2 * rolling_std,
        x_bollinger_lower=rolling_mean - 2 * rolling_std,
        x_drawdown=prev_x / peak - 1,
    )


def expected_features_per_series(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(
        expected_features(series) for _, series in pdf.groupby("key", dropna=False)
    )


def test_features_match_worked_example(spark):
    x = np.array([2.0, 4, 3, 3, 8, 5])
    df = to_spark(
        spark,
        pd.DataFrame({"key": 1, "t": range(6), "x": x, "high": x + 1, "low": x - 1}),
    )
    features = [
        RollingStats(["x"], 3),
        Ema(["x"], [1, 3]),
        Rsi(["x"], 3),
        Macd(["x"], 2, 4, 3),
        BollingerBands(["x"], 3),
        AverageTrueRange("high", "low", "x", 3),
        Drawdown(["x"]),
    ]
    expected = {
        "t": range(6),
        "x_rolling_std_3": [None, None, 1, 0.577350, 2.886751, 2.516611],
        "x_ema_1": x,
        "x_ema_3": [2, 3.333333, 3.142857, 3.066667, 5.612903, 5.301587],
        "x_rsi": [None, None, 99.998500, 66.666000, 66.666000, 83.332917],
        "x_macd": [None, 0, 0.533333, 0.231111, 0.109037, 1.388879],
        "x_macd_signal": [None, 0, 0.266667, 0.248889, 0.178963, 0.783921],
        "x_bollinger_lower": [None, None, 0.171573, 1, 2.178633, -1.106836],
        "x_atr": [2, 2.5, 2.333333, 2.333333, 3.333333, 4],
        "x_drawdown": [None, 0, 0, -0.25, -0.25, 0],
    }
    assert_same_rows(
        add_series_features(df, features, **KEYS).select(*expected),
        pd.DataFrame(expected),
        atol=1e-6,
    )


def test_features_match_pandas_including_null_series_key(spark, any_blocks):
    pdf = make_series(1500).replace({"key": {"b": None}})
    assert_same_rows(
        add_series_features(to_spark(spark, pdf), FEATURES, **KEYS),
        expected_features_per_series(pdf),
    )


def test_whole_table_as_one_series(spark, any_blocks):
    pdf = make_series(900)
    actual_df = add_series_features(
        to_spark(spark, pdf), FEATURES, series=[], order=["t"]
    )
    assert_same_rows(actual_df, expected_features(pdf))


def test_emas_keep_precision_across_large_blocks_and_null_runs(spark):
    pdf = make_series(160_000)
    features = [Ema(["x"]), RecursiveEma(["x"]), Macd(["x"])]
    actual_df = add_series_features(to_spark(spark, pdf), features, **KEYS)
    assert_same_rows(
        actual_df,
        expected_features_per_series(pdf)[actual_df.columns],
        rtol=1e-12,
        atol=1e-12,
    )


@pytest.mark.parametrize("first_new", [12, 400])
def test_incremental_run_from_history_matches_full_recompute(
    spark, any_blocks, first_new
):
    pdf = make_series(900)
    old_df = to_spark(spark, pdf[pdf.t < first_new])
    new_df = to_spark(spark, pdf[pdf.t >= first_new])
    history_df = spark.createDataFrame(
        add_series_features(old_df, FEATURES, **KEYS, keep_state=True).toArrow()
    )
    actual_df = add_series_features(
        new_df, FEATURES, **KEYS, history=history_df.select("key", "t", "x", STATE)
    )
    assert_same_rows(
        actual_df, expected_features_per_series(pdf).query(f"t >= {first_new}")
    )


def test_value_does_not_leak_into_current_row_earlier_rows_or_other_series(spark):
    pdf = make_series(300)
    modified_t = pdf.query("key == 'hot' and t > 250").dropna().index[0]
    modified_pdf = pdf.assign(x=pdf.x.mask(pdf.t == modified_t, 99.0))
    features = [
        feature_cls(["x"])
        for feature_cls in (Lags, Rsi, Macd, BollingerBands, Drawdown)
    ]
    before_df, after_df = (
        add_series_features(to_spark(spark, data), features, **KEYS)
        for data in (pdf, modified_pdf)
    )
    unaffected = f"t <= {modified_t} OR key != 'hot'"
    assert_same_rows(
        after_df.where(unaffected).drop("x"), before_df.where(unaffected).drop("x")
    )


def test_forward_fill_propagates_across_all_null_blocks(spark, any_blocks):
    pdf = make_series(1500)
    expected = pdf.assign(x=pdf.groupby("key").x.ffill())
    assert_same_rows(forward_fill(to_spark(spark, pdf), ["x"], **KEYS), expected)


def test_block_sizes_stay_within_bounds_for_skewed_series(spark, small_blocks):
    df = to_spark(spark, make_series(3000))
    blocks = plan_blocks(df, ["key"], ["t"], min_rows=35)
    assignments = (
        blocks.assign(df)
        .selectExpr("key", BLOCK, f"{blocks.has_successor()} AS continues")
        .toPandas()
    )
    counts = assignments.value_counts().reset_index()
    assert counts["count"].max() < 80
    assert counts[counts.continues]["count"].min() >= 35


def test_positions_follow_timestamp_order_at_microsecond_precision(spark, small_blocks):
    timestamps = pd.Timestamp("2024-01-01", tz="UTC") + pd.to_timedelta(
        np.arange(300), "us"
    )
    pdf = pd.DataFrame({"expected": np.arange(300), "at": timestamps.as_unit("us")})
    positions_df = with_positions(to_spark(spark, pdf), [], ["at"])
    assert (
        positions_df.where("position = expected AND series_rows = 300").count() == 300
    )


def test_standard_features_have_17_outputs_and_zero_lag_is_rejected():
    assert len(output_names(standard_features(["x"]))) == 17
    with pytest.raises(ValueError, match="at least 1"):
        Lags(["x"], [0])


def test_rolling_features_combined_with_emas_are_identical_without_sql_window_frames(
    spark, any_blocks, capsys
):
    df = to_spark(spark, make_series(400))
    rolling_features = [RollingStats(["x"]), Rsi(["x"]), BollingerBands(["x"])]
    wide_df = df.selectExpr("*", *(f"float(x + {i}) AS extra_{i}" for i in range(20)))
    expected_df = add_series_features(wide_df, rolling_features, **KEYS)
    with temporary_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "9"):
        actual_df = add_series_features(
            wide_df, [*rolling_features, Macd(["x"])], **KEYS
        ).select(expected_df.columns)
        assert actual_df.dtypes == expected_df.dtypes and sorted(
            actual_df.collect()
        ) == sorted(expected_df.collect())
    actual_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "stddev_samp" not in plan
        and "extra_" not in re.findall(r"\) MapInArrow\nInput (.*)", plan)[0]
    )
