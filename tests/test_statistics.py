"""Tests for quantiles, ranks, sketches and correlations on numerical edge cases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import to_spark
from tests.comparing import assert_same_rows, read_panel
from tickloom.operators import distributions, joins, profiling, quantiles, tails
from tickloom.operators.correlation import correlation_matrix
from tickloom.operators.moments import Moments
from tickloom.queries import exploration, features

QUANTILE_LEVELS = [0, 0.01, 0.25, 0.5, 0.95, 1]


@pytest.fixture(scope="module")
def hard_columns() -> pd.DataFrame:
    rng, num_rows = np.random.default_rng(0), 20_000
    columns = {
        "heavy": rng.standard_cauchy(num_rows),
        "narrow": 1e9 + rng.random(num_rows) * 1e-3,
        "tied": np.where(rng.random(num_rows) < 1 / 3, 0.25, rng.normal(size=num_rows)),
        "zeros": rng.choice([-0.0, 0.0, 5e-324, -1.0], num_rows),
        "vast": rng.normal(size=num_rows) * 10.0 ** rng.integers(-300, 300, num_rows),
        "sparse": np.where(rng.random(num_rows) < 0.999, np.nan, rng.random(num_rows)),
        "empty": np.nan,
    }
    return pd.DataFrame({"row_id": np.arange(num_rows), **columns})


def test_quantiles_are_exact_after_multiple_refinement_passes(
    spark, hard_columns, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_FAN_OUT", 8)
    columns = list(hard_columns.columns[1:])
    actual = quantiles.exact_quantiles(
        to_spark(spark, hard_columns), columns, QUANTILE_LEVELS
    )
    assert sorted(actual) == sorted(set(columns) - {"empty"})
    for name, values in actual.items():
        np.testing.assert_allclose(
            values,
            np.nanquantile(hard_columns[name], QUANTILE_LEVELS),
            rtol=1e-10,
            err_msg=name,
        )


@settings(max_examples=15, deadline=None, database=None)
@given(values=st.lists(st.floats(), min_size=1, max_size=40))
def test_order_statistics_handle_arbitrary_doubles(spark, values):
    actual = quantiles.order_statistics(
        to_spark(spark, pd.DataFrame({"x": values})), ["x"], range
    )
    expected = sorted(value for value in values if np.isfinite(value))
    assert [actual["x"].at[position] for position in range(len(expected))] == expected


def test_quantile_bins_are_right_inclusive_and_may_be_empty(spark):
    df = to_spark(spark, pd.DataFrame({"t": range(7), "x": [2.0, 4, 3, 3, 8, 5, None]}))
    binned_df = distributions.quantile_bins(df, "x", "bin", bins=4).orderBy("t")
    assert [row.bin for row in binned_df.collect()] == [0, 2, 0, 0, 3, 3, None]


def test_quantile_bin_boundaries_are_unaffected_by_rounding(spark):
    df = to_spark(spark, pd.DataFrame({"x": np.arange(101.0)}))
    assert (
        distributions.quantile_bins(df, "x", "bin")
        .where("bin != greatest(x - 1, 0)")
        .count()
        == 0
    )


def test_plot_statistics_handle_constant_and_empty_columns(spark):
    df = to_spark(spark, pd.DataFrame({"same": [0.1] * 7, "none": np.nan}))
    histogram = distributions.histograms(df, ["same", "none"]).toPandas()
    assert len(histogram) == 50 and histogram.n_values.sum() == 7
    assert (histogram.lower_edge.min(), histogram.upper_edge.max()) == pytest.approx(
        (-0.4, 0.6)
    )
    assert distributions.kernel_density(df, ["same", "none"]).count() == 0
    assert tuple(distributions.box_summary(df, "none").first()) == (
        0,
        None,
        None,
        None,
        None,
        None,
        0,
        0,
    )
    assert tuple(profiling.moments(df, ["same"]).first())[3:] == (0.0, None, None)


def test_shape_statistics_match_known_values(spark):
    df = to_spark(spark, pd.DataFrame({"x": [2.0, 4, 3, 3, 8, 5]}))
    assert tuple(profiling.moments(df, ["x"]).first())[3:] == pytest.approx(
        (4.566667, 1.338955, -0.213224), abs=1e-6
    )
    assert tails.hill_tail_index(df, ["x"], 0.5).first().tail_index == pytest.approx(
        2.278103
    )


def test_survival_curve_treats_signed_zeros_as_equal(spark, hard_columns, any_blocks):
    pdf = hard_columns[:600]
    curve = (
        tails.survival_curve(to_spark(spark, pdf), "zeros")
        .toPandas()
        .sort_values("sort_index")
    )
    assert curve.row_id.tolist() == pdf.sort_values(["zeros", "row_id"]).row_id.tolist()


def assert_close_to_exact_ranks(
    actual: pd.DataFrame, values: pd.DataFrame, columns: list[str]
) -> None:
    for name in columns:
        estimate = actual.sort_values("row_id")[f"{name}_rank"].to_numpy()
        exact = values[name].rank() / len(values)
        np.testing.assert_allclose(
            estimate, exact, rtol=0, atol=0.001 + 1 / len(values), err_msg=name
        )
        ranks = (
            pd.DataFrame({"exact": exact, "estimate": estimate})
            .dropna()
            .drop_duplicates()
            .sort_values("exact")
        )
        assert ranks.exact.is_unique and ranks.estimate.is_monotonic_increasing


def test_approximate_profile_is_within_error_bounds(spark, market):
    panel = read_panel(market)
    for row in exploration.approx_column_profile(spark, market).collect():
        values = np.sort(panel[row.column_name].dropna())
        assert row.n_present == len(values)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)
        for percentile in (1, 25, 50, 75, 95, 99) if len(values) else ():
            ranks = np.flatnonzero(values == row[f"p{percentile:02d}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_correlation_with_zero_or_low_variance_on_pairwise_complete_rows(spark):
    noise = np.random.default_rng(0).normal(size=300)
    is_complete = np.arange(300) < 20
    pdf = pd.DataFrame(
        {
            "constant": np.where(is_complete, 0.1, noise),
            "nearly": np.where(is_complete, 1e6 + noise / 1024, noise),
            "partner": np.where(is_complete, noise, np.nan),
        }
    )
    corr_df = correlation_matrix(to_spark(spark, pdf), list(pdf.columns)).where(
        "column_b = 'partner'"
    )
    actual = {row.column_a: (row.n_pairs, row.correlation) for row in corr_df.collect()}
    assert actual == {
        "constant": (20, None),
        "nearly": (20, pytest.approx(1)),
        "partner": (20, pytest.approx(1)),
    }


def test_merged_moments_match_mean_and_covariance_after_imputation():
    rng = np.random.default_rng(0)
    values = rng.normal([0, 1e7, -3], [1, 2, 1e-3], (200, 3))
    weights = rng.random(200)
    values[rng.random(values.shape) < 0.2] = values[:50, 2] = np.nan
    fill_values = np.array([0.5, 1e7 + 1, -3.0])
    scatter = (
        Moments.of(values[:50], weights[:50])
        .merge(Moments.of(values[50:], weights[50:]))
        .filled(fill_values)
    )
    imputed = np.where(np.isnan(values), fill_values, values)
    np.testing.assert_allclose(
        scatter.means, np.average(imputed, 0, weights), rtol=1e-12
    )
    np.testing.assert_allclose(
        scatter.products / scatter.weight,
        np.cov(imputed.T, aweights=weights, ddof=0),
        1e-7,
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_uses_salting_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_CELLS", 4)
    monkeypatch.setattr(joins, "MIN_LANE_ROWS", 20)
    df = spark.range(600).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = (
        df.select("key")
        .distinct()
        .where("key IS NULL OR key < 300")
        .selectExpr("key", "hash(key) AS tag")
    )
    expected = (
        df.toPandas().merge(lookup_df.toPandas(), how=how, on="key").astype("Int64")
    )
    assert_same_rows(joins.skew_safe_join(df, lookup_df, ["key"], "id", how), expected)
    salted_df, _ = joins.salt_hot_keys(df, lookup_df, ["key"], "id", min_lane_rows=20)
    assert (
        salted_df.toPandas()
        .value_counts(["key", joins.SALT_COLUMN], dropna=False)
        .max()
        < 50
    )
