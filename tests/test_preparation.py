"""Test stratified splits, type downcasting and column classification."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import to_spark
from tests.comparing import assert_same_rows
from tickloom.operators import cleaning, splits


@settings(database=None)
@given(st.dictionaries(st.integers(-1, 99), st.integers(1, 10**12), min_size=1))
def test_stratum_quotas_are_proportional_and_sum_to_test_size(stratum_sizes):
    quotas = splits.allocate_to_strata(stratum_sizes, 0.2)
    n_rows = sum(stratum_sizes.values())
    test_size = -(-n_rows // 5)
    assert sum(quotas.values()) == test_size
    assert all(
        abs(quotas[stratum] * n_rows - size * test_size) < n_rows
        for stratum, size in stratum_sizes.items()
    )


def test_stratified_split_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"row_id": np.arange(5003) - 99, "y": np.maximum(rng.standard_t(2, 5003), 0)}
    )
    first_df, second_df = (
        splits.stratified_split(to_spark(spark, pdf, n_partitions), "y")
        for n_partitions in (1, 7)
    )
    assert_same_rows(first_df, second_df)
    assert first_df.where(splits.IS_TEST).count() == 1001


def test_downcasts_to_narrowest_type_that_fits_values(spark):
    columns = {
        "a": 127,
        "b": 128,
        "c": -32768,
        "d": 32768,
        "e": 2**31,
        "f": 0.1,
        "g": 16777217.0,
        "h": 1e300,
    }
    df = to_spark(spark, pd.DataFrame([columns | {"i": math.inf}]))
    expected = [
        "tinyint",
        "smallint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
        "double",
        "float",
    ]
    assert list(cleaning.narrowest_types(df).values()) == expected


def test_classify_columns_compares_values_without_rounding(spark):
    columns = {
        "large": [2**62, 2**62 + 1],
        "close": [1.0, math.nextafter(1.0, 2)],
        "zeros": [0.0, -0.0],
        "gappy": [5.0, None],
        "endless": [math.inf, -math.inf],
    }
    classifications = cleaning.classify_columns(
        to_spark(spark, pd.DataFrame(columns)), list(columns)
    )
    assert list(classifications.values()) == [
        "varies",
        "varies",
        "constant",
        "constant",
        "empty",
    ]
