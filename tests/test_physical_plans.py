"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark import TaskContext

from tickloom.functions.matrices import MERGE_FAN_IN, tree_aggregate
from tickloom.operators import series
from tickloom.queries import exploration, features, preparation, scoring
from tickloom.queries.market import panel


@pytest.fixture
def plan_of(spark, tiny_market, capsys):
    def explain(query) -> str:
        query(spark, tiny_market).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        features.bollinger_breakouts,
        features.lag_features,
        features.rsi_features,
        preparation.forward_fill,
    ],
)
def test_window_features_use_one_shuffle_and_no_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert count_shuffles(plan) == 1 and "Arrow" not in plan and "Python" not in plan


def test_wide_lag_features_use_small_partitions(spark, tmp_path):
    id_exprs = [
        "id AS row_id",
        "int(id / 1000) AS date_id",
        "int(id % 1000) AS time_id",
        "id % 500 AS symbol_id",
    ]
    spark.range(2_000_000).selectExpr(*id_exprs).write.parquet(
        f"{tmp_path}/market_panel.parquet"
    )
    assert (
        features.lag_features(spark, str(tmp_path))
        .select("row_id")
        .rdd.getNumPartitions()
        >= 200
    )


def test_exponential_features_use_one_shuffle_and_one_sort(plan_of):
    plan = plan_of(features.macd_features)
    assert (
        count_shuffles(plan)
        == len(re.findall(r"^\(\d+\) Sort", plan, re.MULTILINE))
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.stratified_split,
        preparation.time_split,
        preparation.demean_by_date,
        preparation.clip_outliers,
        features.approx_rank_transform,
        scoring.score_saved_models,
    ],
)
def test_fitted_transforms_do_not_shuffle_the_panel(plan_of, query):
    assert count_shuffles(plan_of(query)) == 0


@pytest.mark.parametrize(
    "query",
    [
        features.whole_table_indicators,
        features.rank_transform,
        exploration.survival_curve,
    ],
)
def test_global_ordering_does_not_shuffle_rows_to_a_single_partition(
    plan_of, small_blocks, query
):
    single_partition_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: SinglePartition", plan_of(query)
    )
    assert not [columns for columns in single_partition_inputs if "row_id" in columns]


def test_tail_filter_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(exploration.target_tail_rows)
    assert re.search(r"PushedFilters:.*GreaterThan\(responder_6,\d", plan)
    assert "feature_" not in plan


def test_both_neighbour_searches_share_one_donor_shuffle(spark, tiny_market, capsys):
    donors_df = preparation.approx_knn_donors(spark, tiny_market)
    donors_df.collect()
    donors_df.explain()
    assert (
        capsys.readouterr()
        .out.partition("== Initial Plan ==")[0]
        .count("MapInArrow place_donors")
        == 1
    )


def test_tree_aggregate_bounds_merge_fan_in(spark):
    def merge(left: Counter, right: Counter) -> Counter:
        task_context = TaskContext.get()
        return (
            left
            + right
            + Counter([task_context.taskAttemptId() if task_context else "caller"])
        )

    df = spark.range(1000, numPartitions=1000)
    merge_counts = tree_aggregate(
        df, lambda batches: [(0, Counter(rows=sum(map(len, batches))))], merge
    )[0]
    assert (
        merge_counts.pop("rows") == 1000 and max(merge_counts.values()) < MERGE_FAN_IN
    )
