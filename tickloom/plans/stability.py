"""Measure how sensitive feature selection and holdout scores are to the train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import constant_array, finite_column
from tickloom.functions.frames import select_columns, create_local_df, with_columns
from tickloom.models.linear import (
    INTERCEPT,
    LinearLearner,
    LinearModel,
    Ridge,
    Term,
    score_with_selected_model,
)
from tickloom.operators.metrics import weighted_metrics
from tickloom.operators.moments import Moments, Scatter, grouped_moments, merge_moments
from tickloom.operators.selection import candidate_features, screen
from tickloom.operators.splits import held_out
from tickloom.sources.tables import read_parquet, write_parquet
from tickloom.spec import PANEL, PanelSpec

_REPORT_SCHEMA = (
    "seed int, test_share double, n_train bigint, n_test bigint, selected array<string>, n_stable int, "
    "weighted_mse double, weighted_r2 double"
)


class _FitResult(NamedTuple):
    """The result of fitting one split. The model has a term per candidate, with zero coefficient if not selected."""

    n_train: int
    n_test: int
    selected: list[str]
    model: LinearModel
    fills: dict[str, float]


def _fit(
    train_moments: Moments,
    n_test: int,
    candidates: Sequence[str],
    spec: PanelSpec,
    learner: LinearLearner,
) -> _FitResult:
    """Impute, standardise, select features and fit, using only the moments of the candidates, target and weight."""
    means = train_moments.means()
    target_idx = len(candidates)
    n_rows, _, scatter_matrix = train_moments.filled(means)
    norms = np.sqrt(np.maximum(scatter_matrix.diagonal(), 0))
    correlations = {
        name: (
            float(scatter_matrix[i, target_idx] / norms[i] / norms[target_idx])
            if norms[i] and norms[target_idx]
            else None
        )
        for i, name in enumerate(candidates)
    }
    selected_indices = [
        i
        for i, row in enumerate(screen(train_moments.rows, correlations))
        if row.by_correlation or row.by_f_test
    ]

    fit_indices = [*selected_indices, target_idx]
    scales = np.append(
        np.where(norms > 0, norms / np.sqrt(n_rows or 1), 1)[selected_indices], 1
    )
    standardised = Scatter(
        n_rows,
        np.zeros(len(fit_indices)),
        scatter_matrix[np.ix_(fit_indices, fit_indices)] / np.outer(scales, scales),
    )
    coefficients = np.zeros(target_idx)
    coefficients[selected_indices] = learner.coefficients(standardised) / scales[:-1]
    intercept = Term(
        INTERCEPT, means[target_idx] - coefficients @ means[:target_idx], 1.0
    )
    model = LinearModel([*map(Term, candidates, coefficients, means), intercept])
    fill_values = dict(zip((spec.target, spec.weight), means[target_idx:].tolist()))
    return _FitResult(
        train_moments.rows,
        n_test,
        sorted(candidates[i] for i in selected_indices),
        model,
        fill_values,
    )


def holdout_stability(
    spark: SparkSession,
    source: str,
    output: str,
    spec: PanelSpec = PANEL,
    test_shares: Sequence[float] = (0.1, 0.2),
    seeds: Sequence[int] = (42, 43, 44, 45, 46),
    learner: LinearLearner = Ridge(),
) -> DataFrame:
    """Split, preprocess, select features, fit and score for each seed and test share, writing one row per run.

    `n_stable` counts the features selected by every seed at a given test share. All runs share two scans: the first
    aggregates moments by seed and hash bucket (delimited by the shares), and the second scores each run's test rows.
    """
    source_df = read_parquet(
        spark,
        source,
        required=[spec.row_id, spec.target, spec.weight],
        spread_by=spec.row_id,
    )
    candidates, shares, seeds = (
        candidate_features(source_df.columns, spec),
        sorted(set(test_shares)),
        sorted(set(seeds)),
    )
    columns = [*candidates, spec.target, spec.weight]
    splits = list(product(seeds, shares))
    df = select_columns(source_df, [spec.row_id, *columns])
    is_test = {
        (seed, share): held_out(share, seed, spec.row_id) for seed, share in splits
    }

    # For each seed, a row's bucket (`_band`) is the number of test shares that put it in the training set.
    n_buckets = len(shares) + 1
    bucket_exprs = [
        " + ".join(f"int(NOT {is_test[seed, share]})" for share in shares)
        for seed in seeds
    ]
    bucketed_df = df.selectExpr(
        "*", f"posexplode(array({', '.join(bucket_exprs)})) AS (_seed, _band)"
    )
    moments_by_group = grouped_moments(
        bucketed_df, columns, f"_seed * {n_buckets} + _band"
    )
    runs = []
    for seed, share in splits:
        seed_moments = {
            group % n_buckets: moments
            for group, moments in moments_by_group.items()
            if group // n_buckets == seeds.index(seed)
        }
        train_moments = merge_moments(
            (
                moments
                for bucket, moments in seed_moments.items()
                if bucket > shares.index(share)
            ),
            len(columns),
        )
        runs.append(
            _fit(
                train_moments,
                sum(moments.rows for moments in seed_moments.values())
                - train_moments.rows,
                candidates,
                spec,
                learner,
            )
        )

    test_df = df.selectExpr(
        "*", f"posexplode(array({', '.join(is_test.values())})) AS (_run, _test)"
    ).filter("_test")
    impute_exprs = {
        name: f"coalesce({finite_column(name)}, {constant_array((run.fills[name] for run in runs), 'double')}[_run])"
        for name in (spec.target, spec.weight)
    }
    scored_df = score_with_selected_model(
        with_columns(test_df, impute_exprs),
        [run.model for run in runs],
        candidates,
        "_run",
    )
    metrics = weighted_metrics(scored_df, ["_run"], spec).collect()
    scores_by_run = {
        row["_run"]: (row.weighted_mse, row.weighted_r2) for row in metrics
    }

    def count_stable_features(share: float) -> int:
        return len(
            set.intersection(
                *(
                    set(run.selected)
                    for split, run in zip(splits, runs)
                    if split[1] == share
                )
            )
        )

    report_rows = [
        (
            seed,
            share,
            run.n_train,
            run.n_test,
            run.selected,
            count_stable_features(share),
            *scores_by_run.get(run_idx, (None, None)),
        )
        for run_idx, ((seed, share), run) in enumerate(zip(splits, runs))
    ]
    return write_parquet(
        create_local_df(spark, report_rows, _REPORT_SCHEMA).coalesce(1), output
    )
