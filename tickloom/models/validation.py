"""Out-of-sample validation of linear models. Each method fits all of its models in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from tickloom.functions.expressions import has_value, quote
from tickloom.functions.frames import create_local_df
from tickloom.models.linear import LinearLearner, Ridge, score_with_selected_model
from tickloom.models.training import TrainingSet
from tickloom.operators.moments import Moments, grouped_moments, table_moments
from tickloom.operators.splits import FOLD, get_train_test, with_folds
from tickloom.session import run_concurrently
from tickloom.spec import PANEL, PanelSpec


def out_of_fold_predictions(
    df: DataFrame,
    inputs: Sequence[str],
    learner: LinearLearner = Ridge(),
    spec: PanelSpec = PANEL,
    n_folds: int = 5,
) -> DataFrame:
    """Add each row's `fold` and the `prediction` of the model fitted on the other folds, if they have rows."""
    training = TrainingSet(df, inputs, spec, folds=n_folds)
    models = [
        (
            training.fit_linear(learner, held_out=fold)
            if training.moments(fold).rows
            else None
        )
        for fold in range(n_folds)
    ]
    return score_with_selected_model(
        with_folds(df, n_folds, row_id=spec.row_id), models, inputs, FOLD
    )


def walk_forward(
    df: DataFrame,
    inputs: Sequence[str],
    learner: LinearLearner = Ridge(),
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Test on each period after training on all earlier ones, with and without sample weights.

    Uses all rows with a target and a positive weight; their period must not be null. Missing values are imputed
    with the unweighted training mean.
    """
    valid_df = df.filter(
        f"{has_value(spec.target)} AND {has_value(spec.weight)} AND {quote(spec.weight)} > 0"
    )
    if not valid_df.filter(f"{quote(spec.period)} IS NULL").isEmpty():
        raise ValueError(f"some rows have no {spec.period}")
    compute_moments = partial(
        grouped_moments, valid_df, [*inputs, spec.target], quote(spec.period)
    )
    unweighted, weighted = run_concurrently(
        df.sparkSession, compute_moments, partial(compute_moments, quote(spec.weight))
    )
    results = []
    for period, unweighted_train, weighted_train in zip(
        list(unweighted)[1:],
        accumulate(unweighted.values(), Moments.merge),
        accumulate(weighted.values(), Moments.merge),
    ):
        for is_weighted, train in ((False, unweighted_train), (True, weighted_train)):
            errors = learner.solve(train, inputs, unweighted_train.means()).errors(
                weighted[period]
            )
            results.append(
                (
                    period,
                    is_weighted,
                    train.rows,
                    weighted[period].rows,
                    errors.mse,
                    errors.zero_mean_r2,
                )
            )
    return create_local_df(
        df.sparkSession,
        results,
        f"{quote(spec.period)} int, weighted boolean, n_train bigint, n_test bigint, "
        "weighted_mse double, zero_mean_r2 double",
    )


def compare_input_sets(
    df: DataFrame,
    input_sets: Mapping[str, Sequence[str]],
    learner: LinearLearner = Ridge(),
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Fit a model per named feature set on the train split and return its weighted zero-mean R2 on the test split."""
    inputs = list(
        dict.fromkeys(name for names in input_sets.values() for name in names)
    )
    columns = [*inputs, spec.target]
    train_df, test_df = get_train_test(df.filter(has_value(spec.target)))
    train_moments, test_moments = run_concurrently(
        df.sparkSession,
        lambda: table_moments(train_df, columns),
        lambda: table_moments(
            test_df.filter(has_value(spec.weight)), columns, quote(spec.weight)
        ),
    )

    def score(names: Sequence[str]) -> float | None:
        indices = [columns.index(name) for name in [*names, spec.target]]
        model = learner.solve(train_moments.select(indices), names)
        return (
            model.errors(test_moments.select(indices)).zero_mean_r2
            if train_moments.rows
            else None
        )

    return create_local_df(
        df.sparkSession,
        [
            (set_name, len(names), test_moments.rows, score(names))
            for set_name, names in input_sets.items()
        ],
        "feature_set string, n_inputs int, n_scored bigint, zero_mean_r2 double",
    )
