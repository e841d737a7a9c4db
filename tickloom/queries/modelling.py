"""Model training, hyperparameter tuning and validation queries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import has_value
from tickloom.functions.frames import select_columns, create_local_df
from tickloom.models import validation
from tickloom.models.ensembles import BOOSTED_DEEP, BOOSTED_SHALLOW, RandomForest
from tickloom.models.search import BOOSTING_SPACE, bayesian_search
from tickloom.models.training import (
    Model,
    TrainingSet,
    load_model,
    predict_with_each,
    predict_with_mean,
    save_model,
)
from tickloom.operators.indicators import Lags
from tickloom.operators.series import add_series_features, output_names
from tickloom.operators.splits import (
    label_test_rows,
    latest_dates_predicate,
    random_split,
    get_train_test,
)
from tickloom.plans import forecast, reduce, stability, train
from tickloom.plans.compare import compare_feature_sets
from tickloom.plans.end_to_end import run_all
from tickloom.queries.market import (
    CANDIDATES,
    TARGET,
    panel,
    panel_path,
    read_repartitioned_panel,
    table_path,
)
from tickloom.session import run_concurrently
from tickloom.sources.schemas import FEATURES, RESPONDERS
from tickloom.sources.scratch import scratch_path


def _load_train_test(spark: SparkSession, sf_dir: str) -> tuple[TrainingSet, DataFrame]:
    """Return an 80/20 train/test split of the raw features, excluding rows with a missing target."""
    labelled_df = select_columns(
        read_repartitioned_panel(spark, sf_dir), ["row_id", *FEATURES, TARGET]
    ).filter(has_value(TARGET))
    train_df, test_df = get_train_test(random_split(labelled_df, 0.2))
    return TrainingSet(train_df, FEATURES), test_df


def _save_models(spark: SparkSession, models: Mapping[str, Model]) -> str:
    """Save each model under its name in a new scratch directory, and return the directory path."""
    models_dir = scratch_path(spark, "models")
    run_concurrently(
        spark,
        *(
            partial(save_model, spark, model, f"{models_dir}/{name}")
            for name, model in models.items()
        ),
    )
    return models_dir


def _save_and_reload(
    spark: SparkSession, models: Mapping[str, Model]
) -> dict[str, Model]:
    models_dir = _save_models(spark, models)
    return dict(
        zip(
            models,
            run_concurrently(
                spark,
                *(
                    partial(load_model, spark, f"{models_dir}/{name}")
                    for name in models
                ),
            ),
        )
    )


def ridge_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ridge models on the raw features for three alpha values, and return their coefficients."""
    training_set, _ = _load_train_test(spark, sf_dir)
    models = {
        ridge.alpha: training_set.fit_linear(ridge) for ridge in train.GRIDS["ridge"]
    }
    _save_models(spark, {f"ridge_{alpha}": model for alpha, model in models.items()})
    rows = [
        (alpha, term.name, term.coefficient)
        for alpha, model in models.items()
        for term in model.terms
    ]
    return create_local_df(spark, rows, "alpha double, term string, coefficient double")


def lasso_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit lasso models on the raw features for three alpha values, and return coefficients and objective values."""
    training_set, _ = _load_train_test(spark, sf_dir)
    models = {lasso: training_set.fit_linear(lasso) for lasso in train.GRIDS["lasso"]}
    _save_models(
        spark, {f"lasso_{lasso.alpha}": model for lasso, model in models.items()}
    )
    objectives = {
        lasso: lasso.objective(model, training_set.moments())
        for lasso, model in models.items()
    }
    rows = [
        (lasso.alpha, term.name, term.coefficient, objectives[lasso])
        for lasso, model in models.items()
        for term in model.terms
    ]
    return create_local_df(
        spark, rows, "alpha double, term string, coefficient double, objective double"
    )


def grid_search_cv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate the ridge and lasso alpha grids, refit and save the best models, and return all scores."""
    training_set, _ = _load_train_test(spark, sf_dir)
    tuning_results = training_set.tune(train.LINEAR_GRIDS)
    _save_models(spark, {name: result.model for name, result in tuning_results.items()})
    rows = [
        (name, learner.alpha, score, learner == result.best)
        for name, result in tuning_results.items()
        for learner, score in result.scores.items()
    ]
    return create_local_df(
        spark, rows, "model string, alpha double, cv_r2 double, is_best boolean"
    )


def random_forest_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a random forest, and return its holdout predictions."""
    training_set, test_df = _load_train_test(spark, sf_dir)
    with training_set:
        [forest] = training_set.fit([RandomForest()])
    [reloaded_model] = _save_and_reload(spark, {"random_forest": forest}).values()
    return reloaded_model.predict(test_df).select("row_id", TARGET, "prediction")


def boosted_tree_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a deep and a shallow boosted tree model, and return their holdout predictions."""
    learners = {"boosted_deep": BOOSTED_DEEP, "boosted_shallow": BOOSTED_SHALLOW}
    training_set, test_df = _load_train_test(spark, sf_dir)
    with training_set:
        models = dict(zip(learners, training_set.fit(list(learners.values()))))
    predictions_df = predict_with_each(
        test_df, _save_and_reload(spark, models), ["row_id", TARGET], "model"
    )
    return predictions_df.select("model", "row_id", TARGET, "prediction")


def feature_subset_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit three boosted models on disjoint feature subsets, and return per-model and mean holdout predictions."""
    feature_subsets = [FEATURES[offset::3] for offset in range(3)]
    training_set, test_df = _load_train_test(spark, sf_dir)
    with training_set:
        models = training_set.fit(
            [BOOSTED_DEEP] * len(feature_subsets), feature_subsets
        )
    _save_models(
        spark, {f"member_{index}": model for index, model in enumerate(models)}
    )
    return predict_with_mean(test_df, models).drop(*FEATURES)


def bayesian_parameter_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the trials of a Bayesian search over boosting hyperparameters.

    The best model is refitted on all rows and saved.
    """
    with TrainingSet(read_repartitioned_panel(spark, sf_dir), FEATURES) as training_set:
        trials = bayesian_search(training_set)
        best_trial = max(trials, key=lambda trial: trial.validation_r2)
        _save_models(
            spark, {"boosted_tuned": training_set.fit([best_trial.learner])[0]}
        )
    rows = [
        (
            trial_number,
            trial.batch,
            *(getattr(trial.learner, param.name) for param in BOOSTING_SPACE),
            trial.expected_r2,
            trial.validation_r2,
            trial is best_trial,
        )
        for trial_number, trial in enumerate(trials, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "trial int, batch int, rounds int, rate double, depth int, min_leaf_rows int, subsample double, "
        "expected_r2 double, validation_r2 double, is_best boolean",
    )


def out_of_fold_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the out-of-fold ridge prediction for each row."""
    predictions_df = validation.out_of_fold_predictions(
        read_repartitioned_panel(spark, sf_dir), FEATURES
    )
    return predictions_df.select("row_id", "fold", "prediction")


def walk_forward_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate ridge on each period using an expanding training window, with and without sample weights."""
    return validation.walk_forward(read_repartitioned_panel(spark, sf_dir), FEATURES)


def responder_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much lagged and same-row responders each contribute to the score on a time-based holdout."""
    panel_df = panel(spark, sf_dir)
    lags = [Lags(RESPONDERS)]
    feature_sets = {
        "raw": FEATURES,
        "raw_lags": [*FEATURES, *output_names(lags)],
        "raw_responders": CANDIDATES,
        "all": [*CANDIDATES, *output_names(lags)],
    }
    split_df = label_test_rows(
        add_series_features(panel_df, lags), latest_dates_predicate(panel_df)
    )
    return validation.compare_input_sets(split_df, feature_sets)


def holdout_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the selected features and ridge scores across five seeds, with 10% and 20% holdouts."""
    runs_df = stability.holdout_stability(
        spark, panel_path(sf_dir), scratch_path(spark, "stability")
    )
    return runs_df.selectExpr(
        "seed",
        "int(round(100 * test_share)) AS test_percent",
        "* EXCEPT (seed, test_share)",
    )


def forecast_new_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ridge on the panel and score the feed's new rows, using each series' history to compute their features."""
    arrivals_path = table_path(sf_dir, "panel_arrivals")
    return forecast.forecast_new_rows(
        spark, panel_path(sf_dir), arrivals_path, scratch_path(spark, "forecast")
    )


def feature_set_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate boosted models with the baseline, intermediate and final feature sets on a time-based holdout."""
    return compare_feature_sets(
        spark, panel_path(sf_dir), scratch_path(spark, "feature-sets")
    )


def export_test_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select features, fit and save the final boosted model, and return the exported test predictions."""
    output_dir = scratch_path(spark, "export")
    reduce.select_features(spark, panel_path(sf_dir), output_dir)
    return select_columns(
        train.export_predictions(spark, output_dir, output_dir),
        ["row_id", "prediction"],
    )


def model_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout scores for five tuned regressors on the selected features and on the principal components."""
    source_path = panel_path(sf_dir)
    output_dir = scratch_path(spark, "leaderboard")
    run_concurrently(
        spark,
        partial(reduce.select_features, spark, source_path, output_dir),
        partial(reduce.project_features, spark, source_path, output_dir),
    )
    return train.leaderboard(spark, output_dir, output_dir)


def run_all_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline from preprocessing to the leaderboard, and return the best model's test predictions."""
    return run_all(spark, panel_path(sf_dir), scratch_path(spark, "all-stages"))
