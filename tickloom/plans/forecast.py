"""Forecast the feed's new rows with a model trained on the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import double_array, quote
from tickloom.functions.frames import select_columns, with_columns
from tickloom.models.linear import Ridge
from tickloom.models.training import Learner, TrainingSet, load_model, save_model
from tickloom.operators.blocks import with_positions
from tickloom.operators.exponential import Macd
from tickloom.operators.indicators import BollingerBands, Drawdown, Lags, Rsi
from tickloom.operators.metrics import PREDICTION
from tickloom.operators.series import SeriesFeature, add_series_features, output_names
from tickloom.plans.merge import merge_arrivals
from tickloom.session import (
    COMPILED_METHOD_BYTES,
    METHOD_LIMIT,
    run_concurrently,
    temporary_conf,
)
from tickloom.sources.schemas import PANEL_ARRIVALS
from tickloom.sources.tables import read_parquet, write_csv
from tickloom.spec import PANEL, PanelSpec

MODEL_FOLDER = "models/forecast"
FORECASTS_TABLE = "forecasts.csv"

_IS_NEW = "origin = 'inserted'"


def _past_only_features(responders: list[str], target: str) -> list[SeriesFeature]:
    """Return lags of all responders and indicators of all but the target. None leaks the current row's responders."""
    non_target_responders = [name for name in responders if name != target]
    return [
        Lags(responders),
        *(
            feature_cls(non_target_responders)
            for feature_cls in (Rsi, Macd, BollingerBands, Drawdown)
        ),
    ]


def forecast_new_rows(
    spark: SparkSession,
    source: str,
    arrivals: str,
    output: str,
    schema: str = PANEL_ARRIVALS,
    spec: PanelSpec = PANEL,
    learner: Learner = Ridge(),
) -> DataFrame:
    """Fit and save a model on the panel, merge the arrivals, and write forecasts for the inserted rows as CSV.

    Arrivals are never used for training. A new row's lags and indicators are computed from its series in the
    merged panel, including corrections, and `n_history` is the number of preceding rows in that series.
    """
    with temporary_conf(spark, METHOD_LIMIT, COMPILED_METHOD_BYTES):
        return _forecast(spark, source, arrivals, output, schema, spec, learner)


def _forecast(
    spark: SparkSession,
    source: str,
    arrivals: str,
    output: str,
    schema: str,
    spec: PanelSpec,
    learner: Learner,
) -> DataFrame:
    panel_df = read_parquet(spark, source, required=[*spec.identifiers, spec.target])
    raw_features = spec.features(panel_df.columns)
    responders = spec.responders(panel_df.columns)
    features = _past_only_features(responders, spec.target)

    def fit_and_save() -> None:
        input_df = select_columns(
            panel_df, [*spec.identifiers, *raw_features, *responders]
        )
        train_df = add_series_features(input_df, features, spec.series, spec.order)
        with TrainingSet(
            train_df, [*raw_features, *output_names(features)], spec, folds=1
        ) as training_set:
            save_model(
                spark, training_set.fit([learner])[0], f"{output}/{MODEL_FOLDER}"
            )

    _, merged_df = run_concurrently(
        spark,
        fit_and_save,
        lambda: merge_arrivals(spark, source, arrivals, output, schema, spec),
    )

    # Only the responders of existing rows are needed, so keep their raw features out of the shuffle.
    series_df = select_columns(
        merged_df,
        [*spec.identifiers, *responders],
        _new=f"IF({_IS_NEW}, {double_array(raw_features)}, NULL)",
    )
    inserted_df = add_series_features(
        series_df, features, spec.series, spec.order
    ).filter("_new IS NOT NULL")
    inference_df = with_columns(
        inserted_df, {name: f"_new[{i}]" for i, name in enumerate(raw_features)}
    )
    predictions_df = select_columns(
        load_model(spark, f"{output}/{MODEL_FOLDER}").predict(inference_df),
        [spec.row_id, PREDICTION],
    )

    ranked_df = with_positions(
        select_columns(merged_df, [*spec.identifiers, "origin"]),
        spec.series,
        spec.order,
    )
    metadata_df = ranked_df.filter(_IS_NEW).selectExpr(
        *map(quote, spec.identifiers), "position AS n_history"
    )
    return write_csv(
        metadata_df.join(predictions_df, spec.row_id), f"{output}/{FORECASTS_TABLE}"
    )
