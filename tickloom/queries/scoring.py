"""Queries that score the panel with saved models and evaluate logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.linear import explode_predictions, with_predictions
from tickloom.operators import metrics
from tickloom.operators.forecasts import MODEL, blend, latest_forecasts, with_outcomes
from tickloom.operators.quantiles import quantile_edges
from tickloom.queries import duckdb_sql as sql
from tickloom.queries.market import (
    TARGET,
    read_forecasts,
    panel,
    saved_linear_models,
    read_repartitioned_panel,
)
from tickloom.sources.schemas import FEATURES
from tickloom.sources.scratch import scratch_path
from tickloom.sources.tables import write_csv


def _read_forecasts_with_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    actuals_df = panel(spark, sf_dir, "row_id", "date_id", TARGET, "weight")
    return with_outcomes(latest_forecasts(read_forecasts(spark, sf_dir)), actuals_df)


def score_saved_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each row with every saved linear model, write the predictions to CSV, and return them."""
    models = saved_linear_models(spark, sf_dir)
    scored_df = with_predictions(
        read_repartitioned_panel(spark, sf_dir), models, FEATURES, ["row_id"]
    )
    predictions_df = explode_predictions(scored_df, list(models)).select(
        MODEL, "row_id", "prediction"
    )
    write_csv(predictions_df, scratch_path(spark, "predictions"))
    return predictions_df


SCORE_SAVED_MODELS_SQL = sql.linear_predictions(sql.PANEL, "row_id")


def weighted_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's weighted MSE, weighted R2 and zero-mean R2 over its latest forecasts."""
    return metrics.weighted_metrics(
        _read_forecasts_with_outcomes(spark, sf_dir), [MODEL]
    )


WEIGHTED_METRICS_SQL = f"""
    SELECT model_name, count(*) AS n_scored, sum(w) AS weight_sum,
           sum(w * (y - p) ** 2) / nullif(sum(w), 0) AS weighted_mse,
           if(count(DISTINCT y) FILTER (WHERE w != 0) > 1, 1 - sum(w * (y - p) ** 2) / sum(w * (y - m) ** 2), NULL)
               AS weighted_r2,
           1 - sum(w * (y - p) ** 2) / nullif(sum(w * y * y), 0) AS zero_mean_r2
    FROM (SELECT *, sum(w * y) OVER model / sum(w) OVER model AS m
          FROM {sql.SCORED_FORECASTS} WINDOW model AS (PARTITION BY model_name))
    GROUP BY model_name"""


def daily_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's daily and cumulative zero-mean R2."""
    return metrics.daily_scores(_read_forecasts_with_outcomes(spark, sf_dir), [MODEL])


DAILY_MODEL_SCORES_SQL = f"""
    SELECT model_name, date_id, count(*) AS n_scored, 1 - sum(w * (y - p) ** 2) / nullif(sum(w * y * y), 0) AS daily_r2,
           1 - sum(sum(w * (y - p) ** 2)) OVER so_far / nullif(sum(sum(w * y * y)) OVER so_far, 0) AS running_r2
    FROM {sql.SCORED_FORECASTS} GROUP BY model_name, date_id
    WINDOW so_far AS (PARTITION BY model_name ORDER BY date_id)"""


def error_by_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each model's weighted squared error and zero-mean R2 loss by panel weight decile."""
    decile_edges = quantile_edges(panel(spark, sf_dir, "weight"), "weight", 10)
    return metrics.error_by_weight(
        _read_forecasts_with_outcomes(spark, sf_dir), decile_edges, [MODEL]
    )


ERROR_BY_WEIGHT_SQL = f"""
    SELECT model_name, weight_band, count(*) AS n_scored, sum(w * (y - p) ** 2) AS squared_error,
           squared_error / nullif(sum(squared_error) OVER model, 0) AS error_share,
           squared_error / nullif(sum(sum(w * y * y)) OVER model, 0) AS lost_r2
    FROM (SELECT *, {sql.bin_index("w")} AS weight_band FROM {sql.SCORED_FORECASTS}, {sql.edges("weight", 10)})
    GROUP BY model_name, weight_band WINDOW model AS (PARTITION BY model_name)"""


def blend_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average the latest forecasts across models for each row."""
    return blend(read_forecasts(spark, sf_dir))


BLEND_FORECASTS_SQL = f"""
    SELECT row_id, count(p) AS n_models, avg(p) AS blended FROM {sql.LATEST_FORECASTS} GROUP BY row_id"""
