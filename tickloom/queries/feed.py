"""Batch and streaming queries over the feed of new and corrected rows.

Each streaming query processes all available input, then stops and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.frames import select_columns
from tickloom.plans import merge
from tickloom.plans.refresh import FeatureTable, refresh_features
from tickloom.queries import duckdb_sql as sql
from tickloom.queries.features import STANDARD_SUFFIXES
from tickloom.queries.market import (
    IDENTIFIERS,
    PACKED_VALUES,
    TARGET,
    panel,
    panel_path,
    saved_linear_models,
    table_path,
)
from tickloom.queries.scoring import WEIGHTED_METRICS_SQL
from tickloom.sources.schemas import MODEL_FORECASTS, PANEL_ARRIVALS
from tickloom.sources.scratch import scratch_path
from tickloom.sources.tables import read_parquet
from tickloom.streaming import ingest, scoring, summaries
from tickloom.streaming.feeds import read_feed


def _read_arrival_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_feed(spark, table_path(sf_dir, "panel_arrivals"), PANEL_ARRIVALS)


def merge_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected rows into the panel, and return the result with each row's origin."""
    arrivals_path = table_path(sf_dir, "panel_arrivals")
    merged_df = merge.merge_arrivals(
        spark, panel_path(sf_dir), arrivals_path, scratch_path(spark, "merged")
    )
    return select_columns(merged_df, IDENTIFIERS, **PACKED_VALUES, origin="origin")


MERGE_ARRIVALS_SQL = f"SELECT {sql.IDS}, {sql.PACKED}, origin FROM {sql.MERGED_PANEL}"


def refresh_series_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the target's stored time-series features from the feed and return them."""
    arrivals_path = table_path(sf_dir, "panel_arrivals")
    return refresh_features(
        spark, panel_path(sf_dir), arrivals_path, scratch_path(spark, "refreshed")
    )


REFRESH_SERIES_FEATURES_SQL = sql.series_columns(
    STANDARD_SUFFIXES, [TARGET], sql.MERGED_PANEL
)


def stream_ingest_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the arrival stream, quarantine invalid messages, and return the latest version of each row."""
    output_dir = scratch_path(spark, "ingest")
    ingest.start_ingest(
        _read_arrival_stream(spark, sf_dir), output_dir
    ).awaitTermination()
    current_df = ingest.get_current_table(spark, output_dir).read()
    return select_columns(
        current_df,
        [*IDENTIFIERS, "arrival_id", "received_at"],
        **PACKED_VALUES,
        remark="remark",
    )


STREAM_INGEST_ARRIVALS_SQL = f"""
    SELECT {sql.IDS}, arrival_id, received_at, {sql.PACKED}, remark FROM {sql.LATEST_ARRIVALS}"""


def stream_target_mean_by_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the mean target per date from the stream of new and corrected rows."""
    output_dir = scratch_path(spark, "daily-means")
    summaries.start_daily_means(
        _read_arrival_stream(spark, sf_dir), output_dir
    ).awaitTermination()
    return read_parquet(spark, f"{output_dir}/{summaries.DAILY_MEANS_TABLE}")


STREAM_TARGET_MEAN_BY_DATE_SQL = f"""
    SELECT date_id, count(*) AS n_rows, count(responder_6) AS n_present, avg(responder_6) AS mean_target
    FROM {sql.LATEST_ARRIVALS} GROUP BY date_id"""


def stream_series_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the target's time-series features over the rows in the arrival stream."""
    output_dir = scratch_path(spark, "series-features")
    ingest.start_series_features(
        _read_arrival_stream(spark, sf_dir), output_dir
    ).awaitTermination()
    return FeatureTable(spark, output_dir).read()


STREAM_SERIES_FEATURES_SQL = sql.series_columns(
    STANDARD_SUFFIXES, [TARGET], sql.LATEST_ARRIVALS
)


def stream_score_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming message with every saved linear model and append the predictions."""
    output_dir = scratch_path(spark, "scored-arrivals")
    scoring.start_scoring(
        _read_arrival_stream(spark, sf_dir),
        saved_linear_models(spark, sf_dir),
        output_dir,
    ).awaitTermination()
    return scoring.read_predictions(spark, output_dir)


STREAM_SCORE_ARRIVALS_SQL = sql.linear_predictions(
    f"(SELECT DISTINCT ON (arrival_id) * FROM {sql.ACCEPTED_ARRIVALS})",
    "arrival_id, row_id",
)


def stream_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each model's weighted MSE and zero-mean R2 from the forecast stream."""
    output_dir = scratch_path(spark, "model-scores")
    forecast_stream = read_feed(
        spark, table_path(sf_dir, "model_forecasts"), MODEL_FORECASTS
    )
    actuals_df = panel(spark, sf_dir, "row_id", "date_id", TARGET, "weight")
    summaries.start_model_scores(
        forecast_stream, actuals_df, output_dir
    ).awaitTermination()
    return read_parquet(spark, f"{output_dir}/{summaries.MODEL_SCORES_TABLE}")


STREAM_MODEL_SCORES_SQL = f"SELECT model_name, n_scored, weighted_mse, zero_mean_r2 FROM ({WEIGHTED_METRICS_SQL})"
