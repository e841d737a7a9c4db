"""Streaming model inference on the arrivals feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.expressions import quote
from tickloom.functions.frames import cached, last_rows
from tickloom.models.linear import LinearModel, explode_predictions, with_predictions
from tickloom.operators.arrivals import ARRIVAL_ID, valid_arrivals
from tickloom.operators.forecasts import MODEL
from tickloom.operators.metrics import PREDICTION
from tickloom.sources import files
from tickloom.sources.ranges import id_range_predicate
from tickloom.sources.tables import read_parquet, overwrite_partitions
from tickloom.spec import PANEL, PanelSpec
from tickloom.streaming.feeds import for_each_batch

PREDICTIONS_TABLE = "predictions"


def read_predictions(
    spark: SparkSession, output: str, spec: PanelSpec = PANEL
) -> DataFrame:
    """Read the predictions written by `start_scoring` under `output`."""
    schema = f"{ARRIVAL_ID} bigint, {MODEL} string, {quote(spec.row_id)} bigint, {PREDICTION} double"
    return read_parquet(spark, f"{output}/{PREDICTIONS_TABLE}", schema).drop("batch")


def _filter_unscored(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Drop records already written by an earlier batch. Parquet statistics prune files outside the ID ranges."""
    spark = df.sparkSession
    if not files.exists(spark, table_path):
        return df
    existing_df = read_parquet(spark, table_path, f"{ARRIVAL_ID} bigint, batch bigint")
    already_scored_df = existing_df.filter(
        f"batch < {batch_id} AND {id_range_predicate(df, ARRIVAL_ID)}"
    )
    return df.join(already_scored_df, ARRIVAL_ID, "left_anti")


def start_scoring(
    arrivals: DataFrame,
    models: Mapping[str, LinearModel],
    output: str,
    spec: PanelSpec = PANEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every model's prediction for each valid record to the `predictions` table, exactly once.

    Each batch writes one partition, which is overwritten on replay. Duplicates can arrive arbitrarily late, so
    records are deduplicated against the output table; a state store would have to retain every ID forever.
    """
    table_path = f"{output}/{PREDICTIONS_TABLE}"
    feature_columns = spec.features(arrivals.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Score before deduplicating, to shuffle a few prediction columns instead of all the features.
        scored_df = with_predictions(
            valid_arrivals(batch_df, spec),
            models,
            feature_columns,
            [ARRIVAL_ID, spec.row_id],
        )
        with cached(
            last_rows(scored_df, [ARRIVAL_ID], [spec.row_id])
        ) as deduplicated_df:
            new_predictions_df = explode_predictions(
                _filter_unscored(deduplicated_df, table_path, batch_id), list(models)
            )
            overwrite_partitions(
                new_predictions_df.selectExpr("*", f"{batch_id}L AS batch"),
                table_path,
                "batch",
            )

    return for_each_batch(arrivals, process_batch, output, interval)
