"""Incremental aggregates that remain correct when corrections replace earlier records.

Subtracting old versions from running sums would accumulate floating-point error and would not be idempotent.
Instead, the latest version of each row is stored along with partial sums per bucket of consecutive IDs. Each
batch recomputes only the affected buckets, and the final result is aggregated across all buckets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.expressions import quote, quote_all
from tickloom.functions.frames import aggregate, select_columns, with_columns
from tickloom.operators.arrivals import ARRIVAL_VERSION, get_latest_records
from tickloom.operators.forecasts import (
    FORECAST_VERSION,
    MODEL,
    latest_forecasts,
    with_outcomes,
)
from tickloom.operators.metrics import error_sums
from tickloom.sources.keyed import KeyedTable
from tickloom.sources.ranges import id_bucket_expr, id_range_predicate
from tickloom.sources.tables import write_parquet
from tickloom.spec import PANEL, PanelSpec
from tickloom.streaming.feeds import for_each_batch

DAILY_MEANS_TABLE = "daily_means"
MODEL_SCORES_TABLE = "model_scores"

_GROUP_KEY_COLUMN = "cell"


class _IncrementalAggregateTable:
    """A table of current rows with a companion table of `partial_sums` per ID bucket."""

    def __init__(
        self, rows: KeyedTable, partial_sums: Callable[[DataFrame], DataFrame]
    ):
        self._rows = rows
        self._partial_sums = partial_sums
        self._sums = KeyedTable(rows.spark, f"{rows.path}_sums", [_GROUP_KEY_COLUMN])

    def apply(self, updates_df: DataFrame) -> DataFrame:
        """Upsert the updates, recompute the affected buckets and return the partial sums of all buckets."""
        id_column = self._rows.key[0]
        self._rows.upsert(updates_df)
        affected_df = self._rows.read().filter(
            id_range_predicate(updates_df, id_column) if self._sums.exists else "true"
        )
        sums_df = self._partial_sums(
            with_columns(affected_df, {_GROUP_KEY_COLUMN: id_bucket_expr(id_column)})
        )
        self._sums.upsert(
            aggregate(
                sums_df,
                [_GROUP_KEY_COLUMN],
                sums=f"collect_list(struct({quote_all(sums_df.columns)}))",
            )
        )
        return self._sums.read().selectExpr("inline(sums)")


def start_daily_means(
    arrivals: DataFrame,
    output: str,
    spec: PanelSpec = PANEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the row count and mean target per date in the `daily_means` table."""
    target = quote(spec.target)

    def compute_partial_sums(rows: DataFrame) -> DataFrame:
        return aggregate(
            rows,
            [_GROUP_KEY_COLUMN, spec.date],
            n="count(1)",
            present=f"count({target})",
            total=f"sum({target})",
        )

    targets_table = KeyedTable(
        arrivals.sparkSession, f"{output}/targets", [spec.row_id], ARRIVAL_VERSION
    )
    aggregate_table = _IncrementalAggregateTable(targets_table, compute_partial_sums)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        means_df = aggregate(
            aggregate_table.apply(get_latest_records(batch_df, spec)),
            [spec.date],
            n_rows="sum(n)",
            n_present="sum(present)",
            mean_target="try_divide(sum(total), sum(present))",
        )
        write_parquet(means_df, f"{output}/{DAILY_MEANS_TABLE}")

    projected_df = select_columns(
        arrivals, [*spec.identifiers, spec.target, *ARRIVAL_VERSION]
    )
    return for_each_batch(projected_df, process_batch, output, interval)


def start_model_scores(
    forecasts: DataFrame,
    panel: DataFrame,
    output: str,
    spec: PanelSpec = PANEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each model's weighted MSE and zero-mean R2 against a static panel in the `model_scores` table."""
    forecasts_table = KeyedTable(
        forecasts.sparkSession,
        f"{output}/forecasts",
        [spec.row_id, MODEL],
        FORECAST_VERSION,
    )
    aggregate_table = _IncrementalAggregateTable(
        forecasts_table, lambda rows: error_sums(rows, [_GROUP_KEY_COLUMN, MODEL], spec)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pruned_panel_df = panel.filter(id_range_predicate(batch_df, spec.row_id))
        sums_df = aggregate_table.apply(
            with_outcomes(latest_forecasts(batch_df, spec), pruned_panel_df, spec)
        )
        scores_df = aggregate(
            sums_df.filter("n_scored > 0"),
            [MODEL],
            n_scored="sum(n_scored)",
            weighted_mse="try_divide(sum(squared_error), sum(weight_sum))",
            zero_mean_r2="1 - try_divide(sum(squared_error), sum(energy))",
        )
        write_parquet(scores_df, f"{output}/{MODEL_SCORES_TABLE}")

    return for_each_batch(forecasts, process_batch, output, interval)
