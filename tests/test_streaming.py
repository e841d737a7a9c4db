"""Tests that streaming output matches batch SQL across micro-batches, restarts and replays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import START, make_edge_case_panel, write, write_market_tables
from tests.comparing import assert_same_rows, run_sql
from tickloom.functions.frames import select_columns
from tickloom.plans.merge import merge_arrivals, quarantine_table
from tickloom.plans.refresh import FeatureTable, refresh_features
from tickloom.queries import feed
from tickloom.queries.market import (
    IDENTIFIERS,
    PACKED_VALUES,
    panel,
    panel_path,
    saved_linear_models,
    table_path,
)
from tickloom.sources.schemas import MODEL_FORECASTS, PANEL_ARRIVALS
from tickloom.streaming import feeds, ingest, scoring, summaries

REJECTED_SQL = """
    SELECT DISTINCT arrival_id, 'missing ' || concat_ws(', ',
        if(row_id IS NULL, 'row_id', NULL), if(date_id IS NULL, 'date_id', NULL),
        if(time_id IS NULL, 'time_id', NULL), if(symbol_id IS NULL, 'symbol_id', NULL)) AS reason
    FROM panel_arrivals WHERE reason != 'missing '"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_market_tables(tmp_path_factory.mktemp("awkward"), rows=500)


@pytest.fixture
def deliver(spark, folder, tmp_path, monkeypatch) -> Callable:
    """Stream a table to a job as three files over two runs. The second micro-batch fails once, after writing."""
    batch_results = []

    def start_with_injected_failure(stream, process_batch, output, interval):
        def process_and_fail_once(batch_df, batch_id):
            batch_results.append(process_batch(batch_df, batch_id))
            if len(batch_results) == 2:
                raise InterruptedError

        return feeds.for_each_batch(stream, process_and_fail_once, output, interval)

    # The patched attribute must match the name under which each module imports `feeds.for_each_batch`.
    for module in (ingest, scoring, summaries):
        monkeypatch.setattr(module, "for_each_batch", start_with_injected_failure)

    def run_stream(table_name: str, schema: str, start_query: Callable) -> str:
        table = pq.read_table(table_path(folder, table_name))
        input_dir = tmp_path / "inbox"
        output = f"{tmp_path}/output"
        input_dir.mkdir()
        rows_per_file = table.num_rows // 3 + 1
        for parts in ((0, 1), (2,)):
            for part in parts:
                pq.write_table(
                    table.slice(part * rows_per_file, rows_per_file),
                    input_dir / f"{part}.parquet",
                )
            try:
                start_query(
                    feeds.read_feed(spark, str(input_dir), schema, files_per_batch=1),
                    output,
                ).awaitTermination()
            except StreamingQueryException as error:
                assert len(batch_results) == 2 and "InterruptedError" in str(error)
        assert len(batch_results) == 4
        return output

    return run_stream


def test_ingest(spark, folder, deliver):
    output = deliver("panel_arrivals", PANEL_ARRIVALS, ingest.start_ingest)
    actual_df = ingest.get_current_table(spark, output).read()
    packed_df = select_columns(
        actual_df,
        [*IDENTIFIERS, "arrival_id", "received_at", "remark"],
        **PACKED_VALUES,
    )
    assert_same_rows(packed_df, run_sql(feed.STREAM_INGEST_ARRIVALS_SQL, folder))
    quarantined_df = (
        quarantine_table(spark, output).read().select("arrival_id", "reason")
    )
    assert_same_rows(quarantined_df, run_sql(REJECTED_SQL, folder))


def test_daily_means(spark, folder, deliver):
    output = deliver("panel_arrivals", PANEL_ARRIVALS, summaries.start_daily_means)
    actual_df = spark.read.parquet(f"{output}/{summaries.DAILY_MEANS_TABLE}")
    assert_same_rows(actual_df, run_sql(feed.STREAM_TARGET_MEAN_BY_DATE_SQL, folder))


def test_series_features(spark, folder, deliver):
    output = deliver("panel_arrivals", PANEL_ARRIVALS, ingest.start_series_features)
    assert_same_rows(
        FeatureTable(spark, output).read(),
        run_sql(feed.STREAM_SERIES_FEATURES_SQL, folder),
    )


def test_predictions(spark, folder, deliver):
    models = saved_linear_models(spark, folder)
    output = deliver(
        "panel_arrivals",
        PANEL_ARRIVALS,
        lambda stream, path: scoring.start_scoring(stream, models, path),
    )
    actual_df = scoring.read_predictions(spark, output)
    assert_same_rows(actual_df, run_sql(feed.STREAM_SCORE_ARRIVALS_SQL, folder))


def test_model_scores(spark, folder, deliver):
    panel_df = panel(spark, folder)
    output = deliver(
        "model_forecasts",
        MODEL_FORECASTS,
        lambda stream, path: summaries.start_model_scores(stream, panel_df, path),
    )
    actual_df = spark.read.parquet(f"{output}/{summaries.MODEL_SCORES_TABLE}")
    assert_same_rows(actual_df, run_sql(feed.STREAM_MODEL_SCORES_SQL, folder))


@pytest.fixture
def deliveries(folder, tmp_path) -> list[str]:
    """Split the arrivals into two files and return their paths, repeating the first to simulate a replay."""
    table = pq.read_table(table_path(folder, "panel_arrivals"))
    paths = [f"{tmp_path}/{n}.parquet" for n in (0, 1, 0)]
    pq.write_table(table.slice(100), paths[0])
    pq.write_table(table.slice(0, 100), paths[1])
    return paths


def test_incremental_merge_is_idempotent(spark, folder, tmp_path, deliveries):
    for arrivals_path in deliveries:
        merged_df = merge_arrivals(
            spark, panel_path(folder), arrivals_path, f"{tmp_path}/output"
        )
    packed_df = select_columns(merged_df, [*IDENTIFIERS, "origin"], **PACKED_VALUES)
    assert_same_rows(packed_df, run_sql(feed.MERGE_ARRIVALS_SQL, folder))
    quarantined_df = (
        quarantine_table(spark, f"{tmp_path}/output")
        .read()
        .select("arrival_id", "reason")
    )
    assert_same_rows(quarantined_df, run_sql(REJECTED_SQL, folder))


def test_incremental_refresh_does_not_rewrite_files_on_replay(
    spark, folder, tmp_path, deliveries
):
    for arrivals_path in deliveries:
        files_before = set(tmp_path.glob("output/series_features/**/*.parquet"))
        refreshed_df = refresh_features(
            spark, panel_path(folder), arrivals_path, f"{tmp_path}/output"
        )
    assert files_before and files_before == set(
        tmp_path.glob("output/series_features/**/*.parquet")
    )
    assert_same_rows(refreshed_df, run_sql(feed.REFRESH_SERIES_FEATURES_SQL, folder))


def test_refresh_handles_historical_peaks_and_gaps_and_writes_only_changed_rows(
    spark, tmp_path
):
    # Symbol 1 peaks long before its corrected row, and symbol 2 resumes after a long date gap.
    pdf = make_edge_case_panel(300).assign(
        row_id=np.arange(300), symbol_id=np.repeat([1, 2], [250, 50])
    )
    pdf["date_id"] = np.concatenate([np.arange(250), np.arange(48), [900, 901]]).astype(
        "int32"
    )
    pdf.loc[3, "responder_6"] = 4.5
    arrivals = (
        pdf.loc[[247, 299]]
        .drop(columns="partition_id")
        .assign(responder_6=-1.5, remark="")
    )
    source_path = write(pdf[:-1], tmp_path / "market_panel.parquet")
    arrivals_path = write(
        arrivals.assign(arrival_id=[1, 2], received_at=START),
        tmp_path / "panel_arrivals.parquet",
    )
    refreshed_df = refresh_features(
        spark, source_path, arrivals_path, f"{tmp_path}/output"
    )
    assert_same_rows(
        refreshed_df, run_sql(feed.REFRESH_SERIES_FEATURES_SQL, str(tmp_path))
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("output/**/*.parquet")
        )
        == 299 + 4
    )
