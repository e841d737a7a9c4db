"""Test pipeline stages through the CLI: input validation, options and written outputs."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from tests.building import write
from tests.comparing import hash_fractions, mse, read_panel
from tickloom import cli
from tickloom.models.validation import walk_forward
from tickloom.plans.explore import explore
from tickloom.queries.market import panel_path, table_path
from tickloom.queries.preparation import stratified_split
from tickloom.sources.schemas import RESPONDERS
from tickloom.sources.tables import read_parquet


@pytest.mark.parametrize(
    "job", ["explore", "preprocess", "engineer", "encode", "select", "pca", "run-all"]
)
def test_job_reports_missing_input_columns(spark, tiny_market, tmp_path, job):
    with pytest.raises(ValueError, match="lacks the columns.*responder_6"):
        cli.main([job, table_path(tiny_market, "price_bars"), str(tmp_path)])


def test_prepare_applies_test_share_seed_and_weight_options(
    spark, tiny_market, tmp_path
):
    options = ["--test-share", "0.3", "--seed", "7", "--weight", "feature_01"]
    cli.main(["prepare", panel_path(tiny_market), str(tmp_path), *options])
    input_pdf = read_panel(tiny_market)
    output_pdf = pd.read_parquet(tmp_path / "training_set").sort_values("row_id")
    is_test = hash_fractions(input_pdf.row_id, 7) < 0.3
    assert (output_pdf.split == "test").tolist() == is_test.tolist()
    np.testing.assert_allclose(
        output_pdf.feature_01,
        input_pdf.feature_01.fillna(input_pdf.feature_01[~is_test].mean()),
    )


def test_preprocess_applies_test_share_seed_and_neighbours_options(
    spark, tiny_market, tmp_path
):
    options = ["--test-share", "0.5", "--seed", "7", "--neighbours", "1"]
    cli.main(["preprocess", panel_path(tiny_market), str(tmp_path), *options])
    train_pdf, test_pdf = (
        pd.read_parquet(tmp_path / f"{split}_preprocessed")
        for split in ("train", "test")
    )
    assert len(test_pdf) == 350 and hash_fractions(test_pdf.row_id, 7).mean() < 0.35

    responders = read_panel(tiny_market).set_index("row_id")[list(RESPONDERS)]
    imputed = pd.concat([train_pdf, test_pdf]).set_index("row_id")
    donors = responders.loc[sorted(train_pdf.row_id)]
    is_missing = responders.dropna(how="all").isna().stack()
    assert is_missing.any()
    for row_id, column in is_missing.index[is_missing]:
        nearest_id = (
            ((donors.dropna(subset=column) - responders.loc[row_id]) ** 2)
            .mean(axis=1)
            .idxmin()
        )
        assert imputed.loc[row_id, column] == pytest.approx(
            donors.loc[nearest_id, column], abs=1e-6
        )


def test_cli_runs_batch_and_streaming_jobs(spark, tiny_market, tmp_path):
    cli.main(
        [
            "explore",
            panel_path(tiny_market),
            f"{tmp_path}/report",
            "--target",
            "responder_3",
        ]
    )
    assert len(list(tmp_path.glob("report/*/_SUCCESS"))) == 9
    summary = pd.read_parquet(tmp_path / "report/summary")
    assert summary.target_mean[0] == pytest.approx(
        read_panel(tiny_market).responder_3.mean()
    )

    forecasts_path = table_path(tiny_market, "model_forecasts")
    cli.main(
        [
            "stream-model-scores",
            forecasts_path,
            f"{tmp_path}/scores",
            "--panel",
            panel_path(tiny_market),
        ]
    )
    assert len(pd.read_parquet(tmp_path / "scores/model_scores")) > 1
