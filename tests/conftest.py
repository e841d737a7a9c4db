"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tickloom.operators.blocks import BLOCK_ROWS_SETTING
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session(
        "local[*]", conf | {"spark.local.dir": str(tmp_path_factory.mktemp("spark"))}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_market() -> str:
    """Path to the market tables with 700 panel rows."""
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def market() -> str:
    """Path to the market tables with 7,000 panel rows, enough for models to learn the signal."""
    return data_folder("sf0.01")


@pytest.fixture
def small_blocks(spark: SparkSession) -> Iterator[None]:
    """Split series into blocks of a few dozen rows so that small tables exercise the large-table code path."""
    spark.conf.set(BLOCK_ROWS_SETTING, "40")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture(params=["whole series", "cut series"])
def any_blocks(request: pytest.FixtureRequest) -> None:
    if request.param == "cut series":
        request.getfixturevalue("small_blocks")
