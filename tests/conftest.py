"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tillstream.session import (
    BROADCAST_BYTES,
    REPLAY_BATCH_BYTES,
    SLICE_ROWS,
    TABLE_SUBFOLDERS,
    overridden,
)
from tillstream.streaming.launch import StreamSettings

# Low thresholds let a few hundred rows exercise code paths that normally require very large inputs.
TINY_LIMITS = {
    BROADCAST_BYTES.key: "0",
    SLICE_ROWS.key: "8",
    REPLAY_BATCH_BYTES.key: "1",
    TABLE_SUBFOLDERS.key: "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Marquesas")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture
def tiny_limits(spark):
    with overridden(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample dataset with default settings, or the edge-case dataset with small batches and no broadcasts."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"), drain=True, state_partitions=2)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
