"""Fixtures for the shared Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from hourloom import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.builders import CLUSTER_LIKE_SETTINGS, session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The session time zone is deliberately unusual: no result may depend on it. Tasks get two attempts.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and partition coalescing so small data is planned like large data."""
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
