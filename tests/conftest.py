"""Shared fixtures: a local Spark session and the test data directories."""

from __future__ import annotations

import os

import pytest

from starcast.session import build_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starcast-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.awkward_tables())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
