"""Shared pytest fixtures for Spark sessions and source data directories."""

import os
from pathlib import Path

import pytest

from haulhouse.session import build_session
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks once to mimic cluster behavior.
        "local[4,2]",
        {
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, for which the optimizing JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that mimics large-table plans by disabling auto broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def _get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small():
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large():
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
