"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest

from roadtally.session import build_session, session_defaults
from roadtally.sources.stores import ParquetStore
from tests.awkward import write_edge_case_tables, write_out_of_range_topic
from tests.building import MANY_PARTITIONS_CONF, TopicFixture, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a half-hour UTC offset and DST, neither of which should affect results.

    It starts in an empty directory so that its Python workers cannot import the package, as on a cluster.
    """
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("roadtally-tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark):
    """Use many shuffle partitions and disable automatic broadcast joins to simulate large tables."""
    with session_defaults(spark, {}, MANY_PARTITIONS_CONF):
        yield


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to three rows so that groups span multiple batches."""
    with session_defaults(
        spark, {}, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables that consist mostly of edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def wild_clocks_dir(tmp_path_factory):
    """Return a data directory whose topic has timestamps out of range for Python datetimes and databases."""
    return write_out_of_range_topic(tmp_path_factory.mktemp("wild_clocks"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request):
    """Run the test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(tmp_path):
    """Return an empty input topic."""
    return TopicFixture(tmp_path / "inbox")


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty Parquet store."""
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def checkpoints(tmp_path):
    """Return a temporary path for streaming checkpoints."""
    return str(tmp_path / "checkpoints")


@pytest.fixture
def out_dir(tmp_path):
    """Return a temporary path for job output."""
    return str(tmp_path / "out")
