"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from rentmart.session import get_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_source_tables

JVM_OPTIONS = "-XX:+UseParallelGC -Xms1500m -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"

SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with daylight saving time to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Keep full paths in query plans so that tests can tell scans apart.
    "spark.sql.maxMetadataStringLength": "1000",
    # The remaining settings only speed up the many small jobs in a test run.
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


@pytest.fixture(scope="session")
def spark():
    session = get_session("rentmart tests", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Return a session with automatic broadcasts disabled, so that every join uses the large-table code path."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def spark_without_small_tables(spark):
    """Return a session with broadcasts enabled but a threshold too low for any table to qualify."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
