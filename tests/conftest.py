"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from airtime.session import get_session
from tests.tables import write_edge_case_tables, write_tables

# The suite compiles thousands of short-lived query stages in one process.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "airtime-tests",
        {
            "spark.master": "local[8]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _data_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Extend the small dataset with ties, nulls, NaNs, malformed lines and one skewed account."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), small_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
