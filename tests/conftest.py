"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallywatch import Settings
from tallywatch.operators.staging import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tallywatch.session import session_builder
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = (
        session_builder("tallywatch tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Create a session whose low thresholds trigger large-table plans on a few hundred rows."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, "20")
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request) -> SparkSession:
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write(tmp_path_factory.mktemp("awkward"), made_up.awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in made_up.awkward_tables().items()
    }
    return made_up.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def settings(tmp_path) -> Settings:
    """Return default settings with a per-test output directory and no retry delay."""
    return Settings(output_dir=str(tmp_path / "output"), retry_delay_seconds=0)


def _sample_dir(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(root) / name)
