"""Shared Spark session and corpus fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tallywatch.llm.runtime import BLOCK_BYTES_CONF
from tallywatch.operators.staging import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from tests.llm import corpora


@pytest.fixture(scope="session")
def tight(spark) -> SparkSession:
    """Create a session whose thresholds split groups in a small corpus and disable broadcasts."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, "40")
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    session.conf.set(BLOCK_BYTES_CONF, "12000")
    return session


@pytest.fixture(params=["spark", "tight"])
def any_limits(request) -> SparkSession:
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return corpora.edge_case_texts()


@pytest.fixture
def no_documents(spark):
    return corpora.make_documents_df(spark, [])
