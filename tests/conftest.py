"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from wordkin.operators.lookup import BROADCAST_SETTING
from wordkin.runtime.session import create_session

TEST_SETTINGS = {
    "spark.master": "local[4]",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_session(TEST_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Create a session without auto-broadcast or AQE coalescing, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Create a session whose broadcast limit allows a few dozen rows at most."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 4000)
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def undefined_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("undefined")
    return odd_tables.write_tables(data_dir, **odd_tables.make_degenerate_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"))
