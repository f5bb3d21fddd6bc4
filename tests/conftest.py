"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from creditloom.operators.joins import BROADCAST_THRESHOLD_SETTING
from creditloom.session import build_session, default_settings
from tests import awkward_tables

# Force small inputs through the large-table code paths: many partitions, multiple slices and no broadcast joins.
LARGE_TABLE_SETTINGS = {
    BROADCAST_THRESHOLD_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("creditloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def method_limit(spark: SparkSession) -> Iterator[Callable[[], str | None]]:
    """Temporarily unset the session's codegen method size limit and yield a function that reads it."""
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_value = spark.conf.get(conf_key)
    spark.conf.unset(conf_key)
    yield lambda: spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, original_value)


@pytest.fixture
def broadcast_buffer(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reads the current broadcast block size in bytes."""
    return (
        lambda: spark._jvm.org.apache.spark.SparkEnv.get()
        .conf()
        .getSizeAsBytes("spark.broadcast.blockSize", "4m")
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of sample tables with about 2,000 labelled applicants."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables to a temporary directory and return its path."""
    return awkward_tables.write(
        awkward_tables.build(), tmp_path_factory.mktemp("awkward")
    )
