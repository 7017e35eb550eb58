from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dialframe import Warehouse, build_session
from tests.builders import LARGE_SCALE_SETTINGS, settings
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "dialframe-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Tune the JVM for the thousands of tiny jobs that the tests run.
            "spark.driver.extraJavaOptions": (
                "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -Djdk.lang.Process.launchMechanism=VFORK"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to expose expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield
