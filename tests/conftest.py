"""Shared fixtures: the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderlake import Layout
from orderlake.session import build_session
from orderlake.workspace import SHARED_FOLDER_SETTING, scratch_layout
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone with daylight saving, to expose zone-dependent results."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "orderlake tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
            SHARED_FOLDER_SETTING: f"{scratch_dir}/shared",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def layout(spark: SparkSession) -> Layout:
    return scratch_layout(spark, "test")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-data plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
