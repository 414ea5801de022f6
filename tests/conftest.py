"""Shared Spark session and test data fixtures."""

import os
import time
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfledger.operators.skew import SLICE_ROWS_CONF_KEY
from shelfledger.session import LOCAL_DISK_SETTINGS, build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps use the process time zone. Results must not depend on the session time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        **LOCAL_DISK_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "4g",
        # The suite has many small tests, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that any key with more than a few rows is treated as a hot key."""
    spark.conf.set(SLICE_ROWS_CONF_KEY, "7")
    yield
    spark.conf.unset(SLICE_ROWS_CONF_KEY)


@pytest.fixture
def default_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Use Spark's default streaming checkpoint settings, as on a cluster."""
    for name in LOCAL_DISK_SETTINGS:
        spark.conf.unset(name)
    yield
    for name, value in LOCAL_DISK_SETTINGS.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, seed=1)
    return str(data_dir)
