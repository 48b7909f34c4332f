"""Spark session and data fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civicmill.jobs.layout import OutputFolder
from civicmill.operators.joins import BROADCAST_LIMIT_SETTING
from civicmill.session import build_session, temporary_settings
from tests.odd_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def city_data(data_root: Path) -> str:
    """Return the path to a dataset of 10,000 requests with their lots and feed."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with data quality issues, ties and hot keys, and return their directory."""
    return write_dirty_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run the test twice: with broadcast joins enabled and with them disabled."""
    no_broadcast_settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(
        spark, no_broadcast_settings if request.param == "shuffled" else {}
    ):
        yield
