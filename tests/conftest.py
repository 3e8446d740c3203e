"""Shared fixtures: the Spark session and the input data directories for query tests."""

import os
import time
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratelake.session import build_session
from ratelake.sources.catalog import TableName
from ratelake.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A session whose time zone has a half-hour offset and DST, which must not affect results."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small edge-case tables with ties, nulls and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """The input directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """An empty data lake."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def name() -> TableName:
    """A table name in a database that does not exist yet."""
    return TableName(f"test_{uuid.uuid4().hex}", "fact_rates")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[object]:
    """A function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
