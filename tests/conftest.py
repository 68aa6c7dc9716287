"""Shared fixtures for the Spark session and sample data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rimewatch.session import build_session
from rimewatch.sources.folders import Folder
from tests.support import rough_tables, small_tables
from tests.support.builders import RULES, table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a non-UTC time zone to catch time-zone-dependent results."""
    session = build_session(
        "rimewatch-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables containing edge-case rows."""
    output_dir = tmp_path_factory.mktemp("rough_tables")
    rough_tables.write_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(scope="session")
def small_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of tables small enough to compute expected results by hand."""
    output_dir = tmp_path_factory.mktemp("small_tables")
    small_tables.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module", params=["data_dir", "rough_dir"])
def tables_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    """Return an empty temporary folder for the current test."""
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def rules(spark: SparkSession) -> DataFrame:
    """Return the measurement rules for rows created by ``builders``."""
    return table(spark, "measurement_rules", RULES)
