"""Shared fixtures for the Spark session, input tables and working directories."""

import os
from collections.abc import Iterator
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from aerostrata.jobs.warehouse import LayerNames
from aerostrata.session import build_session
from tests.rough_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run thousands of jobs too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Root directory of the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rough_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of the smallest sample tables with added nulls, duplicates, ties and key skew."""
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(f"{data_root}/sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    """Directory of sample tables just large enough to evaluate the fitted models."""
    return f"{data_root}/sf0.01"


@pytest.fixture
def layer_names() -> LayerNames:
    """Unique layer namespaces for test isolation."""
    suffix = uuid4().hex[:8]
    return LayerNames(
        *(f"{layer}_{suffix}" for layer in ("silver", "staging", "gold", "cards"))
    )
