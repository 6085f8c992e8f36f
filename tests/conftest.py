"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelftrace.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST gap on 2026-03-08, which exposes any conversion of naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        # Reduce JIT overhead: compilation dominates the runtime of the suite's hundreds of small query plans.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("shelftrace tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path of the smallest sample catalog."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path of a sample catalog with enough products to measure estimation and model error."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables to a directory whose name contains glob and URI special characters."""
    return write_tables(
        tmp_path_factory.mktemp("tables") / "awk ward{1}", **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every table and return the directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))
