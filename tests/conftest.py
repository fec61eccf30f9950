"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from harvestlens.session import build_session
from tests.helpers import TINY_LIMITS, configured, write_tables
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # A zone with DST gaps at midnight exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            # Reduce compilation and allocation overhead, which dominates on small inputs.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory: pytest.TempPathFactory, sample_dir: str) -> str:
    """Create a data directory of the sample tables with edge-case rows appended."""
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist() + rows
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
