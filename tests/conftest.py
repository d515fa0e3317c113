"""Shared fixtures: the Spark session, sample tables and a warehouse of deliberately messy data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from covermill.jobs import all_jobs
from covermill.session import build_session
from tests.builders import write_tables
from tests.messy import make_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Hundreds of small queries would otherwise fill the heap with their plans.
        "spark.sql.ui.retainedExecutions": "5",
    }
    # Retry each failed task once, to mimic task retries on a cluster.
    session = build_session("covermill tests", "local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config values for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[str, str], None]) -> None:
    """Disable auto-broadcast so jobs use the large-table code path: shuffle and salted joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture
def warehouse(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Write the given rows as tables in a new directory. All other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def run(spark: SparkSession, warehouse: Callable[..., str]) -> Callable[..., DataFrame]:
    """Run the named job on the given rows."""
    return lambda name, **tables: all_jobs()[name](spark, warehouse(**tables))


@pytest.fixture
def output_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("output"))
