"""Shared pytest fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import materialize
from tallyhouse.session import build_session
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with daylight saving, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sharded_spark(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast and partition coalescing disabled, so small tables run like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def stored_sizes(monkeypatch: pytest.MonkeyPatch) -> Callable[[ModuleType], list[int]]:
    """Return a function that patches a module's ``materialize`` to record each result's row count in a list."""

    def spy_on_materialize(module: ModuleType) -> list[int]:
        row_counts = []

        def materialize_and_count(df: DataFrame) -> DataFrame:
            materialized_df = materialize(df)
            row_counts.append(materialized_df.count())
            return materialized_df

        monkeypatch.setattr(module, "materialize", materialize_and_count)
        return row_counts

    return spy_on_materialize
