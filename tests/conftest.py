from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creditproof.operators import joins, ranges, ranking
from creditproof.session import build_session
from tests.tables import awkward_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset of about 18,000 snapshots."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to the dataset of about 180,000 snapshots, which has enough defaults to train loss models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, NaNs, ties, duplicates and skewed keys, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every table and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_tables(), ())
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins to simulate production tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def without_coalescing(spark: SparkSession) -> Iterator[None]:
    """Use 64 shuffle partitions with AQE coalescing disabled, so tests can see the row distribution across tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.fixture(scope="session", autouse=True)
def small_ranges() -> Iterator[None]:
    """Lower the minimum range size so small test tables are split into many ranges, like large tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranges, "MIN_RANGE_ROWS", 10)
        yield


@pytest.fixture
def small_sorts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force every range to exceed the row limit for a single-task sort."""
    monkeypatch.setattr(ranking, "_MOST_ROWS_PER_SORT", 0)
