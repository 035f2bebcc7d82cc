import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spokehouse.session import build_session
from spokehouse.sources.filesystem import FileSystem
from spokehouse.sources.tables import Warehouse
from tests.samples import MessyData, write_dataset

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Disable the C2 JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that simulates large inputs: no auto-broadcast, no partition coalescing and small file splits.

    It also uses a time zone with daylight saving time, since results must not depend on the session time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.files.openCostInBytes", "1k")
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return MessyData(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("empty"), records={}, files={}, grants=[]
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes the next write to a table fail after its files are staged but before commit."""
    original_rename = FileSystem.rename
    tables_to_fail = []

    def rename_or_fail(self, source, target):
        if tables_to_fail and tables_to_fail[0] in target:
            raise RuntimeError(f"stopped before publishing {tables_to_fail.pop()}")
        original_rename(self, source, target)

    monkeypatch.setattr(FileSystem, "rename", rename_or_fail)
    return tables_to_fail.append
