"""Shared fixtures for the Spark session, test datasets and temporary storage."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shopmart.session import start_session
from shopmart.sources.files import Location
from shopmart.sources.warehouse import Warehouse
from tests.awkward import generate_dirty_rows
from tests.support import settings, write_raw_tables

# Jobs on small inputs finish too quickly to benefit from the JVM's optimising compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = start_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Performance tests read the metrics of completed stages.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), generate_dirty_rows())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def landing(folder: Location) -> Location:
    (folder / "landing").make_folder()
    return folder / "landing"


@pytest.fixture
def warehouse(spark: SparkSession, folder: Location) -> Warehouse:
    return Warehouse(spark, folder / "warehouse")


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
