import os
from pathlib import Path

import pytest

from meterhouse import Warehouse
from meterhouse.session import build_session, session_settings
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a daylight saving time zone to expose any dependence on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def city() -> str:
    """Return the shared test data directory, which contains a year of trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with boundary values, nulls, duplicates and unusual names."""
    return samples.write_inputs(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    return samples.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["city", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the three input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "trip warehouse"))
