"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from hypothesis import settings as hypothesis_settings

from tonelake.session import build_session
from tonelake.storage.lake import Lake

pytest.register_assert_rewrite("tests.support")

# Disable deadlines: examples compete with the Spark JVM for resources, so timings are unreliable.
hypothesis_settings.register_profile("beside_spark", deadline=None)
hypothesis_settings.load_profile("beside_spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local Spark session far from UTC to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tonelake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the test data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake at a path that requires URI escaping."""
    return Lake(spark, str(tmp_path / "the lake"))
