"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from wattmill.core.session import get_session, overridden

# Simulate large data on a cluster: no automatic broadcast joins or shuffle partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the session time zone."""
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Fail on codegen errors instead of silently falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force the execution paths used for large datasets."""
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small", "at_scale"])
def either_scale(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run the test with both the default and the large-scale configuration."""
    with overridden(spark, request.param):
        yield


@pytest.fixture(scope="session")
def ordinary() -> str:
    """Return the path to a small, realistic dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def plentiful() -> str:
    """Return the path to a dataset large enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset and return its path."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))
