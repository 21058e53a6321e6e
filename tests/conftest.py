"""Shared Spark session and sample table fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hazemill.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from tests.tables import make_dirty_copy


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with DST; results must not depend on the zone."""
    session = build_session(
        "hazemill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def rough_tables(small_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the small tables in random row order, adding nulls, infinities and redelivered messages."""
    return make_dirty_copy(small_tables, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(settings: Callable[[dict[str, str]], None]) -> None:
    """Lower the limits so a few hundred rows trigger the plans for very large groups and lookups."""
    settings({MAX_GROUP_ROWS: "40", MAX_BROADCAST_BYTES: "0"})


@pytest.fixture(params=["roomy", "tight"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default limits and once with tight ones."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")
