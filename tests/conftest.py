"""Shared pytest fixtures: the Spark session and common test data."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from tapeyard import MarketStore, build_session
from tapeyard.sources.files import Folder
from tests.snapshots import SkewedTableGenerator, write_snapshot
from tests.support import HUGE_INPUT_SETTINGS, ZONE

# Disable Hypothesis deadlines and shrinking, since each example runs Spark jobs that take seconds.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")


def pytest_configure():
    if not os.environ.get("TEST_DATA_DIR"):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark():
    """Create a session in a DST time zone that is neither UTC nor the store's. No result may depend on that zone."""
    config = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4, 2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    configure(HUGE_INPUT_SETTINGS)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def store(spark, tmp_path):
    return MarketStore(spark, tmp_path / "store", ZONE, buckets=3)


@pytest.fixture(scope="session")
def awkward_snapshot(spark, tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **SkewedTableGenerator().tables()
    )


@pytest.fixture(scope="session")
def empty_snapshot(spark, tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))
