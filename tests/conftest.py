"""Shared fixtures: the Spark session and test data directories."""

import os

import pytest

from tests.rough_market import write_dirty_market_data
from tests.settings import LARGE_INPUT_SETTINGS, settings
from tickloom.session import build_session
from tickloom.streaming import runner

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    """Spark session in a time zone with DST, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_market():
    """Path to the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_market():
    """Path to a sample dataset large enough for model training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def rough_market(tmp_path_factory):
    """Path to a small dirty dataset with ties, duplicates and invalid values in shuffled files."""
    return write_dirty_market_data(tmp_path_factory.mktemp("rough"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths: split groups into slices and disable broadcast joins."""
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def out(tmp_path):
    """Temporary output path for a job."""
    return str(tmp_path / "out")


@pytest.fixture(autouse=True)
def impatient_streams(monkeypatch):
    """Shorten the streaming poll interval and retry failed batches without delay."""
    monkeypatch.setattr(runner, "POLL_INTERVAL", "500 milliseconds")
    monkeypatch.setattr(runner, "RETRY_DELAY_SECONDS", 0)
