"""Shared fixtures for the Spark session and test data sets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from matchledger.jobs.steps import RETRY_DELAY_SETTING
from matchledger.session import CHECKPOINT_SETTING, build_local_session
from tests.support.builders import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        RETRY_DELAY_SETTING: "0",
    }
    session = build_local_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample data sets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples):
    """Return the path to a sample of twenty competitions with typical data quality issues."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples):
    """Return the path to a sample large enough to evaluate a model on held-out rows."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Write empty input tables and return their directory."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)
