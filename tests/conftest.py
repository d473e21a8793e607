"""Shared fixtures: one local session per test run, and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from sparkmine.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="sparkmine-tests", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "4g",
                                        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="sparkmine-test-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
