"""Shared fixtures: one local session for the whole run, and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from edrflow.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; set by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="edrflow-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        master="local[4]",
        app_name="edrflow-tests",
        shuffle_partitions=4,
        extra={
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)
