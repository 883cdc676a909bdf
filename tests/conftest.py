"""Shared fixtures: one local session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from encore.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session(master="local[8]", app_name="encore-tests", extra=extra)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(_data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path
