"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from flatload.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "flatload-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # the catalog's default folder, for published tables
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="flatload-test-warehouse-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flatload-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="flatload-test-")
