"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB
connection with every input table registered as a view."""

from __future__ import annotations

import os
import tempfile

import pytest

from comparing import duck_for
from mealframe.session import local_session
from mealframe.sources.tables import STORAGE_CONF


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="mealframe-test-")
    session = local_session(extra={
        STORAGE_CONF: os.path.join(scratch, "storage"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="mealframe-case-")


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
