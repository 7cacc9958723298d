"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[*]",
        8,
        **{"spark.checkpoint.dir": os.path.join(work, "checkpoints"), "spark.sql.warehouse.dir": os.path.join(work, "wh")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
