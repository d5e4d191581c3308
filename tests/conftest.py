"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from proofsheet.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.driver.memory": "8g"}
    session = build_session("local[*]", app_name="proofsheet-tests", shuffle_partitions=8,
                            extra_conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    configured = session.conf.get("spark.checkpoint.dir", None)
    if not configured and not session.sparkContext.getCheckpointDir():
        # Tests only: a local folder stands in for the cluster's shared one.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="proofsheet-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
