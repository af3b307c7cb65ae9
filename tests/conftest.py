"""Shared fixtures: one local session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from artvet.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4)
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="artvet-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="artvet-test-")
