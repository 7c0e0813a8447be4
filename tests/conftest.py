"""Shared fixtures: one local Spark session for the test run, and the test table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from stormgrid.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one table set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="stormgrid-test-ckpt-")
    session = build_session(master="local[8]", extra={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()
