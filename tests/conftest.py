"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from burnline.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR; no default)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="burnline-tests-")
    session = build_session(
        master="local[4]",
        app_name="burnline-tests",
        shuffle_partitions=8,
        checkpoint_dir=f"{scratch}/checkpoints",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir() -> Path:
    return Path(tempfile.mkdtemp(prefix="burnline-run-"))
