"""Shared fixture: one local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from shiftlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]", app_name="shiftlens-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g"},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shiftlens-test-ckpt-"))
    yield session
    session.stop()
