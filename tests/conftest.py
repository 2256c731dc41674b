"""Shared fixture: one local Spark session for all tests."""

from __future__ import annotations

import tempfile

import pytest

from basketcast.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="basketcast-tests")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketcast-tests-"))
    yield session
