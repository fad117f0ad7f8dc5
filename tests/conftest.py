"""Shared fixtures: one local Spark session for the whole run."""

from __future__ import annotations

import tempfile

import pytest

from seatwise.session import build_session
from support import assert_same, data_dir, data_root, duck, normalise, sql_rows, write_planted


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "seatwise-tests", shuffle_partitions=8)
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatwise-test-"))
    yield session


@pytest.fixture(scope="session")
def planted_dir():
    """sf0.001 tables plus hand-made rows that break each business rule."""
    return write_planted(data_dir("sf0.001"), tempfile.mkdtemp(prefix="seatwise-planted-"))
