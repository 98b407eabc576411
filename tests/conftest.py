"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-tests-"))
    yield session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not present")
    return path


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerline-case-")
