"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and, when present, ``odd``: a small copy with nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from wardbook.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    session = build_session("local[*]", "wardbook-tests", **conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        local = tempfile.mkdtemp(prefix="wardbook-test-")
        session.sparkContext.setCheckpointDir(local)
        session.conf.set("spark.checkpoint.dir", local)
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


def table_dirs() -> list[str]:
    """Folders the oracle comparisons run on: sf0.01 and the odd copy."""
    root = data_root()
    dirs = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
