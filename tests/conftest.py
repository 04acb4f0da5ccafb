"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` folder of dirty rows, next to them).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from tallyho.session import build_session

# Collected timestamps are converted with the Python process's zone; pin it to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyho-tests-")
    session = build_session(
        "local[4]", app_name="tallyho-tests", shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse",
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def _folders(root: str) -> list[str]:
    out = [f"{root}/sf0.001"]
    odd = os.path.join(os.path.dirname(root), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        root = os.environ["TEST_DATA_DIR"].rstrip("/")
        folders = _folders(root)
        metafunc.parametrize("data_dir", folders, ids=[f.rsplit("/", 1)[-1] for f in folders],
                             scope="session")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tallyho-case-")
