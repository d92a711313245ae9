"""Shared fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from twintape.session import build_session
from twintape.storage.files import NewFolder

from tests.support import SimulatedFailure


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": 8,
            # Results must not depend on the time zone, so use one far from UTC whose DST transition skips midnight.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1500m -Xmn300m -XX:MetaspaceSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def landing(tmp_path):
    """Return a fresh path for input data."""
    return str(tmp_path / "landing")


@pytest.fixture
def out(tmp_path):
    """Return a fresh path for output data."""
    return str(tmp_path / "out")


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes a job fail once, just before publishing the version with the given path suffix."""
    original_move_to = NewFolder.move_to
    pending_suffixes = []

    def move_or_fail(folder, destination):
        if pending_suffixes and destination.endswith(pending_suffixes[0]):
            raise SimulatedFailure(f"stopped before {pending_suffixes.pop()}")
        original_move_to(folder, destination)

    monkeypatch.setattr(NewFolder, "move_to", move_or_fail)
    return pending_suffixes.append
