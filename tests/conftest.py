import os
from pathlib import Path

import pytest

from shopstream.session import build_session


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shopstream-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")
