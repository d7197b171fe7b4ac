import os
from pathlib import Path

import pytest

from starling.session import local_session


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 source folders."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app_name="starling-tests")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
