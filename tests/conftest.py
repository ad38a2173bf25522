import os

import pytest

from tripkit.config import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="tripkit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")
