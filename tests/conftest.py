import os
import tempfile

import pytest

from mailscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {}
    session = build_session("local[4]", app_name="mailscope-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mailscope-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
