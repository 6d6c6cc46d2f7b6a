import os
import tempfile

import pytest

from tickerflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tickerflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerflow-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tickerflow-case-")
