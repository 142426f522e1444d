import os
import tempfile

import pytest

from seriesworks.config import build_session


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="seriesworks-tests-")
    session = build_session(app_name="seriesworks-tests", master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": folder, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="seriesworks-case-")
