import os
import tempfile

import pytest

from loanframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", app_name="loanframe-tests", shuffle_partitions=8,
        extra={"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false",
               "spark.checkpoint.dir": tempfile.mkdtemp(prefix="loanframe-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")
