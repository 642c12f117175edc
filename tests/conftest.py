import os
import tempfile

import pytest

from docscan.session import build_session


def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 tables (and the ``odd`` copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app="docscan-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="docscan-test-")
        session.sparkContext.setCheckpointDir(path)
        session.conf.set("spark.checkpoint.dir", path)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(tables_root(), "odd")
