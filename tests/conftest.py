import os
import tempfile

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="strata-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark) -> str:
    root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    root = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="case-", dir=root)
