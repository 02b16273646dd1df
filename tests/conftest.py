import os
import tempfile

import pytest

from ledgerlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "ledgerlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return table_dir(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    # The odd tables sit beside the scale folders.
    return table_dir(data_root, "odd")
