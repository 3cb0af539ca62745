import os
import tempfile

import pytest

from orderlens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="orderlens-test-")
    s = build_session(
        "orderlens-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "8g",
        },
    )
    s.sparkContext.setCheckpointDir(checkpoints)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="orderlens-case-")
