import os
import tempfile

import pytest

from parklens.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "sf0.001") -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="parklens-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "parklens-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "parklens.storage.root": os.path.join(scratch, "storage"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
