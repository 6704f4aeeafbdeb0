import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="hamper-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    from hamper.session import build_session

    conf = {"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g", "spark.sql.warehouse.dir": f"{scratch}/warehouse"}
    session = build_session("local[4]", app_name="hamper-tests", extra_conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()
