import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from staylake.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    }
    session = build_session("local[*]", app_name="staylake-tests", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
