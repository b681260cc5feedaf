import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from regspark.session import ensure_checkpoint_dir


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session)
    if not session.conf.get("regspark.output.dir", None):
        session.conf.set("regspark.output.dir", tempfile.mkdtemp(prefix="regspark-test-out-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="regspark-test-")
