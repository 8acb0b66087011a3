import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sourcetags.session import apply_recommended_conf

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    """Folder of the tables at one scale factor."""
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("sourcetags-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    apply_recommended_conf(session)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A new folder for files one test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
