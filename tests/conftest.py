import os

import pytest

from namesake.session import build_session
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        # Results must not depend on the session time zone, so test in one with a fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn300m",
    }
    # Allow two attempts per task, so that failed tasks are retried as they would be on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the folder containing the sample tables at several scales."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def data(spark, tmp_path):
    """Return a per-test data folder in which every table is initially empty."""
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
