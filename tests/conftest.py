import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("pubshare-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="pubshare-ckpt-")).getOrCreate()
    session.conf.set("pubshare.reports.dir", tempfile.mkdtemp(prefix="pubshare-reports-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def pytest_configure(config):
    assert "TEST_DATA_DIR" in os.environ, "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
