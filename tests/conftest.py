import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="tubejoin-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tubejoin-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_dir):
    return f"{test_data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(test_data_dir):
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(test_data_dir):
    return f"{test_data_dir}/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tubejoin-case-")
