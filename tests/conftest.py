import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("casemart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    # Tests get their own shared folder only when the environment names none.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.stop()
        session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="casemart-ckpt-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    from casemart.session import scratch_path

    return lambda name: scratch_path(spark, "tests", name)
