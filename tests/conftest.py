import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("snapshift-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        shared = session.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="snapshift-tests-")
        session.conf.set("spark.checkpoint.dir", shared)
        session.sparkContext.setCheckpointDir(shared)
    yield session
    session.stop()


@pytest.fixture()
def workdir(spark):
    from snapshift.sources.files import new_workspace

    return new_workspace(spark, "test")
