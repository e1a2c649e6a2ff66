import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    builder = (SparkSession.builder.master("local[*]")
               .appName("quayside-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="quayside-tests-")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
