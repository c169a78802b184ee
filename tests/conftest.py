import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from acreline.session import build_session
from tests import unruly
from tests.tables import write_source

# The tests run thousands of tiny tasks, each of which would otherwise reserve large pages of memory.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_source() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_source() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def unruly_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("unruly"), **unruly.tables(seed=1))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a factory that creates an input folder from rows per table. Omitted tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark) -> Iterator:
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so that small data is planned like large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
