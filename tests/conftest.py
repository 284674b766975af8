"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from signalmill.runtime import create_local_dataframe
from signalmill.session import build_session
from tests.rough_data import DIRTY_TABLE_QUERIES
from tests.support import as_if_large, get_sample_data_dir, create_data_variant

# Spark codegen creates thousands of classes during the tests, and GC throughput matters more than pause times.
JVM_OPTIONS = "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        # A large UTC offset and daylight saving time expose jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("signalmill tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> str:
    """Return the directory of sample tables that are large enough to train models on."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with skewed keys and edge-case values."""
    return create_data_variant(
        get_sample_data_dir("sf0.001"),
        tmp_path_factory.mktemp("rough"),
        **DIRTY_TABLE_QUERIES
    )


@pytest.fixture
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Run a test as if its tables were large."""
    with as_if_large(spark):
        yield
