from functools import partial

import pytest

from loadbay.session import build_session
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folders import literal_rows
from tests.rough_data import write_dirty_copy
from tests.support import (
    LOW_THRESHOLD_SETTINGS,
    data_folder,
    settings,
    stoppable_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries a failed task once, to mimic a cluster."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "loadbay-tests",
        master="local[*, 2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    with stoppable_tables():
        yield session


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(literal_rows, spark)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LOW_THRESHOLD_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test against both the small-data and the large-data code paths."""
    with settings(spark, LOW_THRESHOLD_SETTINGS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return write_dirty_copy(data_folder("sf0.001"), tmp_path_factory.mktemp("rough"))
