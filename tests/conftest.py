import os

import pytest
from pyspark.sql import SparkSession

from panelrank.session import SESSION_SETTINGS, TASK_ROWS_SETTING
from tests.market import make_edge_case_market, write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("panelrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
        )
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset to verify that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def market():
    return make_edge_case_market()


@pytest.fixture(scope="session")
def market_dir(spark, market, tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("market"), market)


@pytest.fixture(scope="session")
def empty_dir(spark, market, tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty"), dict.fromkeys(market, []))


@pytest.fixture
def large_groups(spark):
    """Treat every group of more than two rows as too large for one task."""
    spark.conf.set(TASK_ROWS_SETTING, "2")
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture(params=["small groups", "large groups"])
def any_group_size(request):
    """Run a test on both the default code path and the large-group code path."""
    if request.param == "large groups":
        request.getfixturevalue("large_groups")
