import os
from pathlib import Path

import pytest

from sensorlens.operators.shards import MIN_SHARD_ROWS_SETTING
from sensorlens.session import build_session
from tests.odd_fleet import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST, to catch results that depend on the session time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": False,
    }
    session = build_session("sensorlens tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_shards(spark):
    """Shard every group of more than 16 rows, simulating groups of millions of rows on a cluster."""
    spark.conf.set(MIN_SHARD_ROWS_SETTING, "16")
    yield
    spark.conf.unset(MIN_SHARD_ROWS_SETTING)


@pytest.fixture(params=["whole", "cut"])
def any_shards(request):
    if request.param == "cut":
        request.getfixturevalue("tiny_shards")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset in which every table except `model_versions` is empty."""
    tables = {
        name: rows if name == "model_versions" else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
