import os

import pytest
from pyspark.sql import SparkSession

from everwas import Warehouse, build_session
from everwas.plans.intervals import PAGE_ROWS_CONF
from everwas.plans.sizes import SMALL_INPUT_BYTES_CONF
from everwas.plans.skew import HOT_KEY_ROWS_CONF

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that plans tiny inputs as large and skewed, in a time zone with daylight saving time."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES_CONF, -1)
    session.conf.set(HOT_KEY_ROWS_CONF, 10)
    session.conf.set(PAGE_ROWS_CONF, 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "strained"])
def session(request) -> SparkSession:
    """Run a test with the query plans for small inputs and again with those for large, skewed inputs."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_folder("sf0.01")


def _get_sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale_factor}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
