import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratingsnap import build_session
from ratingsnap.operators.hot_keys import HOT_ROWS_CONFIG_KEY
from tests.support.golden import build_golden_tables
from tests.support.hostile import generate_adversarial_tables
from tests.support.tables import write_warehouse


@pytest.fixture(scope="session")
def spark():
    """Create a session where Spark and the JVM use different time zones, both with daylight saving time.

    The hot key threshold is low so that the test data covers both the hot and regular key paths of the history jobs.
    """
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Athens",
        "spark.driver.extraJavaOptions": "-Duser.timezone=America/New_York -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        HOT_ROWS_CONFIG_KEY: "30",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_spark(spark) -> Iterator[SparkSession]:
    """Yield a session with automatic broadcast joins and partition coalescing disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    yield session
    # The CLI uses the active session, so reactivate the shared one by creating a DataFrame in it.
    spark.createDataFrame([], "id long")


@pytest.fixture(scope="session")
def sample_source() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def golden_source(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("golden"), build_golden_tables())


@pytest.fixture(scope="session")
def hostile_source(tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})
