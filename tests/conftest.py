"""Shared Spark session and data directory fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_fleet import odd_tables
from tests.support import write_tables
from wattloom.session import build_session
from wattloom.settings import BROADCAST_ROWS, GENERATED_ROWS_PER_TASK, HEAVY_KEY_ROWS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("wattloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale query plans on small inputs, in a DST time zone."""
    session = spark.newSession()
    for key, value in {
        HEAVY_KEY_ROWS.key: "100",
        BROADCAST_ROWS.key: "0",
        GENERATED_ROWS_PER_TASK.key: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def either_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())
