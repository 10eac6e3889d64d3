"""Shared fixtures: one Spark session and three datasets of the standard tables (sample, edge-case and empty)."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pixelmill.operators import joins
from pixelmill.session import build_session
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks, in a time zone whose UTC offset is not a whole hour."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_sample() -> Tables:
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request: pytest.FixtureRequest) -> Tables:
    """Parametrise a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table query plans on small tables by disabling broadcast joins and shuffle partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
