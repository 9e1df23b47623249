"""Shared SparkSession and table fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.odd_tables import write_edge_case_tables
from tests.support import LOW_HOT_KEY_THRESHOLD_CONF
from tidewatch.session import build_session, session_settings

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tidewatch tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # The suite runs thousands of tiny jobs, all too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that timelines split keys even in the smallest tables."""
    with session_settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["shop", "odd"])
def tables(request) -> str:
    """Run a test against the sample shop tables, then against the edge-case tables with hot-key splitting."""
    if request.param == "odd":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_tables")
