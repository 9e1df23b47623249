"""Shared Spark configuration for the corpus tests."""

import pytest

from tidewatch.session import session_settings


@pytest.fixture(scope="module", autouse=True)
def few_tasks(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield
