"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests import odd_rows
from tests.support import get_data_folder
from tickerchorus.operators.lookup import BROADCAST_LIMIT_SETTING
from tickerchorus.runtime import build_session

# Each example runs a Spark job over many generated rows, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=3,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> str:
    """Return a directory containing the shared tables plus handwritten edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_rows.write_tables(
        get_data_folder("sf0.01"), tables_dir, odd_rows.EDGE_CASE_ROWS
    )
    return str(tables_dir)


@pytest.fixture
def tiny_broadcast_limit(spark):
    """Lower the broadcast limit so that every word list exceeds it."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
