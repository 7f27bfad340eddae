"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyhawk.session import build_session, overridden
from tests.event_log import EXCLUDED_EVENTS
from tests.hostile_data import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Allow two attempts per task, so tests can inject a failure into the first.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Tests read the event log to check what a job actually executed.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
        "spark.sql.ui.explainMode": "simple",
        # Use a non-UTC zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tallyhawk-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "as_if_huge"])
def any_scale(request, spark):
    """Run a test twice: with the default config, and with one that forces the large-scale code paths."""
    with overridden(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory, tiny_dir):
    data_dir = str(tmp_path_factory.mktemp("hostile"))
    write_edge_case_tables(data_dir, tiny_dir)
    return data_dir
