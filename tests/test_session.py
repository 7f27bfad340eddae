"""Tests that Spark config overrides stay active while any context needs them and are restored afterwards."""

from threading import Event

import pytest
from pyspark.errors import IllegalArgumentException

from tallyhawk.session import overridden, run_concurrently

TEST_CONF_KEY = "spark.tallyhawk.madeUpForTheTest"


def test_nested_override_restores_outer_value(spark):
    with overridden(spark, {TEST_CONF_KEY: "outer"}):
        with overridden(spark, {TEST_CONF_KEY: "inner"}):
            assert spark.conf.get(TEST_CONF_KEY) == "inner"
        assert spark.conf.get(TEST_CONF_KEY) == "outer"
    assert spark.conf.get(TEST_CONF_KEY, None) is None


def test_invalid_value_leaves_config_unchanged(spark):
    settings = {TEST_CONF_KEY: "on", "spark.sql.shuffle.partitions": "-1"}
    with pytest.raises(IllegalArgumentException), overridden(spark, settings):
        pass
    assert [spark.conf.get(name, None) for name in settings] == [None, "8"]


def test_override_stays_active_after_earlier_concurrent_step_exits(spark):
    first_entered = Event()
    second_entered = Event()
    first_exited = Event()

    def run_first_step():
        with overridden(spark, {TEST_CONF_KEY: "on"}):
            first_entered.set()
            second_entered.wait(60)
        first_exited.set()

    def run_second_step():
        first_entered.wait(60)
        with overridden(spark, {TEST_CONF_KEY: "on"}):
            second_entered.set()
            first_exited.wait(60)
            return spark.conf.get(TEST_CONF_KEY, None)

    assert (
        run_concurrently(spark, run_first_step, run_second_step)[1],
        spark.conf.get(TEST_CONF_KEY, None),
    ) == ("on", None)
