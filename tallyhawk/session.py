"""Spark session creation, configuration and concurrency helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.tallyhawk.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000
MAX_CONCURRENT_STEPS = 8
# Spark defaults to legacy INT96 timestamps, which other Parquet readers do not interpret as UTC.
MICROSECOND_TIMESTAMP_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}
# When every step is materialised, its shuffle files can be deleted on completion without waiting for GC.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps (session, config key) to the original value followed by each active override, oldest first.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "tallyhawk", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts come from `settings` or spark-submit."""
    defaults = {
        **MICROSECOND_TIMESTAMP_CONF,
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The JVM does not JIT-compile larger methods, so stages over this limit run faster without whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Jobs have more distinct stages than the default codegen cache holds, and streaming jobs rerun their stages.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Recording the Python call site of every column operation takes longer than query planning.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the per-key row limit above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore the previous values on exit.

    Under `run_concurrently`, contexts may exit in any order. The original value is restored only after the last exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that a small Spark job does not leave the cluster idle.

    Results are returned in input order. If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token = object()
    with _overrides_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values_by_token = _overrides.setdefault((spark, name), {None: previous_value})
        values_by_token[token] = value
    try:
        yield
    finally:
        with _overrides_lock:
            del values_by_token[token]
            *older_values, latest_value = values_by_token.values()
            if not older_values:
                del _overrides[spark, name]
            if latest_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest_value)
