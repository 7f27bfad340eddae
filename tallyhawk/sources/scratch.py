"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stored as a Spark local property so that threads started by `run_concurrently` inherit it.
_SCOPE_PROPERTY = "tallyhawk.scratchScope"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lasts until the enclosing `scratch_scope` or, without one, the application ends."""
    app_dir = _get_app_scratch_dir(spark, _get_checkpoint_dir(spark))
    return f"{spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or app_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new folder, deleted on exit so that they do not accumulate across runs."""
    sc = spark.sparkContext
    folder = Folder(spark, _get_app_scratch_dir(spark, _get_checkpoint_dir(spark)))
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with folder.staging() as staging_name:
        sc.setLocalProperty(_SCOPE_PROPERTY, folder.child(staging_name))
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, enables column pruning in later steps, and provides accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage with less overhead than `materialize`. Intended for small state in iterative algorithms."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhawk-"))
    return sc.getCheckpointDir()


@functools.lru_cache(maxsize=16)
def _get_app_scratch_dir(spark: SparkSession, shared_folder: str) -> str:
    return Folder(spark, shared_folder).temporary_child("tallyhawk")
