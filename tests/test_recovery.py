"""Tests that results are unchanged after task retries or the loss of an executor's shuffle files."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

import pytest
from pyspark import TaskContext

from tallyhawk.operators.forest import ForestParams
from tallyhawk.operators.planting import plant_anomalies, rekey_at_random
from tallyhawk.operators.training import fit_detector, materialize_training_features
from tallyhawk.operators.vendor_history import attach_vendor_history
from tallyhawk.plans.history import merge_batches
from tallyhawk.session import build_session
from tallyhawk.sources.tables import read_table
from tests.support import LARGE_SCALE_CONF, assert_same_rows, collect_records


def fail_first_task_attempt(df):
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(inject_failure, df.schema)


def training_scores(ledger):
    features_df, _ = materialize_training_features(ledger)
    return fit_detector(features_df, params=ForestParams(n_trees=10)).scores


@pytest.fixture
def ledger(spark, hostile_dir):
    return read_table(spark, hostile_dir, "invoices")


@pytest.mark.parametrize("job", [plant_anomalies, training_scores])
def test_random_values_are_deterministic_across_task_retries(ledger, job):
    assert_same_rows(
        collect_records(job(fail_first_task_attempt(ledger))),
        collect_records(job(ledger)),
    )


def test_retried_write_stores_each_row_exactly_once(
    spark, hostile_dir, ledger, tmp_path
):
    batches_df = read_table(spark, hostile_dir, "new_invoices")
    retried_df = merge_batches(
        batches_df.limit(5), f"{tmp_path}/retried", fail_first_task_attempt(ledger)
    )
    assert_same_rows(
        collect_records(retried_df),
        collect_records(
            merge_batches(batches_df.limit(5), f"{tmp_path}/clean", ledger)
        ),
    )


def results_before_and_after_a_loss(data_dir, folder):
    """Return the results of a bucketed, salted query before and after deleting one data file from each shuffle."""
    conf = {
        **LARGE_SCALE_CONF,
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": f"{folder}/checkpoints",
        "spark.local.dir": f"{folder}/shuffles",
        "spark.stage.maxConsecutiveAttempts": "50",
        # Disable AQE so the second run reuses the first run's shuffle output and must recompute the missing files.
        "spark.sql.adaptive.enabled": "false",
    }
    os.environ.pop("SPARK_LOCAL_DIRS", None)
    with build_session("tallyhawk-recovery", conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        ledger = read_table(spark, data_dir, "invoices")
        result_df = attach_vendor_history(rekey_at_random(ledger), ledger)
        before = collect_records(result_df)
        file_by_shuffle_id = {
            path.name.split("_")[1]: path
            for path in folder.glob("shuffles/*/*/shuffle_*.data")
        }
        assert file_by_shuffle_id
        for path in file_by_shuffle_id.values():
            path.unlink(missing_ok=True)
        return before, collect_records(result_df)


def test_bucketing_and_salting_are_deterministic_after_shuffle_file_loss(
    hostile_dir, tmp_path
):
    # Use a separate process: Spark marks an executor with missing files as lost, and a local session has only one.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        before, after = pool.submit(
            results_before_and_after_a_loss, hostile_dir, tmp_path
        ).result()
    assert_same_rows(after, before)
