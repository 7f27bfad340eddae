"""Tests that stored digests match a full recompute and are refreshed only for changed vendors."""

import pytest
from pyspark.sql.functions import expr

from tallyhawk.operators.vendor_history import attach_vendor_history
from tallyhawk.plans.vendor_digests import refresh_digests
from tallyhawk.queries.vendors import vendor_history_per_invoice
from tallyhawk.session import ROWS_PER_TASK_SETTING, overridden
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore
from tests.event_log import recorded_work
from tests.support import assert_same_rows, collect_records

N_LARGE = 100_000


@pytest.fixture(scope="module")
def ledger(spark):
    """Yield invoices for one large vendor with positive and negative amounts, and ten small vendors."""
    df = spark.range(N_LARGE + 50, numPartitions=2).selectExpr(
        "format_string('I%06d', id) AS invoice_id",
        f"if(id < {N_LARGE}, 'large', 'small ' || id % 10) AS vendor",
        "string(id % 3) AS category",
        "if(id % 97 = 0, NULL, pmod(xxhash64(id), 900000) / 10D - 20000) AS amount_czk",
        "date_add(DATE '2025-01-01', int(id % 30)) AS issued_on",
        "if(id % 5 = 0, NULL, 'PO') AS po_number",
    )
    with overridden(spark, {ROWS_PER_TASK_SETTING: "20000"}):
        yield materialize(df)


def test_digests_refresh_incrementally_without_ranking_large_vendor(
    spark, ledger, tmp_path
):
    queue = materialize(ledger.filter(f"invoice_id > 'I{N_LARGE - 30:06d}'"))

    def refresh_and_verify(history):
        with recorded_work(spark) as metrics:
            digests = refresh_digests(history, queue, str(tmp_path))
            digests.save()
            actual = collect_records(
                attach_vendor_history(queue, history, digests.current)
            )
        assert_same_rows(actual, collect_records(attach_vendor_history(queue, history)))
        return metrics

    assert refresh_and_verify(ledger).shuffled_rows < N_LARGE / 5
    noop_metrics = refresh_and_verify(ledger)
    assert (
        noop_metrics.shuffled_rows + noop_metrics.rows_written < 500
        and TableStore(spark, str(tmp_path)).version == 1
    )

    corrected = ledger.withColumn(
        "amount_czk", expr("if(vendor = 'small 1', 5, amount_czk)")
    )
    incremental_metrics = refresh_and_verify(corrected.filter("vendor != 'small 2'"))
    assert incremental_metrics.shuffled_rows + incremental_metrics.rows_written < 500
    assert (
        refresh_and_verify(ledger.filter("invoice_id >= 'I000700'")).shuffled_rows
        < N_LARGE / 5
    )


def test_full_batch_query_does_not_materialize_history(spark, tiny_dir):
    with recorded_work(spark) as metrics:
        vendor_history_per_invoice(spark, tiny_dir).collect()
    assert metrics.rows_written == 0
