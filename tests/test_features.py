"""Tests for fitted and frozen lookups and the feature store built from them."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, struct

from tallyhawk.operators import feature_store
from tallyhawk.operators.features import LOOKUP_FEATURES, encode, fit_features
from tallyhawk.operators.lookups import Lookups, fit_lookups, fit_trimmed_category_stats
from tallyhawk.operators.merging import label_merge_outcomes
from tallyhawk.plans import feature_publishing
from tallyhawk.schemas import FEATURE_LOG, FEATURE_TABLE, FEATURES, TABLES
from tallyhawk.session import overridden
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.tables import read_table
from tests.event_log import recorded_work
from tests.support import (
    assert_same_rows,
    collect_column,
    invoices,
    collect_records,
    stopped_before_commit,
    table,
)

DAY = timedelta(days=1)
START = datetime(2024, 1, 1, tzinfo=UTC)


def pushes(spark, versions):
    """Create a feature log DataFrame from `(invoice_id, event_day, push_day, log_amount)` tuples."""
    rows = [
        {
            "invoice_id": key,
            "event_timestamp": START + event_day * DAY,
            "pushed_at": START + push_day * DAY,
            "log_amount": log_amount,
        }
        for key, event_day, push_day, log_amount in versions
    ]
    return table(spark, FEATURE_LOG, rows, dict.fromkeys(FEATURES, 0.0))


def create_feature_requests(spark, timestamps):
    rows = [
        {"request_id": i, "invoice_id": "a", "requested_at": timestamp}
        for i, timestamp in enumerate(timestamps)
    ]
    return table(spark, TABLES["feature_requests"], rows)


def test_encode_handles_degenerate_and_unseen_keys(spark, any_scale):
    training_rows = [
        {"category": name, "amount_czk": amount}
        for name, amount in [("one", 100.0), ("two", 100.0)] * 2
    ]
    lookups = fit_lookups(
        invoices(
            spark, [*training_rows[1:], {"category": "unpriced", "amount_czk": None}]
        )
    )
    new_rows = [
        {"category": name, "amount_czk": 130.0} for name in ("one", "two", "unpriced")
    ]
    encoded_df = encode(
        invoices(spark, [*new_rows, {"category": "One", "vendor": "acme"}]), lookups
    )
    assert collect_column(encoded_df, struct(*LOOKUP_FEATURES)) == [
        (30.0, 4, 0),
        (30.0, 4, 1),
        (129.0, 4, 2),
        (None, 0, -1),
    ]


def test_only_missing_lookups_are_fitted(spark):
    frozen_lookups = fit_lookups(invoices(spark, [{"category": "other"}] * 5))
    features_df, used_lookups = fit_features(
        invoices(spark, [{}]), Lookups(vendor_counts=frozen_lookups.vendor_counts)
    )
    assert used_lookups.vendor_counts is frozen_lookups.vendor_counts
    assert collect_column(features_df, struct(*LOOKUP_FEATURES)) == [(0.0, 5.0, 0.0)]


def test_trimming_removes_outliers_iteratively(spark):
    ledger_df = invoices(
        spark, [{"amount_czk": amount} for amount in [9.0, 11.0] * 15 + [1e3, 1e6, 1e9]]
    )
    assert fit_trimmed_category_stats(ledger_df).first()[1:5] == (33, 30, 3, 10.0)
    assert fit_trimmed_category_stats(ledger_df, max_passes=2).first()[1:4] == (
        33,
        31,
        2,
    )


def test_offline_table_is_overwritten_and_uses_utc_microsecond_timestamps(
    spark, tmp_path
):
    ledger_df = invoices(spark, [{}, {"issued_on": None}])
    store_dir = f"{tmp_path}/store"
    audit_dir = f"{tmp_path}/audit"
    with overridden(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        _, lookups = feature_publishing.write_feature_table(ledger_df, store_dir)
        feature_publishing.write_feature_table(
            ledger_df.limit(1), store_dir, frozen=lookups, audit_dir=audit_dir
        )
    stored_rows, audit_rows = (
        collect_records(feature_publishing.read_feature_table(spark, path))
        for path in (store_dir, audit_dir)
    )
    assert stored_rows == audit_rows and [
        row["vendor_frequency"] for row in stored_rows
    ] == [2.0]

    (table_dir,) = TableStore(spark, store_dir).paths(feature_publishing.OFFLINE)
    schema = pq.read_schema(next(Path(table_dir).glob("*.parquet")))
    assert schema.names == list(FEATURE_TABLE) and schema.field(
        "event_timestamp"
    ).type == pa.timestamp("us", "UTC")


def test_serving_view_downcasts_types_and_rejects_missing_columns(spark):
    stored_df = pushes(spark, [("a", 0, 0, 0.1)]).withColumns(
        {"days_to_due": lit(-2.9), "category_idx": lit(3e9)}
    )
    serving_row = feature_store.to_serving_view(stored_df).first()
    assert (
        serving_row.log_amount,
        serving_row.days_to_due,
        serving_row.category_idx,
    ) == (0.10000000149011612, -2, None)
    with pytest.raises(ValueError, match="is_holiday"):
        feature_store.to_serving_view(stored_df.drop("is_holiday"))


def test_lookup_returns_selected_features(spark):
    snapshot_df = pushes(spark, [("a", 0, 0, 2.0)])
    result_df = feature_store.look_up_features(
        create_feature_requests(spark, [START]), snapshot_df, ["log_amount"]
    )
    assert result_df.drop("requested_at").collect() == [(0, "a", True, 2.0)]


def test_extra_columns_with_special_characters_in_names_are_preserved(spark):
    def add_note_column(df):
        return df.withColumn("poznámka účetní", lit("kept"))

    log_df = pushes(spark, [("a", 0, 0, 2.0)])
    requests_df = add_note_column(create_feature_requests(spark, [START]))
    features_df, _ = fit_features(add_note_column(invoices(spark, [{}])))
    results = [
        features_df,
        feature_store.look_up_features(requests_df, log_df),
        feature_store.join_features_as_of(requests_df, log_df),
    ]
    assert [result_df.first()["poznámka účetní"] for result_df in results] == [
        "kept"
    ] * 3


def test_feature_row_is_valid_for_exactly_its_ttl(spark):
    microsecond = timedelta(microseconds=1)
    requests_df = create_feature_requests(
        spark,
        [
            START - microsecond,
            START,
            START + 365 * DAY,
            START + 365 * DAY + microsecond,
        ],
    )
    result_df = feature_store.join_features_as_of(
        requests_df, pushes(spark, [("a", 0, 400, 1.0)])
    )
    assert collect_column(result_df, "log_amount", order="request_id") == [
        None,
        1.0,
        1.0,
        None,
    ]


def test_as_of_join_can_exclude_rows_pushed_after_request_time(spark):
    log_df = pushes(
        spark, [("a", 1, 2, 1.0), ("a", 1, 6, 2.0), ("a", 0, 8, 3.0), ("a", 20, 9, 4.0)]
    )
    requests_df = create_feature_requests(
        spark, [START + day * DAY for day in (1, 2, 7, 10, 20)]
    )
    result_df = feature_store.join_features_as_of(
        requests_df, log_df, pushed_by_then=True
    )
    assert collect_column(result_df, "log_amount", order="request_id") == [
        None,
        1.0,
        2.0,
        2.0,
        4.0,
    ]


def test_upsert_keeps_latest_event_and_is_idempotent(spark, tmp_path):
    stored_df = feature_publishing.upsert_snapshot(
        pushes(spark, [("a", 5, 5, 1.0), ("b", 5, 5, 1.0)]), str(tmp_path)
    )
    updates_df = pushes(spark, [("a", 5, 6, None), ("b", 4, 6, 2.0), ("c", 0, 6, 2.0)])
    merged_df = feature_publishing.upsert_snapshot(updates_df, str(tmp_path))
    outcomes_df = label_merge_outcomes(
        stored_df, merged_df, ["event_timestamp", "pushed_at"]
    )
    assert collect_column(outcomes_df, struct("log_amount", "outcome")) == [
        (None, "updated"),
        (1.0, "kept"),
        (2.0, "inserted"),
    ]
    rerun_df = feature_publishing.upsert_snapshot(updates_df, str(tmp_path))
    assert_same_rows(collect_records(rerun_df), collect_records(merged_df))


def test_watermark_is_committed_atomically_with_rows(spark, tmp_path):
    log_df = pushes(spark, [("a", 1, 1, 1.0), ("late", 2, 15, 1.0), ("b", 12, 12, 1.0)])
    store_dir = str(tmp_path)
    feature_publishing.materialize_until(log_df, store_dir, START + 10 * DAY)
    with stopped_before_commit():
        feature_publishing.materialize_until(log_df, store_dir, START + 20 * DAY)
    assert collect_column(
        feature_publishing.read_snapshot(spark, store_dir), "invoice_id"
    ) == ["a"]

    for _ in range(2):
        snapshot_df = feature_publishing.materialize_until(
            log_df, store_dir, START + 20 * DAY
        )
        assert collect_column(snapshot_df, "invoice_id") == ["a", "b"]
        assert TableStore(spark, store_dir).version == 2


def test_late_row_behind_watermark_can_be_upserted_between_loads(spark, tmp_path):
    log_df = pushes(spark, [("a", 1, 1, 1.0), ("b", 12, 12, 1.0)])
    store_dir = str(tmp_path)
    feature_publishing.materialize_until(log_df, store_dir, START + 10 * DAY)
    feature_publishing.upsert_snapshot(pushes(spark, [("late", 2, 15, 1.0)]), store_dir)
    snapshot_df = feature_publishing.materialize_until(
        log_df, store_dir, START + 20 * DAY
    )
    loaded_by = {
        row["invoice_id"]: row["loaded_by"] for row in collect_records(snapshot_df)
    }
    assert loaded_by == {"a": START + 10 * DAY, "late": None, "b": START + 20 * DAY}


def test_small_incremental_load_does_not_shuffle_snapshot(
    spark, as_if_huge, small_dir, tmp_path
):
    log_df = read_table(spark, small_dir, "feature_log")
    n_rows = feature_publishing.materialize_until(
        log_df, str(tmp_path), START + 300 * DAY
    ).count()
    with recorded_work(spark) as metrics:
        snapshot_df = feature_publishing.materialize_until(
            log_df, str(tmp_path), START + 304 * DAY
        )
    assert 0 < metrics.shuffled_rows < n_rows / 10 and snapshot_df.count() > n_rows


def test_parity_check_reports_mismatched_features(spark):
    computed_df = pushes(
        spark,
        [
            ("a", 0, 0, 1.00001),
            ("b", 0, 0, 1.0002),
            ("c", 0, 0, None),
            ("d", 0, 0, 1.0),
        ],
    )
    stored_df = pushes(spark, [(key, 0, 0, 1.0) for key in "abc"])
    assert feature_store.check_parity(computed_df, stored_df, ["invoice_id"]).orderBy(
        "invoice_id"
    ).collect() == [
        ("a", True, True, []),
        ("b", True, False, ["log_amount"]),
        ("c", True, False, ["log_amount"]),
        ("d", False, False, None),
    ]
