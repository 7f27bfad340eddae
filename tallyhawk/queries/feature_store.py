"""Queries that populate the feature store and serve features from it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhawk.functions.times import timestamp_literal
from tallyhawk.operators import feature_store
from tallyhawk.operators.features import add_features
from tallyhawk.operators.merging import label_merge_outcomes
from tallyhawk.plans import feature_publishing
from tallyhawk.sources.bundles import read_latest_lookups
from tallyhawk.sources.scratch import new_scratch_path
from tallyhawk.sources.tables import read_table, table_path

MID_2024 = datetime(2024, 7, 1, tzinfo=UTC)
QUARTER_ENDS_2024 = (
    datetime(2024, 4, 1, tzinfo=UTC),
    datetime(2024, 7, 1, tzinfo=UTC),
    datetime(2024, 10, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
)


def feature_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger's offline feature table and its audit copy, and return the table as written."""
    ledger_df = read_table(spark, data_dir, "invoices")
    audit_dir = new_scratch_path(spark, "audit")
    features_df, _ = feature_publishing.write_feature_table(
        ledger_df, new_scratch_path(spark, "features"), audit_dir=audit_dir
    )
    return features_df


def feature_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored feature rows and cast them to the serving types.

    The schema is inferred from the files so that missing columns are detected.
    """
    return feature_store.to_serving_view(
        spark.read.parquet(table_path(data_dir, "feature_log"))
    )


def feature_store_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish features for the ledger, then for the nightly batches, and return the serving snapshot."""
    ledger_df, batches_df = (
        read_table(spark, data_dir, name) for name in ("invoices", "new_invoices")
    )
    snapshot_df = feature_publishing.populate_feature_store(
        ledger_df, batches_df, new_scratch_path(spark, "features")
    )
    return feature_store.to_serving_view(snapshot_df, "batch_date")


def feature_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mid-2024 snapshot, upsert all later pushes and label each invoice with its merge outcome."""
    log_df = read_table(spark, data_dir, "feature_log")
    store_dir = new_scratch_path(spark, "features")
    is_before_cutoff = col("pushed_at") < timestamp_literal(MID_2024)
    before_df = feature_publishing.upsert_snapshot(
        log_df.filter(is_before_cutoff), store_dir
    )
    after_df = feature_publishing.upsert_snapshot(
        log_df.filter(~is_before_cutoff), store_dir
    )
    return label_merge_outcomes(before_df, after_df, ["event_timestamp", "pushed_at"])


def feature_materialize_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load for each quarter end of 2024 and return the final snapshot."""
    store_dir = new_scratch_path(spark, "features")
    log_df = feature_publishing.append_pushes(
        read_table(spark, data_dir, "feature_log"), store_dir
    )
    for quarter_end in QUARTER_ENDS_2024:
        feature_publishing.materialize_until(log_df, store_dir, quarter_end)
    return feature_publishing.read_snapshot(spark, store_dir)


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current features for each distinct request by key in the stored snapshot."""
    requests_df = read_table(spark, data_dir, "feature_requests").select(
        "request_id", "invoice_id"
    )
    store_dir = new_scratch_path(spark, "features")
    feature_publishing.upsert_snapshot(
        read_table(spark, data_dir, "feature_log"), store_dir
    )
    return feature_publishing.serve_features(requests_df, store_dir)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that were valid at the time of each distinct request."""
    requests_df, log_df = (
        read_table(spark, data_dir, name)
        for name in ("feature_requests", "feature_log")
    )
    return feature_store.join_features_as_of(requests_df, log_df).drop("pushed_at")


def feature_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batches and check that each new invoice's served features match those computed for scoring."""
    computed_df = add_features(
        read_table(spark, data_dir, "new_invoices"),
        read_latest_lookups(spark, data_dir),
    )
    store_dir = new_scratch_path(spark, "features")
    feature_publishing.publish_batch_features(computed_df, store_dir)
    return feature_publishing.check_served_features(
        computed_df, store_dir, ["batch_date", "invoice_id"]
    )
