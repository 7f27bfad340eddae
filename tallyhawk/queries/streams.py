"""Queries that backfill the streaming jobs from the tables. Each job is stopped halfway and restarted."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators.feature_store import to_serving_view
from tallyhawk.plans.feature_publishing import read_snapshot, upsert_snapshot
from tallyhawk.schemas import TABLES
from tallyhawk.sources.bundles import read_latest_bundle
from tallyhawk.sources.scratch import new_scratch_path
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.tables import read_table
from tallyhawk.streaming.decisions import answer_requests, read_decisions
from tallyhawk.streaming.duplicates import alert_on_duplicates
from tallyhawk.streaming.features import (
    read_refreshed_lookups,
    refresh_lookups,
    refresh_snapshot,
)
from tallyhawk.streaming.landing import read_landing, replay
from tallyhawk.streaming.scoring import (
    read_scores,
    refresh_standing_queue,
    score_arrivals,
)


def score_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new invoices as each batch arrives and return their scores, flags and reasons."""
    job = partial(score_arrivals, bundle=read_latest_bundle(spark, data_dir))
    output_dir = _backfill(spark, data_dir, "new_invoices", "batch_date", job)
    return read_scores(spark, output_dir).select(
        "batch_date",
        "invoice_id",
        "vendor",
        "amount_czk",
        "issued_on",
        "anomaly_score",
        "is_flagged",
        "reason",
    )


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 invoices after all scoring runs, using the latest score for each invoice."""
    store_dir = _backfill(
        spark, data_dir, "scored_queue", "run_date", refresh_standing_queue
    )
    return TableStore(spark, store_dir).read("queue")


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of new invoices with the same vendor and amount within seven days, across all batches."""
    store_dir = _backfill(
        spark, data_dir, "new_invoices", "batch_date", alert_on_duplicates
    )
    return TableStore(spark, store_dir).read("alerts")


def stream_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving view of the feature snapshot after all feature pushes."""
    store_dir = _backfill(spark, data_dir, "feature_log", "pushed_at", refresh_snapshot)
    return to_serving_view(read_snapshot(spark, store_dir), "pushed_at")


def stream_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor counts and category statistics over the ledger and the first record of each new invoice ID."""
    job = partial(refresh_lookups, history=read_table(spark, data_dir, "invoices"))
    store_dir = _backfill(spark, data_dir, "new_invoices", "batch_date", job)
    lookups = read_refreshed_lookups(spark, store_dir)
    vendors = lookups.vendor_counts.selectExpr(
        "'vendor' AS lookup", "vendor AS name", "n_invoices"
    )
    categories = lookups.category_stats.selectExpr(
        "'category' AS lookup", "category AS name", "* EXCEPT (category)"
    )
    return vendors.unionByName(categories, allowMissingColumns=True)


def predict_by_invoice_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests from the feature store and return the decision log with model and feature lineage."""
    store_dir = new_scratch_path(spark, "features")
    upsert_snapshot(read_table(spark, data_dir, "feature_log"), store_dir)
    job = partial(
        answer_requests,
        feature_store_dir=store_dir,
        bundle=read_latest_bundle(spark, data_dir),
    )
    return read_decisions(
        spark, _backfill(spark, data_dir, "feature_requests", "requested_at", job)
    )


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrival_col: str,
    job: Callable[[DataFrame, str], None],
) -> str:
    """Replay a table through `job(stream, output_dir)` and return the output directory."""
    landing_dir = new_scratch_path(spark, "landing")
    output_dir = new_scratch_path(spark, "stream")

    def process_available_files() -> None:
        job(read_landing(spark, landing_dir, TABLES[table]), output_dir)

    replay(
        read_table(spark, data_dir, table),
        arrival_col,
        landing_dir,
        process_available_files,
    )
    return output_dir
