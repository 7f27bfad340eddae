"""Production inference: look up stored features by each request's invoice id, score them and log the decision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tallyhawk.operators.feature_store import to_serving_view
from tallyhawk.operators.joins import join_skewed
from tallyhawk.operators.ordering import get_latest_rows
from tallyhawk.operators.scoring import Bundle, add_raw_score, apply_threshold
from tallyhawk.plans.feature_publishing import open_snapshot
from tallyhawk.schemas import Schema, to_ddl
from tallyhawk.sources.key_ranges import KeyedTable
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.upserts import upsert
from tallyhawk.streaming.landing import update_store

DECISIONS = "decisions"
DECISION: Schema = {
    "request_id": "bigint",
    "invoice_id": "string",
    "found": "boolean",
    "model_version": "string",
    "event_timestamp": "timestamp",
    "pushed_at": "timestamp",
    "anomaly_score": "double",
    "prediction": "int",
}


def answer_requests(
    requests: DataFrame, output_dir: str, feature_store_dir: str, bundle: Bundle
) -> None:
    """Write a decision for each pending request to the decision log, then stop.

    Each micro-batch is served from the current feature snapshot and reads only the key ranges it needs. A request that
    was already processed keeps its original decision, and one without a `request_id` is ignored.
    """

    def update(store: TableStore, batch_df: DataFrame) -> None:
        valid_requests = batch_df.filter("request_id IS NOT NULL").select(
            "request_id", "invoice_id"
        )
        new_requests = get_latest_rows(valid_requests, ["request_id"], ["invoice_id"])
        if DECISIONS in store:
            existing_decisions = KeyedTable(store, DECISIONS, "request_id").rows_for(
                valid_requests
            )
            new_requests = new_requests.join(
                existing_decisions, "request_id", "left_anti"
            )
        new_requests = materialize(new_requests)
        features = open_snapshot(store.spark, feature_store_dir).rows_for(new_requests)
        upsert(
            store,
            DECISIONS,
            score_requests(new_requests, features, bundle),
            ["request_id"],
            key="request_id",
        )

    update_store(requests, output_dir, update)


def score_requests(
    requests: DataFrame, features: DataFrame, bundle: Bundle
) -> DataFrame:
    """Return a `DECISION` row per request, given at most one feature row per invoice, using the serving types.

    Each invoice is scored once, however often it is requested. `prediction` is -1 for an anomaly and 1 otherwise. For a
    null or unknown id, `found` is false and the timestamps, score and prediction are null.
    """
    pushed_at = (
        "pushed_at"
        if "pushed_at" in features.columns
        else "timestamp(NULL) AS pushed_at"
    )
    scored = apply_threshold(
        add_raw_score(to_serving_view(features, pushed_at), bundle.forest),
        bundle.threshold,
    )
    predictions = scored.selectExpr(
        "invoice_id",
        "event_timestamp",
        "pushed_at",
        "anomaly_score",
        "1 - 2 * is_flagged AS prediction",
    )
    decisions = join_skewed(
        requests, materialize(predictions), ["invoice_id"], row_id="request_id"
    )
    metadata_columns = {
        "found": isnotnull("event_timestamp"),
        "model_version": lit(bundle.version),
    }
    return decisions.withColumns(metadata_columns).select(*DECISION)


def read_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the last committed version of the decision log."""
    store = TableStore(spark, output_dir)
    return (
        store.read(DECISIONS)
        if DECISIONS in store
        else spark.createDataFrame([], to_ddl(DECISION))
    )
