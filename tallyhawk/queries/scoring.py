"""Queries that score invoices with the published models and build review queues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallyhawk.functions import reasons
from tallyhawk.operators import review
from tallyhawk.operators.attribution import compute_feature_contributions
from tallyhawk.operators.drift import measure_batch_drift
from tallyhawk.operators.feature_store import join_features_as_of
from tallyhawk.operators.features import add_features
from tallyhawk.operators.feedback import rerank_by_feedback
from tallyhawk.operators.lookups import fit_lookups
from tallyhawk.operators.metrics import sweep_contamination
from tallyhawk.operators.precedents import find_precedents
from tallyhawk.operators.scoring import (
    filter_flagged,
    predict_vectors,
    score_invoices,
    score_with_live_model,
)
from tallyhawk.plans.evaluation import backtest_models, verify_saved_bundles
from tallyhawk.plans.nightly_review import score_and_export
from tallyhawk.schemas import QUEUE
from tallyhawk.sources.bundles import (
    read_models,
    read_latest_bundle,
    read_latest_lookups,
)
from tallyhawk.sources.chat_backends import ReplayChatBackend
from tallyhawk.sources.scratch import materialize, new_scratch_path
from tallyhawk.sources.tables import read_table

CONTAMINATION_PERCENTAGES = (1, 2, 3, 5, 10)


def anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and flag for each new invoice, using the latest model bundle."""
    scored = _score_with_latest_bundle(spark, data_dir, "new_invoices")
    return scored.select(
        "batch_date", "invoice_id", "raw_score", "anomaly_score", "is_flagged"
    )


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bundle's flag for each new invoice, with the vendor and amount needed for a payment run."""
    scored = _score_with_latest_bundle(spark, data_dir, "new_invoices")
    return scored.select(
        "batch_date", "invoice_id", "vendor", "amount_czk", "is_flagged"
    )


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason codes and text explaining why each new invoice may be suspicious."""
    features = add_features(
        read_table(spark, data_dir, "new_invoices"),
        read_latest_lookups(spark, data_dir),
    )
    codes_col = reasons.reason_codes().alias("codes")
    reason_col = reasons.reason_text().alias("reason")
    return features.select("batch_date", "invoice_id", codes_col, reason_col)


def score_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature score contributions for each new invoice flagged by the latest bundle."""
    bundle = read_latest_bundle(spark, data_dir)
    flagged = filter_flagged(
        score_invoices(read_table(spark, data_dir, "new_invoices"), bundle)
    )
    return compute_feature_contributions(
        flagged, bundle.forest, ["batch_date", "invoice_id"]
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 new invoices by anomaly score, with a review reason for each."""
    return review.build_queue(
        _score_with_latest_bundle(spark, data_dir, "new_invoices")
    )


def zscore_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 new invoices by absolute within-category amount z-score, without using a model."""
    lookups = fit_lookups(read_table(spark, data_dir, "invoices"))
    features = add_features(read_table(spark, data_dir, "new_invoices"), lookups)
    zscore_col = "amount_zscore_in_category"
    return review.build_queue(
        features.filter(isnotnull(zscore_col)), score=zscore_col, by_magnitude=True
    )


def feedback_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each queue, downweighting vendors whose earlier alerts were reviewed as false positives."""
    base_cols = ("run_date", "invoice_id", "anomaly_score")
    reranked = rerank_by_feedback(
        read_table(spark, data_dir, "scored_queue").select(
            *base_cols, "vendor", "is_anomaly"
        )
    )
    return reranked.select(
        *base_cols, "n_cleared", "n_confirmed", "weight", "adjusted_score", "rank"
    )


def score_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on every batch, with the recorded chat replies, and return the exported queues."""
    nightly_run = score_and_export(
        read_latest_bundle(spark, data_dir),
        read_table(spark, data_dir, "new_invoices"),
        read_table(spark, data_dir, "invoices"),
        new_scratch_path(spark, "nightly"),
        ReplayChatBackend(read_table(spark, data_dir, "chat_replies")),
    )
    return nightly_run.queues.selectExpr(
        "batch_date", "rank", *QUEUE, "n_invoices AS history_count", "explanation"
    )


def flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch flag counts and rates for the rule-based checks and the model."""
    return review.compute_review_load(
        _score_with_latest_bundle(spark, data_dir, "new_invoices")
    )


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's feature and score drift against the ledger, using the latest bundle."""
    batches, ledger = (
        read_table(spark, data_dir, name) for name in ("new_invoices", "invoices")
    )
    return measure_batch_drift(batches, ledger, read_latest_bundle(spark, data_dir))


def rules_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new invoices flagged by the rules, the model, both or neither, grouped by label and anomaly type."""
    return review.compare_rules_with_model(
        _score_with_latest_bundle(spark, data_dir, "new_invoices")
    )


def predict_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction or an error status for each distinct inference request."""
    predictions = predict_vectors(
        read_table(spark, data_dir, "inference_requests"), read_models(spark, data_dir)
    )
    return predictions.select("request_id", "status", "anomaly_score", "prediction")


def decision_audit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each past request with the live model and stored features available at request time."""
    requests, feature_log = (
        read_table(spark, data_dir, name)
        for name in ("feature_requests", "feature_log")
    )
    features = join_features_as_of(requests, feature_log, pushed_by_then=True)
    models = read_models(spark, data_dir)
    scored = score_with_live_model(
        features, models, "requested_at", scorable=isnotnull("event_timestamp")
    )
    return scored.select(
        "request_id",
        "model_version",
        "event_timestamp",
        "pushed_at",
        "anomaly_score",
        "is_flagged",
    )


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest bundle's precision and recall on the ledger at 1, 2, 3, 5 and 10% contamination."""
    scores = materialize(
        _score_with_latest_bundle(spark, data_dir, "invoices").select(
            "raw_score", "is_anomaly"
        )
    )
    return sweep_contamination(scores, CONTAMINATION_PERCENTAGES)


def model_versions_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest published models on the ledger, reporting quality gate results and disagreement with the latest."""
    return backtest_models(
        read_table(spark, data_dir, "invoices"), read_models(spark, data_dir)
    )


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each published model to its own directory, reload it, and summarise its contents and scores."""
    batches = read_table(spark, data_dir, "new_invoices")
    models = read_models(spark, data_dir)
    return verify_saved_bundles(batches, models, new_scratch_path(spark, "models"))


def similar_past_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most similar ledger invoices and their labels for each flagged new invoice."""
    batches, ledger = (
        read_table(spark, data_dir, name) for name in ("new_invoices", "invoices")
    )
    return find_precedents(batches, ledger, read_latest_bundle(spark, data_dir))


def _score_with_latest_bundle(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return score_invoices(
        read_table(spark, data_dir, table), read_latest_bundle(spark, data_dir)
    )
