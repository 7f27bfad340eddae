"""Queries that train and evaluate detectors. The trees are randomised, so there is no reference SQL."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhawk.operators.feature_store import get_features_at_cutoff
from tallyhawk.operators.forest import grow_trees
from tallyhawk.operators.joins import prefilter_by_keys
from tallyhawk.operators.metrics import MIN_ROC_AUC
from tallyhawk.operators.ordering import get_latest_rows
from tallyhawk.operators.training import fit_detector, materialize_training_features
from tallyhawk.plans import evaluation
from tallyhawk.plans.nightly_review import train_then_review
from tallyhawk.plans.retraining import challenge_live_model
from tallyhawk.plans.training import promote, train_with_quality_gate, train_bundle
from tallyhawk.schemas import FEATURES
from tallyhawk.sources.bundles import (
    load_bundle,
    publish_bundle,
    list_published_versions,
    read_latest_bundle,
)
from tallyhawk.sources.export_files import ExportTable
from tallyhawk.sources.scratch import materialize, new_scratch_path
from tallyhawk.sources.tables import read_table

FEATURE_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the ledger and return its tree nodes."""
    features, _ = materialize_training_features(read_table(spark, data_dir, "invoices"))
    nodes, _ = grow_trees(features, FEATURES)
    return nodes


def iforest_training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the ledger without labels, score every invoice and flag the top 3%."""
    features, _ = materialize_training_features(
        read_table(spark, data_dir, "invoices").drop("is_anomaly")
    )
    return fit_detector(features).scores


def train_from_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a detector on the stored features as of the end of 2024 and return the training scores."""
    features = materialize(
        get_features_at_cutoff(
            read_table(spark, data_dir, "feature_log"), FEATURE_CUTOFF
        )
    )
    return fit_detector(features).scores.drop("anomaly_score")


def train_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst's training job on the ledger and summarise the saved bundle in one row."""
    run = train_bundle(
        read_table(spark, data_dir, "invoices"), new_scratch_path(spark, "training")
    )
    bundle = load_bundle(spark, run.model_dir, run.bundle.version)
    lookup_entries = bundle.lookups.vendor_counts.unionByName(
        bundle.lookups.category_index, allowMissingColumns=True
    )
    n_vendors, n_categories = lookup_entries.agg(
        count("vendor"), count("category")
    ).first()
    return _one_row(
        spark,
        n_rows=(run.metrics.n_rows, "bigint"),
        n_anomalies=(run.metrics.n_anomalies, "bigint"),
        n_vendors=(n_vendors, "bigint"),
        n_categories=(n_categories, "bigint"),
        feature_columns=(list(bundle.feature_set.columns), "array<string>"),
        n_trees=(bundle.forest.n_trees, "int"),
        threshold=(bundle.threshold, "double"),
        n_flagged=(run.metrics.n_flagged, "bigint"),
        roc_auc=(run.metrics.roc_auc, "double"),
        pr_auc=(run.metrics.pr_auc, "double"),
    )


def train_gate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled training job on the raw exports, retry its publishing step, and summarise it in one row."""
    exports = ExportTable(read_table(spark, data_dir, "invoice_csv_lines"))
    run = train_with_quality_gate(exports, new_scratch_path(spark, "training"))
    promote(spark, run)
    return _one_row(
        spark,
        n_rows=(run.metrics.n_rows, "bigint"),
        n_labelled=(run.metrics.n_labelled, "bigint"),
        n_anomalies=(run.metrics.n_anomalies, "bigint"),
        n_features=(len(run.bundle.feature_set.columns), "int"),
        min_roc_auc=(MIN_ROC_AUC, "double"),
        roc_auc=(run.metrics.roc_auc, "double"),
        pr_auc=(run.metrics.pr_auc, "double"),
        promoted=(run.promoted, "boolean"),
        n_published=(len(list_published_versions(spark, run.model_dir)), "int"),
    )


def train_and_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the ledger and use it to select the top 25 new invoices for review."""
    ledger, batches = (
        read_table(spark, data_dir, name) for name in ("invoices", "new_invoices")
    )
    return train_then_review(ledger, batches, new_scratch_path(spark, "training"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a new model on the ledger and on a holdout set: the latest version of each invoice not in the ledger."""
    ledger, batches = (
        read_table(spark, data_dir, name) for name in ("invoices", "new_invoices")
    )
    overlap = prefilter_by_keys(ledger, batches, ["invoice_id"])
    holdout = get_latest_rows(batches, ["invoice_id"], ["batch_date"]).join(
        overlap, "invoice_id", "left_anti"
    )
    return evaluation.evaluate_on_holdout(ledger, holdout)


def retrain_against_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run retraining and return a one-row comparison of the candidate and live models on the last five batches."""
    ledger, batches = (
        read_table(spark, data_dir, name) for name in ("invoices", "new_invoices")
    )
    model_dir = new_scratch_path(spark, "models")
    publish_bundle(spark, read_latest_bundle(spark, data_dir), model_dir)
    comparison = challenge_live_model(
        ledger, batches, model_dir, new_scratch_path(spark, "retraining")
    )
    return _one_row(
        spark,
        live_version=(comparison.live_version, "string"),
        n_train=(comparison.n_train, "bigint"),
        n_holdout=(comparison.n_holdout, "bigint"),
        n_anomalies=(comparison.n_anomalies, "bigint"),
        live_flagged=(comparison.live_flagged, "bigint"),
        candidate_flagged=(comparison.candidate_flagged, "bigint"),
        live_roc_auc=(comparison.live_roc_auc, "double"),
        candidate_roc_auc=(comparison.candidate_roc_auc, "double"),
        promoted=(comparison.promoted, "boolean"),
    )


def forest_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality and stability of forests with 50, 100, 200 and 400 trees on the ledger."""
    return evaluation.sweep_forest_sizes(read_table(spark, data_dir, "invoices"))


def _one_row(spark: SparkSession, **typed_values: tuple[object, str]) -> DataFrame:
    columns = (
        lit(value).cast(sql_type).alias(name)
        for name, (value, sql_type) in typed_values.items()
    )
    return spark.range(0, 1, numPartitions=1).select(*columns)
