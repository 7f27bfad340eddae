"""Training jobs: an ad hoc job for analysts, and a scheduled job that publishes only models passing a quality gate.

Both write `models/<model name>/<version>` and a record of each run under `runs` in their output directory.
"""

import logging
import uuid
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhawk.operators.feature_store import filter_servable, to_serving_view
from tallyhawk.operators.features import (
    COMPACT_FEATURE_SET,
    FULL_FEATURE_SET,
    FeatureSet,
    add_features,
)
from tallyhawk.operators.forest import ForestParams
from tallyhawk.operators.lookups import Lookups, fit_lookups
from tallyhawk.operators.metrics import MIN_ROC_AUC, precision_recall_at
from tallyhawk.operators.profiling import sample_invoices
from tallyhawk.operators.scoring import Bundle
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.operators.training import (
    TrainingMetrics,
    bundle_detector,
    fit_detector,
    materialize_training_features,
)
from tallyhawk.plans.feature_publishing import (
    LABEL,
    publish_history_features,
    store_history_features,
)
from tallyhawk.plans.ingestion import stage_exports
from tallyhawk.session import run_concurrently
from tallyhawk.sources.bundles import publish_bundle, list_published_versions
from tallyhawk.sources.export_files import Exports
from tallyhawk.sources.files import Folder
from tallyhawk.sources.raw_exports import LOCATION_COLUMNS

log = logging.getLogger(__name__)

DEFAULT_MODEL_NAME = "invoice-screen"


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training job. The bundle is published to `model_dir` only if it was `promoted`."""

    bundle: Bundle
    metrics: TrainingMetrics
    model_dir: str
    promoted: bool


def train_bundle(
    ledger: DataFrame,
    output_dir: str,
    params: ForestParams = ForestParams(),
    *,
    feature_set: FeatureSet = FULL_FEATURE_SET,
    given: Lookups = Lookups(),
    model_name: str = DEFAULT_MODEL_NAME,
    version: str | None = None,
) -> TrainingRun:
    """Publish the ledger's features to `feature_store`, fit and evaluate a detector, and save its bundle.

    Lookups not provided in `given` (e.g. from `streaming.features.refresh_lookups`) are fitted on the ledger.
    If the version already exists, the published bundle is left unchanged and the run is recorded as not `promoted`.
    """
    spark = ledger.sparkSession
    model_dir = f"{output_dir}/models/{model_name}"
    store_dir = f"{output_dir}/feature_store"
    lookups = fit_lookups(ledger, given)
    features = add_features(repartition_if_small(ledger), lookups, feature_set)
    offline_features = store_history_features(
        features, store_dir, with_label=LABEL in ledger.columns
    )
    detector, _ = run_concurrently(
        spark,
        lambda: fit_detector(
            offline_features.drop("event_timestamp"), feature_set.columns, params
        ),
        lambda: _check_serving(
            offline_features, publish_history_features(offline_features, store_dir)
        ),
    )
    bundle = bundle_detector(detector, lookups, feature_set, version)
    metrics_at_k, is_published = run_concurrently(
        spark,
        lambda: precision_recall_at(detector.scores).collect(),
        lambda: publish_bundle(spark, bundle, model_dir),
    )
    run = TrainingRun(bundle, detector.metrics, model_dir, promoted=is_published)
    _log_run(
        spark,
        run,
        output_dir,
        precision_recall_at_k=[row.asDict() for row in metrics_at_k],
    )
    return run


def train_with_quality_gate(
    exports: Exports,
    output_dir: str,
    params: ForestParams = ForestParams(),
    *,
    min_roc_auc: float = MIN_ROC_AUC,
    model_name: str = DEFAULT_MODEL_NAME,
    version: str | None = None,
) -> TrainingRun:
    """Stage CSV exports, fit the eight-feature model, and publish it only if its ROC-AUC is at least `min_roc_auc`.

    ROC-AUC is undefined unless both label classes are present, and defaults to 0. If the version already exists,
    no bundle is saved and the run is recorded as not promoted.
    """
    spark = exports.spark
    model_dir = f"{output_dir}/models/{model_name}"
    staged = stage_exports(exports, f"{output_dir}/staging").invoices
    features, lookups = materialize_training_features(
        staged, COMPACT_FEATURE_SET, keep=LOCATION_COLUMNS
    )
    detector = fit_detector(
        features, COMPACT_FEATURE_SET.columns, params, key=LOCATION_COLUMNS
    )
    log.info("trained on %d staged records", detector.metrics.n_rows)
    if detector.metrics.roc_auc is None:
        detector = replace(
            detector, metrics=replace(detector.metrics, roc_auc=0.0, pr_auc=None)
        )

    bundle = bundle_detector(detector, lookups, COMPACT_FEATURE_SET, version)
    run = TrainingRun(
        bundle,
        detector.metrics,
        model_dir,
        promoted=detector.metrics.roc_auc >= min_roc_auc,
    )
    version_exists = bundle.version in list_published_versions(spark, model_dir)
    _log_run(
        spark,
        replace(run, promoted=run.promoted and not version_exists),
        output_dir,
        min_roc_auc=min_roc_auc,
    )
    promote(spark, run)
    return run


def promote(spark: SparkSession, run: TrainingRun) -> bool:
    """Publish a run's bundle if it passed the quality gate and is not already published. Safe to retry."""
    return run.promoted and publish_bundle(spark, run.bundle, run.model_dir)


def _check_serving(offline_features: DataFrame, snapshot: DataFrame) -> None:
    """Smoke-test feature serving by looking up one sampled invoice in the snapshot, as a scoring service would."""
    sample_row = sample_invoices(
        filter_servable(offline_features).select("invoice_id"), 1
    ).first()
    if sample_row is None:
        return
    served_rows = (
        to_serving_view(snapshot)
        .filter(col("invoice_id") == sample_row.invoice_id)
        .drop("event_timestamp")
        .collect()
    )
    if not served_rows:
        raise RuntimeError(
            f"the feature snapshot does not serve {sample_row.invoice_id}"
        )
    log.info("sample feature lookup: %s", *served_rows)


def _log_run(
    spark: SparkSession, run: TrainingRun, output_dir: str, **extra_fields: Any
) -> None:
    record = {
        "model_dir": run.model_dir,
        "model_version": run.bundle.version,
        "feature_columns": run.bundle.feature_set.columns,
        **run.bundle.training,
        "threshold": run.bundle.threshold,
        "promoted": run.promoted,
        **extra_fields,
    }
    Folder(spark, f"{output_dir}/runs").create_json(
        f"{run.bundle.version}-{uuid.uuid4().hex[:8]}.json", record
    )
    log.info("run %s: %s, %s", run.bundle.version, asdict(run.metrics), extra_fields)
