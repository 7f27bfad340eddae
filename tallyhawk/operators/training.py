"""Detector training: lookups, features, scaler, forest and threshold. Labels are used only for evaluation."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhawk.operators import metrics
from tallyhawk.operators.features import FULL_FEATURE_SET, FeatureSet, add_features
from tallyhawk.operators.forest import Forest, ForestParams, fit_forest
from tallyhawk.operators.lookups import Lookups, fit_lookups
from tallyhawk.operators.scaling import count_and_fit_scaler
from tallyhawk.operators.scoring import Bundle, add_raw_score, apply_threshold
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.schemas import FEATURES
from tallyhawk.sources.scratch import materialize

VERSION_FORMAT = "%Y%m%dT%H%M%S"


@dataclass(frozen=True)
class TrainingMetrics:
    """A detector's in-sample metrics. The AUC fields are None when they are undefined for the labels."""

    n_rows: int
    n_labelled: int
    n_anomalies: int
    n_flagged: int
    roc_auc: float | None
    pr_auc: float | None


@dataclass(frozen=True)
class Detector:
    """A fitted forest and its threshold. `scores` holds the scored training rows, without the feature columns."""

    params: ForestParams
    forest: Forest
    threshold: float
    metrics: TrainingMetrics
    scores: DataFrame


def materialize_training_features(
    invoices: DataFrame,
    feature_set: FeatureSet = FULL_FEATURE_SET,
    *,
    keep: Sequence[str] = ("invoice_id",),
    prefit_lookups: Lookups = Lookups(),
) -> tuple[DataFrame, Lookups]:
    """Materialize the features with the `keep` columns and the label, if present, so the joins run only once.

    Lookups missing from `prefit_lookups` are fitted on the invoices. Returns the features and all three lookups.
    """
    lookups = fit_lookups(invoices, prefit_lookups)
    features = add_features(repartition_if_small(invoices), lookups, feature_set)
    label_cols = ["is_anomaly"] if "is_anomaly" in invoices.columns else []
    return materialize(features.select(*keep, *label_cols, *FEATURES)), lookups


def fit_detector(
    features: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    params: ForestParams = ForestParams(),
    key: Sequence[str] = ("invoice_id",),
) -> Detector:
    """Fit a forest on materialized features, score every row, and set the threshold at the exact score quantile."""
    n_rows, scaler = count_and_fit_scaler(features, feature_cols)
    forest = fit_forest(features, feature_cols, params, key, measured=(n_rows, scaler))
    scores = materialize(add_raw_score(features, forest).drop(*FEATURES))
    thresholds = metrics.build_threshold_table(scores, score="raw_score", n_rows=n_rows)
    stats = thresholds.agg(
        *metrics.cutoff_aggregates(params.contamination), *metrics.ranking_aggregates()
    ).first()
    training_metrics = TrainingMetrics(
        n_rows=stats.n_scores,
        n_labelled=stats.n_labelled,
        n_anomalies=stats.n_positive,
        n_flagged=stats.n_above,
        roc_auc=stats.roc_auc,
        pr_auc=stats.pr_auc,
    )
    return Detector(
        params,
        forest,
        stats.threshold,
        training_metrics,
        apply_threshold(scores, stats.threshold),
    )


def bundle_detector(
    detector: Detector,
    lookups: Lookups,
    feature_set: FeatureSet = FULL_FEATURE_SET,
    version: str | None = None,
) -> Bundle:
    """Package a detector with its lookups, parameters and metrics. The version defaults to the current UTC time."""
    now = datetime.now(UTC)
    return Bundle(
        version=version or now.strftime(VERSION_FORMAT),
        published_at=now,
        feature_set=feature_set,
        lookups=lookups,
        forest=detector.forest,
        contamination=detector.params.contamination,
        threshold=detector.threshold,
        training={
            "trained_on": now.date().isoformat(),
            "params": asdict(detector.params),
            "metrics": asdict(detector.metrics),
        },
    )
