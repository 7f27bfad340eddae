"""Champion/challenger retraining: a candidate must match or beat the live model on the latest batches to replace it."""

import logging
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tallyhawk.operators.features import FULL_FEATURE_SET, FeatureSet
from tallyhawk.operators.forest import ForestParams
from tallyhawk.operators.metrics import MIN_ROC_AUC
from tallyhawk.operators.scoring import Bundle, Models
from tallyhawk.operators.training import (
    bundle_detector,
    fit_detector,
    materialize_training_features,
)
from tallyhawk.plans.evaluation import backtest_models
from tallyhawk.plans.history import merge_ledger_and_batches
from tallyhawk.session import run_concurrently
from tallyhawk.sources.bundles import load_bundle, publish_bundle
from tallyhawk.sources.files import Folder
from tallyhawk.sources.scratch import materialize

log = logging.getLogger(__name__)

HELD_OUT_NIGHTS = 5


@dataclass(frozen=True)
class ModelComparison:
    """Holdout metrics for both models and the promotion decision. ROC-AUC is None unless both classes are present."""

    live_version: str
    candidate_version: str
    n_train: int
    n_holdout: int
    n_anomalies: int
    live_flagged: int
    candidate_flagged: int
    live_roc_auc: float | None
    candidate_roc_auc: float | None
    min_roc_auc: float
    promoted: bool


def challenge_live_model(
    history: DataFrame,
    batches: DataFrame,
    model_dir: str,
    output_dir: str,
    params: ForestParams = ForestParams(),
    *,
    held_out_nights: int = HELD_OUT_NIGHTS,
    min_roc_auc: float = MIN_ROC_AUC,
    feature_set: FeatureSet = FULL_FEATURE_SET,
) -> ModelComparison:
    """Merge the batches into the history, train a candidate, and compare it with the live model on a holdout set.

    The latest `held_out_nights` batch dates are held out from training. The candidate becomes the latest version in
    `model_dir` only if its ROC-AUC reaches both `min_roc_auc` and the live model's. The output directory holds the
    merged `history`, which later runs update, and a record of each decision under `runs`.
    """
    spark = history.sparkSession
    live, merged_history, holdout_dates = run_concurrently(
        spark,
        lambda: load_bundle(spark, model_dir),
        lambda: merge_ledger_and_batches(history, batches, f"{output_dir}/history"),
        lambda: batches.select("batch_date")
        .dropna()
        .distinct()
        .orderBy(desc("batch_date"))
        .take(held_out_nights),
    )
    is_held_out = (
        col("batch_date")
        .isin([row.batch_date for row in holdout_dates])
        .eqNullSafe(True)
    )
    (features, lookups), holdout = run_concurrently(
        spark,
        lambda: materialize_training_features(
            merged_history.filter(~is_held_out), feature_set
        ),
        lambda: materialize(merged_history.filter(is_held_out)),
    )
    detector = fit_detector(features, feature_set.columns, params)
    candidate = bundle_detector(detector, lookups, feature_set)
    # The version that sorts last is live, so the candidate must sort after it even if its name is not a timestamp.
    candidate = replace(candidate, version=max(candidate.version, f"{live.version}.1"))

    comparison = _compare_models(
        holdout, live, candidate, detector.metrics.n_rows, min_roc_auc
    )
    record = {
        "model_dir": model_dir,
        "held_out_nights": sorted(row.batch_date.isoformat() for row in holdout_dates),
        **asdict(comparison),
        **candidate.training,
    }
    Folder(spark, f"{output_dir}/runs").create_json(
        f"{candidate.version}-{uuid.uuid4().hex[:8]}.json", record
    )
    log.info("%s", comparison)
    if comparison.promoted and not publish_bundle(spark, candidate, model_dir):
        raise FileExistsError(
            f"another job has published {candidate.version} in {model_dir} meanwhile"
        )
    return comparison


def _compare_models(
    holdout: DataFrame,
    live: Bundle,
    candidate: Bundle,
    n_train: int,
    min_roc_auc: float,
) -> ModelComparison:
    metrics, n_anomalies = run_concurrently(
        holdout.sparkSession,
        lambda: backtest_models(holdout, Models.of([live, candidate])).collect(),
        lambda: holdout.filter("is_anomaly = 1").count(),
    )
    live_metrics, candidate_metrics = sorted(metrics, key=lambda row: row.model_version)
    return ModelComparison(
        live_version=live.version,
        candidate_version=candidate.version,
        n_train=n_train,
        n_holdout=candidate_metrics.n_rows,
        n_anomalies=n_anomalies,
        live_flagged=live_metrics.n_flagged,
        candidate_flagged=candidate_metrics.n_flagged,
        live_roc_auc=live_metrics.roc_auc,
        candidate_roc_auc=candidate_metrics.roc_auc,
        min_roc_auc=min_roc_auc,
        promoted=candidate_metrics.roc_auc is not None
        and candidate_metrics.roc_auc >= max(min_roc_auc, live_metrics.roc_auc),
    )
