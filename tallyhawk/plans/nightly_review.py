"""Nightly jobs that score new invoices and export CSV review queues for financial controllers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhawk.operators.explanations import explain_rows, with_grounding
from tallyhawk.operators.features import FULL_FEATURE_SET, FeatureSet
from tallyhawk.operators.forest import ForestParams
from tallyhawk.operators.review import QUEUE_LENGTH, build_queue, compute_review_load
from tallyhawk.operators.scoring import Bundle, score_invoices
from tallyhawk.operators.training import (
    bundle_detector,
    fit_detector,
    materialize_training_features,
)
from tallyhawk.plans.feature_publishing import (
    check_served_features,
    publish_batch_features,
)
from tallyhawk.plans.training import DEFAULT_MODEL_NAME
from tallyhawk.plans.vendor_digests import refresh_digests
from tallyhawk.schemas import QUEUE
from tallyhawk.session import run_concurrently
from tallyhawk.sources.bundles import load_bundle, publish_bundle
from tallyhawk.sources.chat_backends import ChatBackend
from tallyhawk.sources.csv_files import write_queue_files
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore

log = logging.getLogger(__name__)

EXPLAINED_QUEUE = {**QUEUE, "explanation": "string"}


@dataclass(frozen=True)
class NightlyReview:
    """The stored results of a nightly run.

    `queues` includes each explanation's prompt and `grounding` check. `load` holds the flagged and total row counts per
    batch, and `parity_failures` holds the rows whose computed features differ from those served for their id.
    """

    queues: DataFrame
    load: DataFrame
    parity_failures: DataFrame
    files: list[str]


def score_and_export(
    bundle: Bundle,
    batches: DataFrame,
    history: DataFrame,
    output_dir: str,
    backend: ChatBackend | None = None,
    queue_length: int = QUEUE_LENGTH,
) -> NightlyReview:
    """Score batches with a frozen bundle and export each batch's queue, with explanations, to `review_queue`.

    The batches are scored once and written to the `report` store. Their features are upserted into `feature_store` and
    checked for parity with the served values. History summaries for the queued vendors are cached in `vendor_digests`
    for later runs. A rerun overwrites the report and the files for its batch dates.
    """
    spark = batches.sparkSession
    report = TableStore(spark, f"{output_dir}/report")
    scored = report.replace("scored", score_invoices(batches, bundle))

    def export_queues() -> tuple[DataFrame, list[str]]:
        top_rows = materialize(build_queue(scored, queue_length, per=["batch_date"]))
        digests = refresh_digests(history, top_rows, f"{output_dir}/vendor_digests")
        return run_concurrently(
            spark, lambda: explain_and_write(top_rows, digests.current), digests.save
        )[0]

    def explain_and_write(
        top_rows: DataFrame, digests: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        queues = report.replace(
            "queues", with_grounding(explain_rows(top_rows, history, backend, digests))
        )
        return queues, write_queue_files(
            queues, "batch_date", EXPLAINED_QUEUE, f"{output_dir}/review_queue"
        )

    def publish_features() -> DataFrame:
        publish_batch_features(scored, f"{output_dir}/feature_store")
        parity = check_served_features(
            scored, f"{output_dir}/feature_store", ["batch_date", "invoice_id"]
        )
        return report.replace("parity_failures", parity.filter("NOT is_match"))

    (queues, files), parity_failures, review_load = run_concurrently(
        spark,
        export_queues,
        publish_features,
        lambda: report.replace("load", compute_review_load(scored)),
    )
    report.commit(model_version=bundle.version)
    log.info(
        "model %s filled %d review queues in %s/review_queue",
        bundle.version,
        len(files),
        output_dir,
    )
    return NightlyReview(queues, review_load, parity_failures, files)


def train_then_review(
    ledger: DataFrame,
    batches: DataFrame,
    output_dir: str,
    params: ForestParams = ForestParams(),
    queue_length: int = QUEUE_LENGTH,
    *,
    feature_set: FeatureSet = FULL_FEATURE_SET,
) -> DataFrame:
    """Train on the ledger, save and reload the bundle, and use it to rank all batches in a single queue.

    The queue is returned and also written to `review_queue` as one CSV file under the training date.
    """
    spark = ledger.sparkSession
    model_dir = f"{output_dir}/models/{DEFAULT_MODEL_NAME}"
    features, lookups = materialize_training_features(ledger, feature_set)
    trained_bundle = bundle_detector(
        fit_detector(features, feature_set.columns, params), lookups, feature_set
    )
    if not publish_bundle(spark, trained_bundle, model_dir):
        raise FileExistsError(
            f"another run has just published version {trained_bundle.version} in {model_dir}"
        )
    bundle = load_bundle(spark, model_dir, trained_bundle.version)

    queue = materialize(build_queue(score_invoices(batches, bundle), queue_length))
    dated_queue = queue.withColumn("review_date", lit(bundle.published_at.date()))
    write_queue_files(
        dated_queue,
        "review_date",
        {"batch_date": "date", **QUEUE},
        f"{output_dir}/review_queue",
    )
    return queue
