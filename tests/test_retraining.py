"""Tests that candidate promotion depends on holdout metrics and that holdout batches never leak into training."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tallyhawk.operators.forest import ForestParams
from tallyhawk.operators.scoring import score_invoices
from tallyhawk.operators.training import (
    bundle_detector,
    fit_detector,
    materialize_training_features,
)
from tallyhawk.plans.history import read_history
from tallyhawk.plans.retraining import challenge_live_model
from tallyhawk.sources.bundles import (
    load_bundle,
    publish_bundle,
    list_published_versions,
    read_latest_bundle,
)
from tallyhawk.sources.tables import read_table
from tests.support import pairwise_roc_auc

STUMP_PARAMS = ForestParams(n_trees=1, max_samples=2)
FOREST_PARAMS = ForestParams(n_trees=40)
N_NIGHTS = 12


@pytest.fixture(scope="module")
def tables(spark, tiny_dir):
    return read_table(spark, tiny_dir, "invoices"), read_table(
        spark, tiny_dir, "new_invoices"
    )


@pytest.fixture(scope="module")
def poor_model(tables):
    """Return a single-split model whose version sorts after any timestamp-based version."""
    features_df, lookups = materialize_training_features(tables[0])
    return bundle_detector(
        fit_detector(features_df, params=STUMP_PARAMS), lookups, version="v1"
    )


def evaluate_challenger(
    ledger_df, batches_df, live_bundle, output_dir, params, min_roc_auc
):
    publish_bundle(ledger_df.sparkSession, live_bundle, f"{output_dir}/models")
    options = {"held_out_nights": N_NIGHTS, "min_roc_auc": min_roc_auc}
    result = challenge_live_model(
        ledger_df,
        batches_df,
        f"{output_dir}/models",
        str(output_dir),
        params,
        **options,
    )
    (run_record,) = (
        json.loads(path.read_text()) for path in output_dir.glob("runs/*.json")
    )
    assert vars(result).items() <= run_record.items()
    return result, F.col("batch_date") >= run_record["held_out_nights"][0]


def test_better_candidate_is_promoted_without_holdout_leakage(
    spark, tables, poor_model, tmp_path
):
    ledger_df, batches_df = tables
    result, is_holdout = evaluate_challenger(
        ledger_df, batches_df, poor_model, tmp_path / "first", FOREST_PARAMS, 0.6
    )
    model_dir = f"{tmp_path}/first/models"
    assert result.promoted and list_published_versions(spark, model_dir) == [
        "v1",
        result.candidate_version,
    ]

    history_df = read_history(spark, f"{tmp_path}/first/history")
    candidate = load_bundle(spark, model_dir)
    scored_pdf = (
        score_invoices(history_df.where(is_holdout), candidate).toArrow().to_pandas()
    )
    assert (
        scored_pdf.batch_date.nunique() == N_NIGHTS
        and result.n_train == history_df.count() - len(scored_pdf)
    )
    assert (result.n_holdout, result.candidate_flagged) == (
        len(scored_pdf),
        scored_pdf.is_flagged.sum(),
    )
    assert result.candidate_roc_auc == pytest.approx(
        pairwise_roc_auc(scored_pdf.raw_score, scored_pdf.is_anomaly)
    )

    masked_df = batches_df.withColumns(
        {col: when(~is_holdout, F.col(col)) for col in ("amount_czk", "is_anomaly")}
    )
    masked_result, _ = evaluate_challenger(
        ledger_df.repartition(3),
        masked_df,
        poor_model,
        tmp_path / "second",
        FOREST_PARAMS,
        0,
    )
    assert (
        masked_result.candidate_roc_auc,
        masked_result.live_roc_auc,
        masked_result.promoted,
    ) == (None, None, False)
    (run_record_path,) = tmp_path.glob("second/runs/*.json")
    assert json.loads(run_record_path.read_text())["metrics"] == pytest.approx(
        candidate.training["metrics"]
    )


def test_candidate_passing_quality_gate_is_not_promoted_if_worse_than_live_model(
    spark, tiny_dir, tables, tmp_path
):
    result, _ = evaluate_challenger(
        *tables,
        replace(read_latest_bundle(spark, tiny_dir), version="v1"),
        tmp_path,
        STUMP_PARAMS,
        0,
    )
    assert result.candidate_roc_auc < result.live_roc_auc and not result.promoted
    assert list_published_versions(spark, f"{tmp_path}/models") == ["v1"]


def test_rerun_in_same_output_directory_trains_on_new_ledger(
    spark, tables, poor_model, tmp_path
):
    ledger_df, batches_df = tables
    publish_bundle(spark, poor_model, f"{tmp_path}/models")
    first_run, second_run = (
        challenge_live_model(
            df,
            batches_df,
            f"{tmp_path}/models",
            str(tmp_path),
            STUMP_PARAMS,
            min_roc_auc=1.1,
        )
        for df in (ledger_df.where("hash(invoice_id) > 0"), ledger_df)
    )
    assert second_run.n_train > first_run.n_train
    assert ledger_df.join(
        read_history(spark, f"{tmp_path}/history"), "invoice_id", "left_anti"
    ).isEmpty()
