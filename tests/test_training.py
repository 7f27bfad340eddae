"""Tests for the training jobs and experiments, evaluated against the sample data labels."""

import csv
import json
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, regexp_replace

from tallyhawk.operators.forest import ForestParams
from tallyhawk.operators.scoring import score_invoices
from tallyhawk.plans import training
from tallyhawk.plans.feature_publishing import read_feature_table, read_snapshot
from tallyhawk.plans.nightly_review import score_and_export, train_then_review
from tallyhawk.queries import training as queries
from tallyhawk.schemas import FEATURES
from tallyhawk.sources.bundles import (
    load_bundle,
    list_published_versions,
    read_latest_bundle,
)
from tallyhawk.sources.export_files import ExportTable
from tallyhawk.sources.tables import read_table
from tests.event_log import recorded_work
from tests.support import (
    batches,
    collect_column,
    invoices,
    pairwise_roc_auc,
    collect_records,
    run_sql,
)

SMALL_FOREST_PARAMS = ForestParams(
    n_trees=30, max_samples=64, contamination=0.05, seed=3
)


def read_run_records(output_dir):
    return [
        json.loads(path.read_text()) for path in sorted(output_dir.glob("runs/*.json"))
    ]


def read_csv_records(path):
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


@pytest.fixture(scope="module")
def screened(spark, small_dir):
    labels = read_table(spark, small_dir, "invoices").select("invoice_id", "is_anomaly")
    return (
        queries.iforest_training_scores(spark, small_dir)
        .join(labels, "invoice_id", "full")
        .toArrow()
        .to_pandas()
    )


def test_forest_fitted_on_edge_case_data_is_well_formed(spark, as_if_huge, hostile_dir):
    nodes = {
        (row.tree_no, row.node_no): row
        for row in queries.iforest_fit(spark, hostile_dir).collect()
    }
    assert [nodes[tree_no, 1].n_samples for tree_no in range(200)] == [256] * 200
    for (tree_no, node_no), node in nodes.items():
        child_keys = ((tree_no, 2 * node_no), (tree_no, 2 * node_no + 1))
        child_sizes = [nodes[key].n_samples for key in child_keys if key in nodes]
        if node.feature_pos == -1:
            assert not child_sizes and node.cut == 0
        else:
            assert (
                len(child_sizes) == 2
                and sum(child_sizes) == node.n_samples
                and min(child_sizes) > 0
                and node_no < 256
            )


def test_screening_flags_top_three_percent_and_detects_known_anomalies(screened):
    threshold = np.quantile(screened.raw_score, 0.97)
    assert screened.raw_score.between(0, 1).all()
    assert screened.anomaly_score.to_numpy() == pytest.approx(
        screened.raw_score - threshold, abs=1e-12
    )
    assert (screened.is_flagged == (screened.anomaly_score > 0)).all()
    assert screened.is_flagged.sum() == math.ceil(0.03 * (len(screened) - 1))
    assert pairwise_roc_auc(screened.raw_score, screened.is_anomaly) >= 0.85


def test_training_summary_matches_unlabelled_screening(spark, small_dir, screened):
    summary = queries.train_model_bundle(spark, small_dir).first()
    counts_sql = "SELECT count(*), count(*) FILTER (is_anomaly = 1), count(DISTINCT vendor), count(DISTINCT category)"
    assert summary[:4] == tuple(
        run_sql(small_dir, f"{counts_sql} FROM invoices").to_pylist()[0].values()
    )
    assert (summary.feature_columns, summary.n_trees) == (list(FEATURES), 200)
    assert (summary.threshold, summary.n_flagged, summary.roc_auc) == pytest.approx(
        (
            np.quantile(screened.raw_score, 0.97),
            screened.is_flagged.sum(),
            pairwise_roc_auc(screened.raw_score, screened.is_anomaly),
        )
    )


def test_smaller_forests_have_comparable_quality(spark, small_dir, screened):
    by_size = {
        row.n_trees: row
        for row in queries.forest_size_sweep(spark, small_dir).collect()
    }
    assert by_size.keys() == {50, 100, 200, 400} and by_size[400].overlap == 1
    assert by_size[200].threshold == pytest.approx(
        np.quantile(screened.raw_score, 0.97)
    )
    for row in by_size.values():
        assert row.n_rows == len(screened) and row.n_flagged <= math.ceil(
            0.03 * row.n_rows
        )
        assert row.roc_auc >= 0.85 and 0.7 < row.overlap <= 1


def test_model_passes_quality_gate_on_holdout_set(spark, small_dir, screened):
    splits = {
        row.split_name: row
        for row in queries.holdout_evaluation(spark, small_dir).collect()
    }
    holdout_counts_sql = """
        SELECT count(*), count(is_anomaly), count(*) FILTER (is_anomaly = 1)
        FROM (FROM new_invoices ANTI JOIN invoices USING (invoice_id)
              QUALIFY batch_date = max(batch_date) OVER (PARTITION BY invoice_id))"""
    assert splits["holdout"][1:4] == tuple(
        run_sql(small_dir, holdout_counts_sql).to_pylist()[0].values()
    )
    assert (
        splits["holdout"].passes_gate
        and 0 < splits["holdout"].n_flagged < 0.15 * splits["holdout"].n_rows
    )
    assert (splits["train"].n_rows, splits["train"].n_flagged) == (
        len(screened),
        screened.is_flagged.sum(),
    )


def test_train_and_review_queues_mostly_confirmed_anomalies(spark, small_dir):
    labels = read_table(spark, small_dir, "new_invoices").select(
        "batch_date", "invoice_id", "is_anomaly"
    )
    queue_df = queries.train_and_review(spark, small_dir).join(
        labels, ["batch_date", "invoice_id"]
    )
    scores = collect_column(queue_df, "anomaly_score", order="rank")
    assert len(scores) == 25 and scores == sorted(scores, reverse=True)
    assert queue_df.agg(avg("is_anomaly")).first()[0] > 0.5


def test_training_from_feature_store_is_point_in_time_correct(
    spark, any_scale, hostile_dir
):
    latest_records_sql = """
        SELECT invoice_id, event_timestamp, pushed_at FROM feature_log
        WHERE pushed_at <= '2025-01-01' AND event_timestamp BETWEEN '2024-01-02' AND '2025-01-01'
        QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_timestamp DESC, pushed_at DESC) = 1
        ORDER BY invoice_id"""
    scored_df = queries.train_from_feature_store(spark, hostile_dir).orderBy(
        "invoice_id"
    )
    assert (
        collect_records(scored_df.drop("raw_score", "is_flagged"))
        == run_sql(hostile_dir, latest_records_sql).to_pylist()
    )
    scores = np.array(collect_column(scored_df, "raw_score"))
    assert collect_column(scored_df, "is_flagged") == list(
        scores > np.quantile(scores, 0.97)
    )


def test_train_bundle_writes_features_run_record_and_bundle(spark, tiny_dir, tmp_path):
    ledger = read_table(spark, tiny_dir, "invoices")
    run = training.train_bundle(
        ledger, str(tmp_path), SMALL_FOREST_PARAMS, model_name="trial", version="v1"
    )
    assert (
        read_feature_table(spark, f"{tmp_path}/feature_store").count() == ledger.count()
    )
    assert (
        read_snapshot(spark, f"{tmp_path}/feature_store").count()
        == ledger.where("issued_on IS NOT NULL").count()
    )

    (record,) = read_run_records(tmp_path)
    assert record["params"] == vars(SMALL_FOREST_PARAMS) and record["metrics"] == vars(
        run.metrics
    )
    assert [entry["k"] for entry in record["precision_recall_at_k"]] == [
        50,
        100,
        200,
        500,
    ]
    rescored_df = score_invoices(
        ledger, load_bundle(spark, f"{tmp_path}/models/trial", "v1")
    )
    assert (
        rescored_df.where("is_flagged = 1").count()
        == run.metrics.n_flagged
        == math.ceil(0.05 * (ledger.count() - 1))
    )


def test_run_writes_features_twice_and_rerun_of_same_version_is_not_promoted(
    spark, tiny_dir, tmp_path
):
    ledger = read_table(spark, tiny_dir, "invoices")
    with recorded_work(spark) as metrics:
        first_run = training.train_bundle(
            ledger, str(tmp_path), ForestParams(n_trees=5), version="v1"
        )
    write_plans = [
        plan.splitlines()[1:3]
        for plan in metrics.plans
        if "InsertIntoHadoopFsRelationCommand" in plan
    ]
    assert sum("days_to_due" in "".join(plan_lines) for plan_lines in write_plans) == 2

    rerun = training.train_bundle(
        ledger, str(tmp_path), ForestParams(n_trees=9), version="v1"
    )
    assert (
        first_run.promoted
        and not rerun.promoted
        and load_bundle(spark, first_run.model_dir).forest.n_trees == 5
    )
    assert {
        record["params"]["n_trees"]: record["promoted"]
        for record in read_run_records(tmp_path)
    } == {5: True, 9: False}


def test_scheduled_job_passes_quality_gate_on_sample_exports(spark, small_dir):
    summary = queries.train_gate_publish(spark, small_dir).first()
    assert (
        summary.roc_auc >= 0.85
        and summary.n_rows > summary.n_labelled > summary.n_anomalies > 0
    )
    assert (summary.n_features, summary.promoted, summary.n_published) == (8, True, 1)


def test_quality_gate_controls_publishing_and_every_run_is_recorded(
    spark, tiny_dir, tmp_path
):
    lines_df = read_table(spark, tiny_dir, "invoice_csv_lines")
    unlabelled_df = lines_df.withColumn(
        "line", regexp_replace("line", r",[01],\w*$", "")
    )

    def train(source_df, version, min_roc_auc):
        options = {"min_roc_auc": min_roc_auc, "version": version}
        return training.train_with_quality_gate(
            ExportTable(source_df), str(tmp_path), SMALL_FOREST_PARAMS, **options
        )

    rejected_run = train(lines_df, "v1", 1.0)
    at_threshold_run = train(lines_df, "v2", rejected_run.metrics.roc_auc)
    unlabelled_run = train(unlabelled_df, "v3", 0.5)
    assert (unlabelled_run.metrics.roc_auc, unlabelled_run.metrics.pr_auc) == (
        0.0,
        None,
    )
    assert [record["promoted"] for record in read_run_records(tmp_path)] == [
        False,
        True,
        False,
    ]
    assert list_published_versions(spark, at_threshold_run.model_dir) == ["v2"]
    assert load_bundle(spark, at_threshold_run.model_dir).training["metrics"] == vars(
        at_threshold_run.metrics
    )


def test_train_then_review_exports_queue_as_single_file(spark, tiny_dir, tmp_path):
    ledger, new_invoices = (
        read_table(spark, tiny_dir, name) for name in ("invoices", "new_invoices")
    )
    queue_df = train_then_review(
        ledger, new_invoices, str(tmp_path), SMALL_FOREST_PARAMS, queue_length=7
    )
    (path,) = tmp_path.glob("review_queue/*.csv")
    assert [
        record["invoice_id"] for record in read_csv_records(path)
    ] == collect_column(queue_df, "invoice_id", order="rank")
    assert queue_df.count() == 7


def test_nightly_job_reports_results_and_supports_rerun_with_correction(
    spark, tiny_dir, tmp_path
):
    bundle = read_latest_bundle(spark, tiny_dir)
    history = invoices(spark, [{"invoice_id": "old"}])
    resent = {"invoice_id": "I000", "batch_date": date(2026, 1, 6), "po_number": None}
    first_run = score_and_export(
        bundle, batches(spark, [{}, {}, resent]), history, str(tmp_path)
    )
    assert (
        collect_column(first_run.load, "n_rows", order="batch_date") == [2, 1]
        and len(first_run.files) == 2
    )
    assert first_run.parity_failures.collect() == [
        (date(2026, 1, 5), "I000", True, False, ["missing_po"])
    ]

    rerun = score_and_export(
        bundle, batches(spark, [{**resent, "amount_czk": 5.0}]), history, str(tmp_path)
    )
    assert rerun.parity_failures.isEmpty()
    exported_files = [
        read_csv_records(path) for path in sorted(tmp_path.glob("review_queue/*.csv"))
    ]
    assert [[record["amount_czk"] for record in file] for file in exported_files] == [
        ["1234.5", "1234.5"],
        ["5.0"],
    ]
