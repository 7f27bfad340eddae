"""Tests for exact and approximate ranking metrics and score thresholds."""

from datetime import date

import numpy as np
import pytest

from tallyhawk.operators import metrics
from tallyhawk.queries import metrics as queries
from tallyhawk.queries.vendors import vendor_profile_approx
from tallyhawk.sources.tables import read_table
from tests.support import pairwise_roc_auc, queue, run_sql

WORKED_EXAMPLE = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.4, 0),
    (0.3, 1),
    (0.1, 0),
    (None, 1),
    (0.95, None),
    (0.99, 2),
]


def scored(spark, score_label_pairs):
    return queue(
        spark,
        [
            {"anomaly_score": score, "is_anomaly": label}
            for score, label in score_label_pairs
        ],
    )


def test_ranking_metrics_match_hand_computed_values(spark, any_scale):
    actual = metrics.evaluate_ranking(scored(spark, WORKED_EXAMPLE * 20)).first()
    assert tuple(actual) == pytest.approx((120, 60, 60, 13 / 18, 34 / 45, False))


def test_precision_at_k_divides_by_k_when_queue_has_fewer_rows(spark):
    actual = (
        metrics.precision_recall_at(scored(spark, WORKED_EXAMPLE), depths=[2, 50])
        .orderBy("k")
        .collect()
    )
    assert [tuple(row) for row in actual] == [(2, 1, 0.5, 1 / 3), (50, 3, 0.06, 1.0)]


@pytest.mark.parametrize(("n_beaten", "passes"), [(17, True), (16, False)])
def test_quality_gate_threshold_is_inclusive(spark, n_beaten, passes):
    score_label_pairs = (
        [(0.5, 1)] + [(0.1, 0)] * n_beaten + [(0.9, 0)] * (20 - n_beaten)
    )
    assert (
        metrics.evaluate_ranking(scored(spark, score_label_pairs)).first().passes_gate
        is passes
    )


@pytest.mark.parametrize("n_scores", [1, 2, 101, 301, 450])
def test_threshold_matches_interpolated_quantile(spark, as_if_huge, n_scores):
    scores = np.random.default_rng(n_scores).normal(size=n_scores).round(1)
    actual = metrics.compute_contamination_cutoff(
        scored(spark, [(score, None) for score in scores.tolist()])
    ).first()
    lower_bound = np.sort(scores)[97 * (n_scores - 1) // 100]
    assert tuple(actual) == pytest.approx(
        (n_scores, np.quantile(scores, 0.97), (scores > lower_bound).sum())
    )


def test_approximate_roc_auc_is_accurate_with_many_ties_and_extreme_scales(spark):
    scores_df = spark.range(60_000).selectExpr(
        "id % 3 AS run",
        "int(pmod(xxhash64(id), 25) = 0) AS is_anomaly",
        "pmod(xxhash64(id, 1), 1000) / 1000 + 0.3 * is_anomaly AS base",
        "array(double(floor(base * 2)), exp(base * 400), base * 1e-12)[int(run)] AS anomaly_score",
    )
    estimates = {
        row.run: row.roc_auc
        for row in metrics.approximate_roc_auc(scores_df, ["run"]).collect()
    }
    for run, group in scores_df.toArrow().to_pandas().groupby("run"):
        assert estimates[run] == pytest.approx(
            pairwise_roc_auc(group.anomaly_score, group.is_anomaly), abs=0.002
        )


def test_approximate_roc_auc_keeps_unlabelled_runs(spark, small_dir):
    exact_by_run = {
        row.run_date: row for row in queries.roc_auc(spark, small_dir).collect()
    }
    estimates = queries.roc_auc_approx(spark, small_dir).collect()
    assert len(estimates) == len(exact_by_run) and any(
        row.roc_auc is None for row in estimates
    )
    for row in estimates:
        assert row[1:] == pytest.approx(exact_by_run[row.run_date][1:4], abs=0.002)


def test_approximate_threshold_is_observed_score_within_rank_tolerance(
    spark, small_dir
):
    runs = (
        read_table(spark, small_dir, "scored_queue")
        .toArrow()
        .to_pandas()
        .groupby("run_date")
    )
    thresholds = queries.contamination_threshold_approx(spark, small_dir).collect()
    assert len(thresholds) == len(runs)
    for row in thresholds:
        scores = runs.get_group(row.run_date).anomaly_score.dropna()
        assert (row.n_scores, row.n_above) == (
            len(scores),
            (scores > row.threshold).sum(),
        )
        assert (scores < row.threshold).sum() <= 0.971 * len(scores) + 1
        assert (scores <= row.threshold).sum() >= 0.969 * len(scores) - 1
        assert row.threshold in set(scores)


def test_approximate_threshold_is_null_for_run_without_scores(spark, any_scale):
    actual = metrics.approximate_cutoff(
        scored(spark, [(None, 1)] * 30), ["run_date"]
    ).collect()
    assert [tuple(row) for row in actual] == [(date(2026, 1, 12), 0, None, 0)]


def test_approximate_vendor_quantiles_are_within_rank_tolerance(spark, small_dir):
    sql = "SELECT vendor, list(amount_czk) AS amounts FROM invoices WHERE vendor IS NOT NULL GROUP BY vendor"
    by_vendor = {
        row["vendor"]: row["amounts"] for row in run_sql(small_dir, sql).to_pylist()
    }
    profiles = vendor_profile_approx(spark, small_dir).collect()
    assert {row.vendor: row.n_invoices for row in profiles} == {
        vendor: len(rows) for vendor, rows in by_vendor.items()
    }
    for row in profiles:
        amounts = [amount for amount in by_vendor[row.vendor] if amount is not None]
        assert (row.n_amounts, row.amount_max) == (
            len(amounts),
            max(amounts, default=None),
        )
        for quantile, estimate in (
            (0.1, row.amount_p10),
            (0.5, row.amount_median),
            (0.9, row.amount_p90),
        ):
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.002) * len(amounts) + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.002) * len(amounts) - 1
            )
