"""Tests for vendor feedback and drift against hand-computed cases and a pure Python reference."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from tallyhawk.operators.drift import fit_baseline, measure_drift
from tallyhawk.operators.feedback import rerank_by_feedback
from tests.support import queue


def test_vendor_weight_is_lowered_only_by_feedback_on_its_earlier_alerts(spark):
    rows = [
        (5, "a", "Acme", 0.4, 0),
        (5, "b", "Acme", 0.2, 0),
        (5, "c", "Acme", 0.1, 1),
        (5, "d", "Acme", 0.0, 0),
        (5, "e", "Acme", 0.3, None),
        (5, "f", None, 0.5, 0),
        (12, "a", "Acme", 0.4, 0),
        (12, "g", "acme", 0.3, None),
        (12, "h", None, 0.2, None),
        (12, "i", "Acme", None, 0),
        (12, "j", "Acme", -0.4, 0),
        (26, "k", "Acme", 1.0, 1),
    ]
    columns = ("invoice_id", "vendor", "anomaly_score", "is_anomaly")
    queue_df = queue(
        spark,
        [
            {"run_date": date(2026, 1, day), **dict(zip(columns, values))}
            for day, *values in rows
        ],
    )
    reranked_df = rerank_by_feedback(queue_df).orderBy("run_date", "rank")
    actual = reranked_df.select(
        "rank", "invoice_id", "n_cleared", "n_confirmed", "weight", "adjusted_score"
    ).collect()
    assert [(row.invoice_id, row.weight) for row in actual[:6]] == [
        (invoice_id, 1.0) for invoice_id in "faebcd"
    ]
    assert actual[6:] == [
        (1, "g", 0, 0, 1.0, 0.3),
        (2, "a", 2, 1, 0.5, 0.2),
        (3, "h", 0, 0, 1.0, 0.2),
        (4, "j", 2, 1, 0.5, -0.4),
        (5, "i", 2, 1, 0.5, None),
        (1, "k", 3, 1, 0.4, 0.4),
    ]


def reference_psi(baseline, batch):
    non_null = sorted(value for value in baseline if value is not None)
    edges = (
        [non_null[math.ceil(i * len(non_null) / 10) - 1] for i in range(1, 10)]
        if non_null
        else []
    )
    baseline_counts, batch_counts = (
        Counter(None if x is None else sum(edge < x for edge in edges) for x in values)
        for values in (baseline, batch)
    )
    bins = baseline_counts.keys() | batch_counts.keys()
    p, q = (
        {b: (counts[b] + 0.5) / (counts.total() + 0.5 * len(bins)) for b in bins}
        for counts in (baseline_counts, batch_counts)
    )
    return sum((q[b] - p[b]) * math.log(q[b] / p[b]) for b in bins)


def test_drift_matches_reference_psi_with_ties_and_nulls(spark, any_scale):
    rng = random.Random(4)
    signals = ("spread", "tied", "absent")

    def generate_row(day, shift):
        return (
            day,
            rng.gauss(shift, 1),
            rng.choice([None, -0.0, 0.0, 0.0, 1.0 + shift]),
            shift or None,
        )

    history_rows = [generate_row(0, 0.0) for _ in range(203)]
    batch_rows = (
        [generate_row(1, 0.0) for _ in range(150)]
        + [generate_row(2, 2.0) for _ in range(40)]
        + [generate_row(3, 0.0)]
    )
    schema = "batch_date int, spread double, tied double, absent double"
    baseline = fit_baseline(spark.createDataFrame(history_rows, schema), signals)
    report = {
        row[:2]: row[2:]
        for row in measure_drift(
            spark.createDataFrame(batch_rows, schema), baseline
        ).collect()
    }
    assert len(report) == 9 and report[1, "spread"][2] < 0.25 < report[2, "spread"][2]
    for (day, signal), actual in report.items():
        column_index = signals.index(signal) + 1
        values = [row[column_index] for row in batch_rows if row[0] == day]
        psi = reference_psi([row[column_index] for row in history_rows], values)
        assert actual == (len(values), values.count(None), pytest.approx(psi))


def test_psi_is_null_for_empty_baseline(spark):
    batch_df = spark.createDataFrame([(1, 2.0), (1, None)], "batch_date int, x double")
    assert measure_drift(
        batch_df, fit_baseline(batch_df.limit(0), ["x"])
    ).collect() == [(1, "x", 2, 1, None)]
