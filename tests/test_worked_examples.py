"""Tests that reports match hand-computed results on small synthetic datasets with ties and nulls."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from tallyhawk.operators import duplicates, metrics, profiling, review, vendor_history
from tallyhawk.operators.features import measure_lookup_drift
from tallyhawk.operators.lookups import fit_lookups
from tallyhawk.queries.scoring import zscore_review_queue
from tallyhawk.sources.tables import table_path
from tests.support import batches, collect_column, invoices

SATURDAY = date(2025, 3, 8)
NIGHT = date(2026, 1, 5)
NEXT_NIGHT = date(2026, 1, 6)


def make_row_dicts(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_distinct_vendors_are_counted_without_normalization(spark):
    ledger = invoices(
        spark, [{"vendor": vendor} for vendor in ("a", "a", "A", "a ", "", None)]
    )
    profile = profiling.profile_sources({"full": ledger, "none": invoices(spark, [])})
    assert sorted(profile.collect()) == [("full", 6, 4), ("none", 0, 0)]


def test_anomaly_types_are_counted_only_for_confirmed_anomalies(spark):
    labels = make_row_dicts(
        "is_anomaly anomaly_type", (1, "x"), (1, "x"), (1, None), (0, "y"), (None, "z")
    )
    assert sorted(profiling.count_labels(invoices(spark, labels)).collect()) == [
        ("all", "", 3, 4, 0.75),
        ("type", "x", 2, 4, 0.5),
    ]


@pytest.fixture
def scored(spark):
    """Return invoices where the rules flag the first three rows and the model flags the first and fourth."""
    rows = [
        {"amount_czk": 20_000.0, "is_anomaly": 1, "anomaly_type": "x"},
        {
            "issued_on": SATURDAY,
            "amount_czk": None,
            "is_anomaly": 1,
            "anomaly_type": "x",
        },
        {
            "amount_czk": 100_000.01,
            "po_number": "",
            "is_anomaly": 0,
            "anomaly_type": "x",
        },
        {"amount_czk": 100_000.01, "po_number": " ", "is_anomaly": 1},
        {
            "amount_czk": None,
            "issued_on": None,
            "po_number": None,
            "batch_date": NEXT_NIGHT,
        },
    ]
    return batches(spark, rows).withColumn(
        "is_flagged", expr("int(invoice_id IN ('I000', 'I003'))")
    )


def test_review_load_counts_rule_and_model_flags_per_batch(scored):
    assert sorted(review.compute_review_load(scored).collect()) == [
        (NIGHT, 4, 3, 0.75, 2, 0.5),
        (NEXT_NIGHT, 1, 0, 0, 0, 0),
    ]


def test_compares_rules_with_model_by_anomaly_type(scored):
    assert sorted(review.compare_rules_with_model(scored).collect()) == [
        ("normal", 1, 0, 1, 0, 0),
        ("unlabelled", 1, 0, 0, 0, 1),
        ("untyped", 1, 0, 0, 1, 0),
        ("x", 2, 1, 1, 0, 0),
    ]


def test_drift_between_frozen_and_refitted_lookups(spark):
    columns = "vendor category amount_czk"
    frozen = fit_lookups(invoices(spark, make_row_dicts(columns, ("v", "b", 10.0))))
    refitted = fit_lookups(
        invoices(
            spark,
            make_row_dicts(
                columns, ("v", "b", 13.0), ("v", "b", 13.0), ("v", "a", 1.0)
            ),
        )
    )
    new_invoices = invoices(
        spark,
        make_row_dicts(
            columns,
            ("v", "b", 20.0),
            (None, "a", 5.0),
            ("w", None, 5.0),
            ("v", "b", None),
        ),
    )
    assert sorted(measure_lookup_drift(new_invoices, frozen, refitted).collect()) == [
        ("amount_zscore_in_category", 4, 1, 1, 3, 3),
        ("category_idx", 4, 0, 3, 0.75, 1),
        ("vendor_frequency", 4, 0, 2, 1, 2),
    ]


def test_finds_id_collisions_and_counts_variants(spark):
    history = invoices(
        spark, make_row_dicts("invoice_id vendor", ("old", None), ("quiet", "v"))
    )
    batch_rows = make_row_dicts(
        "invoice_id vendor is_anomaly batch_date",
        ("old", None, 1, NEXT_NIGHT),
        ("twice", None, 0, NIGHT),
        ("twice", "", 0, NEXT_NIGHT),
        ("once", "v", 0, NIGHT),
    )
    assert sorted(
        duplicates.find_id_collisions(history, batches(spark, batch_rows)).collect()
    ) == [
        ("old", 2, True, NEXT_NIGHT, NEXT_NIGHT, 1),
        ("twice", 2, False, NIGHT, NEXT_NIGHT, 2),
    ]


def test_first_invoice_is_selected_by_earliest_date_then_smallest_id(spark):
    rows = make_row_dicts(
        "vendor amount_czk issued_on",
        *[("high", 2e5, SATURDAY), ("high", 1.0, SATURDAY), ("high", 1.0, None)],
        *[("low", 1.0, SATURDAY), ("low", 2e5, SATURDAY)],
        *[
            ("at the limit", 1e5, SATURDAY),
            ("unpriced", None, SATURDAY),
            (None, 2e5, SATURDAY),
        ],
    )
    actual = vendor_history.find_high_first_invoices(invoices(spark, rows))
    assert actual.collect() == [("high", "I000", SATURDAY, 2e5, 1)]


def test_vendor_is_new_unless_in_history_with_different_invoice_id(spark):
    history = invoices(
        spark,
        [{"vendor": vendor} for vendor in ("only itself", "regular", "regular", None)],
    )
    new_invoices = batches(
        spark,
        [
            {"vendor": v}
            for v in ("only itself", "regular", "Regular", None, "only itself")
        ],
    )
    assert collect_column(
        vendor_history.find_new_vendor_invoices(new_invoices, history), "invoice_id"
    ) == ["I000", "I002", "I003"]


def test_peer_ratio_excludes_invoice_from_median_and_is_zero_for_null_amount(spark):
    amounts = [
        ("a", 10.0),
        ("a", 10.0),
        ("a", 40.0),
        ("a", None),
        ("b", 5.0),
        ("c", 0.0),
        ("c", 7.0),
        (None, 1.0),
    ]
    comparison = vendor_history.compare_with_peers(
        invoices(spark, make_row_dicts("vendor amount_czk", *amounts))
    )
    assert [row[1:] for row in sorted(comparison.collect())] == [
        *[(3, 25, 0.4), (3, 25, 0.4), (3, 10, 4), (3, 10, 0)],
        *[(0, None, None), (1, 7, 0), (1, 0, None), (0, None, None)],
    ]


@pytest.fixture
def judged(spark):
    rows = [(0.9, 1), (0.7, None), (0.7, 0), (0.7, 1), (0.1, 1), (None, 1)]
    return spark.createDataFrame(rows, "score double, is_anomaly int")


def test_scores_equal_to_threshold_are_not_flagged(judged):
    assert sorted(
        metrics.sweep_contamination(judged, [10, 50, 90], "score").collect()
    ) == [
        pytest.approx((10, 0.82, 1, 1, 0, 1, 1 / 3)),
        pytest.approx((50, 0.7, 1, 1, 0, 1, 1 / 3)),
        pytest.approx((90, 0.34, 4, 2, 1, 2 / 3, 2 / 3)),
    ]


def test_tied_scores_share_one_precision_recall_point(judged):
    assert sorted(metrics.precision_recall_points(judged, score="score").collect()) == [
        (1, 0.9, 1, 1, 1, 1 / 3),
        (2, 0.7, 3, 2, 2 / 3, 2 / 3),
        (3, 0.1, 4, 3, 3 / 4, 1),
    ]


def test_zscore_review_queue_ranks_by_absolute_zscore(spark, tmp_path):
    ledger = invoices(
        spark, [{"amount_czk": amount} for amount in (90.0, 100.0, 110.0)]
    )
    new_invoices = batches(
        spark,
        [
            *({"amount_czk": amount} for amount in (110.0, 70.0, 130.0, None)),
            {"category": "unseen"},
        ],
    )
    ledger.write.parquet(table_path(str(tmp_path), "invoices"))
    new_invoices.write.parquet(table_path(str(tmp_path), "new_invoices"))
    queue = zscore_review_queue(spark, str(tmp_path)).select(
        "rank", "invoice_id", "amount_zscore_in_category"
    )
    assert sorted(queue.collect()) == [(1, "I001", -3), (2, "I002", 3), (3, "I000", 1)]
