"""Tests for anomaly injection, duplicate injection and invoice ID reassignment."""

from collections import Counter

import numpy as np
import pytest

from tallyhawk.operators import planting
from tallyhawk.operators.profiling import sample_invoices
from tallyhawk.queries import planting as queries
from tallyhawk.queries.profiling import seeded_sample
from tallyhawk.schemas import INVOICE, INVOICE_FIELDS, LABELS
from tallyhawk.sources.tables import read_table
from tests.support import assert_same_rows, collect_column, invoices, collect_records


@pytest.fixture(scope="module")
def ledger(spark, small_dir):
    return {
        row["invoice_id"]: row
        for row in collect_records(read_table(spark, small_dir, "invoices"))
    }


def get_changed_columns(row, original):
    return {name for name in INVOICE if row[name] != original[name]}


def has_standard_payment_term(row):
    return 14 <= (row["due_on"] - row["issued_on"]).days <= 44


def test_each_anomaly_type_modifies_only_expected_columns(spark, small_dir, ledger):
    rows = collect_records(queries.inject_anomalies(spark, small_dir))
    injected_rows = [row for row in rows if row["planted"]]
    assert len(rows) == len(ledger) and len(injected_rows) == len(ledger) * 3 // 100
    assert not any(
        get_changed_columns(row, ledger[row["invoice_id"]])
        for row in rows
        if not row["planted"]
    )
    assert Counter(row["anomaly_type"] for row in injected_rows) == pytest.approx(
        dict.fromkeys(planting.MUTATIONS, len(injected_rows) / 5), rel=0.3
    )

    vendor_counts = Counter(row["vendor"] for row in rows)
    for row in injected_rows:
        original = ledger[row["invoice_id"]]
        amount = row["amount_czk"]
        low, high = sorted([6 * original["amount_czk"], 12 * original["amount_czk"]])
        is_new_vendor = vendor_counts[row["vendor"]] == 1
        is_po_missing = row["po_number"] is None
        allowed_cols, is_valid = {
            "round_sum": ({"amount_czk"}, amount in (50e3, 100e3, 150e3, 200e3, 250e3)),
            "off_hours": (
                {"issued_on", "due_on"},
                (row["issued_on"].year, row["issued_on"].weekday()) == (2025, 5),
            ),
            "new_vendor_high": (
                {"vendor", "category", "amount_czk"},
                is_new_vendor and 18e4 <= amount <= 4e5,
            ),
            "amount_outlier": ({"amount_czk"}, low - 0.005 <= amount <= high + 0.005),
            "missing_po": (
                {"po_number", "amount_czk"},
                is_po_missing and amount >= max(12e4, original["amount_czk"]),
            ),
        }[row["anomaly_type"]]
        changed_cols = get_changed_columns(row, original) - {"anomaly_type"}
        assert (
            is_valid
            and row["is_anomaly"] == 1
            and {"is_anomaly"} <= changed_cols <= allowed_cols | {"is_anomaly"}
        )
        assert "amount_czk" not in changed_cols or amount == round(amount, 2)
        assert "due_on" not in changed_cols or has_standard_payment_term(row)


def test_injected_duplicates_have_later_dates_and_sequential_ids(
    spark, small_dir, ledger
):
    rows = collect_records(queries.inject_duplicates(spark, small_dir))
    duplicates = [row for row in rows if row["planted"]]
    originals = [
        {**row, "planted": False, "source_id": None} for row in ledger.values()
    ]
    assert_same_rows([row for row in rows if not row["planted"]], originals)
    assert sorted(row["invoice_id"] for row in duplicates) == [
        f"DUP-{i + 1:06d}" for i in range(len(ledger) // 200)
    ]
    assert len({row["source_id"] for row in duplicates}) == len(duplicates)
    assert {
        (row["issued_on"] - ledger[row["source_id"]]["issued_on"]).days
        for row in duplicates
    } == {1, 2, 3, 4, 5}
    for row in duplicates:
        assert (row["is_anomaly"], row["anomaly_type"]) == (
            1,
            "duplicate",
        ) and has_standard_payment_term(row)
        assert get_changed_columns(row, ledger[row["source_id"]]) <= {
            "invoice_id",
            "issued_on",
            "due_on",
            *LABELS,
        }


def test_injection_is_capped_at_eligible_rows_and_accepts_unlabelled_input(spark):
    unlabelled_df = invoices(
        spark,
        [{}, {}] + [{"amount_czk": None}, {"issued_on": None}] * 9,
        INVOICE_FIELDS,
    )
    assert collect_column(
        planting.plant_anomalies(unlabelled_df, rate=0.5).filter("planted"),
        "invoice_id",
    ) == ["I000", "I001"]
    assert (
        planting.plant_duplicates(unlabelled_df, rate=0.5).filter("planted").count()
        == 2
    )
    assert (
        planting.plant_anomalies(unlabelled_df, rate=0.03).filter("NOT planted").count()
        == 20
    )


@pytest.mark.parametrize(
    "operator",
    [planting.plant_anomalies, planting.plant_duplicates, planting.rekey_at_random],
)
def test_results_depend_on_seed_but_not_row_order(
    spark, as_if_huge, hostile_dir, operator
):
    df = read_table(spark, hostile_dir, "invoices")
    assert_same_rows(
        collect_records(operator(df.orderBy("amount_czk").repartition(3, "vendor"))),
        collect_records(operator(df)),
    )
    assert not operator(df, seed=1).exceptAll(operator(df)).isEmpty()


def test_new_ids_are_sequential_and_uncorrelated_with_old_ids(spark, small_dir, ledger):
    rows = sorted(
        collect_records(queries.shuffle_rekey(spark, small_dir)),
        key=lambda row: row["old_invoice_id"],
    )
    assert sorted(row["invoice_id"] for row in rows) == [
        f"INV-{i + 1:06d}" for i in range(len(ledger))
    ]
    assert all(
        get_changed_columns(row, ledger[row["old_invoice_id"]]) <= {"invoice_id"}
        for row in rows
    )
    assert (
        abs(
            np.corrcoef(range(len(rows)), [int(row["invoice_id"][4:]) for row in rows])[
                0, 1
            ]
        )
        < 0.05
    )


def test_smaller_sample_is_prefix_of_larger_sample(spark, small_dir, ledger):
    sample = seeded_sample(spark, small_dir).orderBy("sample_no").collect()
    assert [row.sample_no for row in sample] == list(range(1, 101))
    assert all(
        (row.vendor, row.amount_czk) == tuple(ledger[row.invoice_id].values())[1:4:2]
        for row in sample
    )
    shuffled_df = read_table(spark, small_dir, "invoices").repartition(5)
    assert collect_column(
        sample_invoices(shuffled_df, 10), "invoice_id", "sample_no"
    ) == [row.invoice_id for row in sample[:10]]
    assert collect_column(sample_invoices(shuffled_df, 1, seed=1), "invoice_id") != [
        sample[0].invoice_id
    ]


def test_each_anomaly_type_has_higher_mean_score_than_unmodified_rows(
    spark, small_dir, ledger
):
    by_type = {
        row.kind: row
        for row in queries.planted_anomaly_recall(spark, small_dir).collect()
    }
    n_rows = sum(row["is_anomaly"] != 1 for row in ledger.values())
    assert sum(row.n_flagged for row in by_type.values()) <= -(-3 * n_rows // 100)
    baseline = by_type.pop("untouched")
    assert (
        baseline.n_rows
        == n_rows - sum(row.n_rows for row in by_type.values())
        == n_rows - 3 * n_rows // 100
    )
    assert by_type.keys() == set(planting.MUTATIONS)
    for row in by_type.values():
        assert (
            row.mean_raw_score > baseline.mean_raw_score
            and row.flagged_share == row.n_flagged / row.n_rows
        )
