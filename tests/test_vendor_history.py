"""Tests for leave-one-out vendor summaries and running medians by day."""

import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import avg

from tallyhawk.functions.prompts import build_vendor_context
from tallyhawk.operators import slicing
from tallyhawk.operators.running_median import running_middle_values
from tallyhawk.operators.vendor_history import attach_vendor_history, profile_vendors
from tests.support import collect_column, invoices


def test_vendor_profile_matches_hand_computed_values(spark):
    rows = zip(
        [10000.0, 20000.0, 30500.0, 41000.0, None],
        ["b", "a", "b", "a", None],
        strict=True,
    )
    ledger = invoices(
        spark,
        [{"amount_czk": amount, "category": category} for amount, category in rows],
    )
    profile = profile_vendors(ledger).first()
    assert (
        profile.amount_p10,
        profile.amount_median,
        profile.amount_p90,
    ) == pytest.approx((13000, 25250, 37850))
    assert (profile.typical_category, profile.typical_category_count) == ("a", 2)
    assert (profile.n_invoices, profile.round_sum_count) == (5, 2)


def test_vendor_history_excludes_current_invoice(spark, any_scale):
    history = invoices(
        spark,
        [
            {
                "amount_czk": 90000.0,
                "category": "a",
                "issued_on": date(2025, 3, 8),
                "po_number": None,
            },
            {"amount_czk": 100.0, "category": "b"},
            {"vendor": "Once"},
        ],
    )
    new_invoices = invoices(
        spark,
        [
            {"amount_czk": 300.0},
            {"vendor": "Once"},
            {"vendor": "Once"},
            {"vendor": None},
        ],
    )
    summaries = attach_vendor_history(new_invoices, history).orderBy("invoice_id")
    resent, id_collision, single_invoice, null_vendor = summaries.collect()
    assert resent[-13:] == (
        1,
        False,
        100.0,
        100.0,
        100.0,
        100.0,
        "b",
        1,
        0,
        0,
        0,
        date(2025, 3, 4),
        3.0,
    )
    assert id_collision.n_invoices == 1
    assert single_invoice[-13:] == null_vendor[-13:] == (0, True, *[None] * 11)


def test_vendor_context_mentions_amount_ratio_only_when_unusual(spark):
    history = invoices(spark, [{"invoice_id": "old", "amount_czk": 100.0}])
    new_invoices = invoices(
        spark,
        [{"amount_czk": amount} for amount in (50.0, 51.0, 199.0, 200.0, 225.0, 35.0)],
    )
    last_lines = [
        text.splitlines()[-1]
        for text in collect_column(
            attach_vendor_history(new_invoices, history), build_vendor_context()
        )
    ]
    ratios = [line.partition("**")[2].partition("×")[0] for line in last_lines]
    assert ratios == ["0.5", "", "", "2.0", "2.2", "0.4"]


@pytest.mark.parametrize(
    "max_slices", [slicing.MAX_SLICES, 6], ids=["enough_cuts", "too_few_cuts"]
)
@pytest.mark.parametrize("drift", [0, 40], ids=["steady", "rising"])
def test_running_medians_match_python_reference(
    spark, any_scale, drift, max_slices, monkeypatch
):
    monkeypatch.setattr(slicing, "MAX_SLICES", max_slices)
    rng = random.Random(drift)
    rows = [
        {
            "vendor": rng.choice(["Hot", "Hot", "Warm", f"Rare {i % 30}"]),
            "issued_on": date(2025, 1, 1) + timedelta(day := rng.randrange(60)),
            "amount_czk": rng.choice([5.0, rng.uniform(-100, 100) + drift * day]),
        }
        for i in range(900)
    ]
    middle_values = running_middle_values(
        invoices(spark, rows),
        key="vendor",
        day="issued_on",
        value="amount_czk",
        row_id="invoice_id",
    )
    medians = {
        row[:2]: row[2]
        for row in middle_values.groupBy("vendor", "issued_on")
        .agg(avg("middle"))
        .collect()
    }

    def compute_median_as_of(vendor, day):
        rows_to_date = (
            row for row in rows if row["vendor"] == vendor and row["issued_on"] <= day
        )
        return statistics.median(row["amount_czk"] for row in rows_to_date)

    assert medians == {
        key: compute_median_as_of(*key)
        for key in {(row["vendor"], row["issued_on"]) for row in rows}
    }
