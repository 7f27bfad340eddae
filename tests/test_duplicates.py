"""Tests for duplicate payment detection at window boundaries and with large duplicate groups."""

from datetime import date, timedelta
from itertools import combinations

import pytest

from tallyhawk.operators import duplicates
from tallyhawk.session import overridden
from tests.event_log import recorded_work
from tests.support import batches, invoices


def make_issue_date_rows(offsets, start=date(2025, 3, 1)):
    return [{"issued_on": start + timedelta(offset)} for offset in offsets]


def create_duplicate_invoices(spark, n_copies):
    return spark.range(n_copies).selectExpr(
        "format_string('C%06d', id) AS invoice_id",
        "'Acme' AS vendor",
        "1234.5D AS amount_czk",
        "DATE '2025-03-04' AS issued_on",
        "DATE '2026-01-05' AS batch_date",
    )


@pytest.mark.parametrize("window_days", [0, 3, 7])
def test_each_pair_within_window_is_returned_once(
    spark, any_scale, monkeypatch, window_days
):
    monkeypatch.setattr(duplicates, "BILLS_PER_BLOCK", 16)
    offsets = sorted([*range(40), *[5] * 20])
    pairs_df = duplicates.find_duplicate_pairs(
        invoices(spark, make_issue_date_rows(offsets, date(1969, 12, 10))),
        window_days=window_days,
    )
    expected = [
        (f"I{i:03d}", f"I{j:03d}", later - earlier)
        for (i, earlier), (j, later) in combinations(enumerate(offsets), 2)
        if later - earlier <= window_days
    ]
    assert (
        sorted(pairs_df.select("first_id", "second_id", "gap_days").collect())
        == expected
    )


def test_historical_invoices_pair_only_with_new_invoices(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(duplicates, "BILLS_PER_BLOCK", 4)
    offsets = sorted([*range(0, 40, 2), *[5] * 12])
    invoices_df = invoices(spark, make_issue_date_rows(offsets))
    new_df, history_df = (
        invoices_df.filter(f"int(substr(invoice_id, 2)) % 3 {op} 0")
        for op in ("=", "!=")
    )
    expected = [
        (f"I{i:03d}", f"I{j:03d}")
        for (i, first), (j, second) in combinations(enumerate(offsets), 2)
        if second - first <= 7 and 0 in (i % 3, j % 3)
    ]
    assert (
        sorted(
            duplicates.find_duplicate_pairs(new_df, history_df)
            .select("first_id", "second_id")
            .collect()
        )
        == expected
    )


def test_shuffle_is_bounded_when_one_new_invoice_matches_many_duplicates(spark):
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_work(spark) as metrics:
        n_pairs = duplicates.find_duplicate_pairs(
            invoices(spark, [{}]), create_duplicate_invoices(spark, 100_000)
        ).count()
    assert n_pairs == 100_000 and metrics.shuffled_rows < 5 * n_pairs


def test_positive_and_negative_zero_amounts_are_duplicates(spark):
    invoices_df = invoices(spark, [{"amount_czk": 0.0}, {"amount_czk": -0.0}])
    assert (
        duplicates.find_duplicate_pairs(invoices_df).count()
        == duplicates.group_duplicates(invoices_df).count()
        == 1
    )


def test_weekly_instalments_are_grouped_until_gap_exceeds_window(spark):
    groups_df = duplicates.group_duplicates(
        invoices(spark, make_issue_date_rows([14, 7, 0, 0, 22, 29, 40]))
    ).orderBy("first_issued")
    assert groups_df.select("first_id", "n_invoices", "excess_czk").collect() == [
        ("I002", 4, 3703.5),
        ("I004", 2, 1234.5),
    ]


def test_large_duplicate_group_is_counted_without_enumerating_pairs(spark):
    duplicates_df = create_duplicate_invoices(spark, 300_000)
    assert duplicates.group_duplicates(duplicates_df).select(
        "first_id", "n_invoices"
    ).collect() == [("C000000", 300_000)]
    match_counts_df = (
        duplicates.match_against_history(duplicates_df, duplicates_df)
        .groupBy("n_matches", "history_id")
        .count()
    )
    assert sorted(match_counts_df.collect()) == [
        (299_999, "C000000", 299_999),
        (299_999, "C000001", 1),
    ]


def test_nearest_match_excludes_self_match(spark, any_scale):
    history_df = invoices(spark, make_issue_date_rows([10, 13, 7, 17, 18]))
    matches = duplicates.match_against_history(
        batches(spark, make_issue_date_rows([10])), history_df
    ).collect()
    assert [row[1:] for row in matches] == [("I000", 3, "I001", -3)]
