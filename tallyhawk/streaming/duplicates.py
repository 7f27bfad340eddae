"""Alerts for potential duplicate payments across batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, sequence, year

from tallyhawk.operators.duplicates import (
    WINDOW_DAYS,
    select_matchable_invoices,
    find_duplicate_pairs,
)
from tallyhawk.operators.joins import join_lookup
from tallyhawk.session import run_concurrently
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore
from tallyhawk.streaming.csv_landing import BatchSource, ingest_batches


def alert_on_duplicates(
    batches: BatchSource, store_dir: str, window_days: int = WINDOW_DAYS
) -> None:
    """Match pending invoices against each other and all earlier ones, and append new duplicate pairs to `alerts`.

    Each id pair is reported once, however many of their versions match. Corrections do not retract alerts.
    """

    def update(store: TableStore, batch_df: DataFrame) -> None:
        invoices = select_matchable_invoices(batch_df)
        history = (
            _filter_to_candidate_months(store.read("bills"), invoices, window_days)
            if "bills" in store
            else None
        )
        pairs = find_duplicate_pairs(invoices, history, window_days)
        alerts = pairs.selectExpr(
            "least(first_id, second_id) AS id_a",
            "greatest(first_id, second_id) AS id_b",
        )
        new_alerts = (
            _filter_new_alerts(alerts, store.read("alerts"))
            if "alerts" in store
            else alerts.distinct()
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: store.append("alerts", new_alerts),
            lambda: store.append(
                "bills", invoices.withColumn("month", _month_index(0))
            ),
        )

    ingest_batches(batches, store_dir, update)


def _filter_new_alerts(alerts: DataFrame, existing_alerts: DataFrame) -> DataFrame:
    """Return the distinct alerts not yet reported. Existing alerts for unrelated ids are filtered out on read."""
    alerts = materialize(alerts.distinct())
    related_alerts = join_lookup(
        existing_alerts,
        alerts.select("id_a").distinct(),
        ["id_a"],
        "left_semi",
        row_id="id_b",
    )
    return alerts.join(related_alerts, ["id_a", "id_b"], "left_anti")


def _filter_to_candidate_months(
    history: DataFrame, new_invoices: DataFrame, window_days: int
) -> DataFrame:
    """Filter stored invoices to the months a new invoice could match, so the Parquet scan skips all other files.

    The calendar bounds the size of the collected list. A range filter would not work: one mistyped year would widen it.
    """
    candidate_month = explode(
        sequence(_month_index(-window_days), _month_index(window_days))
    )
    months = [
        month for (month,) in new_invoices.select(candidate_month).distinct().collect()
    ]
    return history.filter(col("month").isin(months))


def _month_index(days_after_issue: int) -> Column:
    day = date_add("issued_on", days_after_issue)
    return year(day) * 12 + F.month(day)
