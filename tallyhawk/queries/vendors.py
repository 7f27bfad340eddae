"""Queries that profile vendors and compare invoices with their vendor's billing history."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators import vendor_history
from tallyhawk.operators.lookalikes import match_new_vendors
from tallyhawk.sources.tables import read_table


def vendor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's amount statistics, most frequent category, red-flag counts and latest invoice date."""
    return vendor_history.profile_vendors(read_table(spark, data_dir, "invoices"))


def vendor_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's typical amount range using quantile sketches."""
    return vendor_history.sketch_vendors(read_table(spark, data_dir, "invoices"))


def vendor_history_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new invoice with a profile of its vendor's other invoices in the ledger."""
    batches, ledger = (
        read_table(spark, data_dir, name) for name in ("new_invoices", "invoices")
    )
    summaries = vendor_history.attach_vendor_history(batches, ledger)
    return summaries.select("batch_date", "invoice_id", *vendor_history.SUMMARY_COLUMNS)


def multiple_of_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each ledger invoice's amount to the median of its vendor's other invoices."""
    return vendor_history.compare_with_peers(read_table(spark, data_dir, "invoices"))


def vendor_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time vendor statistics for each ledger invoice, using only invoices issued before it."""
    return vendor_history.summarize_history_as_of_issue(
        read_table(spark, data_dir, "invoices")
    )


def new_vendor_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new invoices whose vendor has no history."""
    batches, ledger = (
        read_table(spark, data_dir, name) for name in ("new_invoices", "invoices")
    )
    unmatched_invoices = vendor_history.find_new_vendor_invoices(batches, ledger)
    return unmatched_invoices.select(
        "batch_date", "invoice_id", "vendor", "amount_czk", "issued_on"
    )


def high_first_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendors whose first invoice exceeded 100,000 CZK."""
    return vendor_history.find_high_first_invoices(
        read_table(spark, data_dir, "invoices")
    )


def lookalike_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new vendor in the batches with its fuzzy match among known vendors (edit distance <= 2), if any."""
    return match_new_vendors(
        *(read_table(spark, data_dir, name) for name in ("new_invoices", "invoices"))
    )
