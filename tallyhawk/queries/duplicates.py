"""Queries for duplicate invoices and invoice id collisions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators import duplicates
from tallyhawk.sources.tables import read_table


def duplicate_invoice_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ledger invoices with the same vendor and amount, issued within seven days of each other."""
    return duplicates.find_duplicate_pairs(read_table(spark, data_dir, "invoices"))


def duplicate_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transitively linked suspected duplicates and report each group's potential overpayment."""
    return duplicates.group_duplicates(read_table(spark, data_dir, "invoices"))


def batch_duplicates_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new invoices that already exist in the ledger under a different id."""
    batches, ledger = (
        read_table(spark, data_dir, name) for name in ("new_invoices", "invoices")
    )
    return duplicates.match_against_history(batches, ledger)


def invoice_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice ids that occur more than once across the ledger and the batches."""
    ledger, batches = (
        read_table(spark, data_dir, name) for name in ("invoices", "new_invoices")
    )
    return duplicates.find_id_collisions(ledger, batches)
