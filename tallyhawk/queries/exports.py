"""Invoice ingestion and export queries: raw CSV input, CSV output and history merges."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators.review import get_queue_head
from tallyhawk.plans.exploration import explore_exports
from tallyhawk.plans.history import merge_batches
from tallyhawk.plans.ingestion import quarantine_rejects, stage_exports
from tallyhawk.schemas import INVOICE, QUEUE
from tallyhawk.sources.csv_files import (
    export_csv,
    read_csv,
    read_queue_files,
    write_queue_files,
)
from tallyhawk.sources.export_files import ExportTable
from tallyhawk.sources.raw_exports import get_accepted_records, parse_records
from tallyhawk.sources.scratch import new_scratch_path
from tallyhawk.sources.tables import read_table


def invoice_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw exports and return valid records as typed invoices, including duplicates."""
    return get_accepted_records(
        parse_records(read_table(spark, data_dir, "invoice_csv_lines"))
    ).drop("line_no")


def invoice_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed export records and return each with its source location and rejection reason."""
    return quarantine_rejects(
        read_table(spark, data_dir, "invoice_csv_lines"),
        new_scratch_path(spark, "quarantine"),
    )


def ingest_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw exports and return record counts per file."""
    exports = ExportTable(read_table(spark, data_dir, "invoice_csv_lines"))
    return stage_exports(exports, new_scratch_path(spark, "staging")).account()


def explore_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory report for the raw exports and return spend and red flag counts by category."""
    exports = ExportTable(read_table(spark, data_dir, "invoice_csv_lines"))
    return explore_exports(exports, new_scratch_path(spark, "exploration")).read(
        "category_summary"
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV and read the files back."""
    export_dir = export_csv(
        read_table(spark, data_dir, "invoices"), new_scratch_path(spark, "export")
    )
    return read_csv(spark, export_dir, INVOICE)


def review_queue_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scoring run's top 25 invoices to a dated CSV file and read the files back."""
    queue_dir = new_scratch_path(spark, "queues")
    top_invoices_df = get_queue_head(
        read_table(spark, data_dir, "scored_queue"), ["run_date"]
    )
    write_queue_files(top_invoices_df, "run_date", QUEUE, queue_dir)
    return read_queue_files(spark, queue_dir, "run_date", QUEUE)


def history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the nightly batches into the ledger and return one row per invoice ID."""
    batches_df, ledger_df = (
        read_table(spark, data_dir, name) for name in ("new_invoices", "invoices")
    )
    return merge_batches(
        batches_df, new_scratch_path(spark, "history"), opening_ledger=ledger_df
    )
