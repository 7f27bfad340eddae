"""Read invoices from user-supplied files or from the output of an earlier job."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract, regexp_replace

from tallyhawk.operators.ordering import get_latest_rows
from tallyhawk.schemas import BATCH, INVOICE, INVOICE_FIELDS, Schema
from tallyhawk.sources.csv_files import LATEST_EXPORT_DIR, read_csv
from tallyhawk.sources.files import Folder
from tallyhawk.sources.raw_exports import read_exports
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore

log = logging.getLogger(__name__)

# Names of the tables in which jobs store invoices.
HISTORY = "history"
STAGED = "invoices"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read invoices with the `schemas.INVOICE` schema. Labels missing from the source are null.

    The path is read as raw CSV if it ends in `.csv` (globs work), as job output if it holds stored invoices (a merged
    history, staged exports or a CSV export), and otherwise as Parquet. Raw CSV columns are matched by header name. Raw
    and staged exports are deduplicated by id, keeping the last record by file name and line. A warning reports how
    many records were dropped.
    """
    invoices_df, order_columns = _read_invoices(spark, path)
    return cast_to_schema(
        (
            _deduplicate_records(invoices_df, order_columns)
            if order_columns
            else invoices_df
        ),
        INVOICE,
    )


def read_batches(spark: SparkSession, path: str, default_date: date) -> DataFrame:
    """Read a source like `read_ledger`, but keep duplicate ids and include a `batch_date`.

    CSV rows take the date from their file name. Invoices without a batch date get `default_date`.
    """
    invoices_df, order_columns = _read_invoices(spark, path)
    batches_df = cast_to_schema(
        (
            invoices_df.withColumn("batch_date", extract_file_name_date())
            if order_columns
            else invoices_df
        ),
        BATCH,
    )
    return batches_df.withColumn(
        "batch_date", coalesce("batch_date", lit(default_date))
    )


def extract_file_name_date() -> Column:
    """Extract the last date formatted like 2026-01-31 or 20260131 from `file_name`, or null if there is none."""
    date_text = regexp_extract(
        "file_name", r".*(?<!\d)((?:19|20)\d\d(-?)\d\d\2\d\d)(?!\d)", 1
    )
    return regexp_replace(date_text, r"^(\d{4})(\d\d)", "$1-$2-").try_cast("date")


def cast_to_schema(invoices_df: DataFrame, schema: Schema = INVOICE) -> DataFrame:
    """Cast invoices from another tool to the declared types, such as decimal amounts to doubles.

    NaN becomes null, because Spark sorts it above every number. A missing invoice field raises an error, because
    reading it as null would silently corrupt a feature.
    """
    missing_columns = [
        name for name in INVOICE_FIELDS if name not in invoices_df.columns
    ]
    if missing_columns:
        raise ValueError(f"the invoices lack the columns {missing_columns}")
    source_types = dict(invoices_df.dtypes)

    def build_source_expr(name: str) -> str:
        if name not in source_types:
            return "NULL"
        return (
            f"nanvl({name}, NULL)"
            if source_types[name] in ("float", "double")
            else name
        )

    return invoices_df.selectExpr(
        *(
            f"cast({build_source_expr(name)} AS {sql_type}) AS {name}"
            for name, sql_type in schema.items()
        )
    )


def _read_invoices(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the invoices and, for raw export records, the columns that order them within a file."""
    if path.endswith(".csv"):
        return read_exports(spark, path, strict=True, by_name=True), ["line_no"]
    store = TableStore(spark, path)
    folder = Folder(spark, path)
    if HISTORY in store:
        return store.read(HISTORY), []
    if STAGED in store:
        return store.read(STAGED), ["block", "position"]
    if folder.exists(LATEST_EXPORT_DIR):
        return read_csv(spark, folder.child(LATEST_EXPORT_DIR), INVOICE), []
    return spark.read.parquet(path), []


def _deduplicate_records(records_df: DataFrame, order_columns: list[str]) -> DataFrame:
    """Keep the latest record per id, materialized so that a multi-pass job shuffles the records only once.

    File names are compared in natural sort order, so d10.csv comes after d9.csv.
    """
    padded_name = regexp_replace(
        regexp_replace("file_name", r"\d+", "0" * 20 + "$0"), r"\d*(\d{20})", "$1"
    )
    sortable_df = records_df.withColumn("file_order", padded_name)
    latest_df = materialize(
        get_latest_rows(
            sortable_df, ["invoice_id"], ["file_order", *order_columns]
        ).select(*INVOICE)
    )
    if n_superseded := records_df.count() - latest_df.count():
        log.warning(
            "%d records were superseded by a later one with the same invoice_id",
            n_superseded,
        )
    return latest_df
