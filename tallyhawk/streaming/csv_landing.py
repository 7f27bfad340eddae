"""Raw CSV source for streaming jobs that isolates bad records and files so they do not block ingestion.

Invalid input is written to the job's own store, in the same commit as its results: individual records go to
`QUARANTINE`, and whole files to the dead-letter table `REJECTED_FILES`.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count_if, expr, lit, when

from tallyhawk.operators.joins import join_lookup
from tallyhawk.schemas import BATCH
from tallyhawk.session import run_concurrently
from tallyhawk.sources import raw_exports
from tallyhawk.sources.export_files import (
    IS_HEADER,
    ExportFolder,
    count_lines,
    add_line_numbers,
    get_unreadable_path,
)
from tallyhawk.sources.ledgers import extract_file_name_date
from tallyhawk.sources.scratch import materialize, scratch_scope
from tallyhawk.sources.store import TableStore
from tallyhawk.streaming.landing import UpdateFn, update_store

log = logging.getLogger(__name__)

INGESTED_FILES = "taken_files"
QUARANTINE = "quarantine"
REJECTED_FILES = "refused_files"


@dataclass(frozen=True)
class ParsedBatch:
    """A batch's valid records, with source location and `batch_date`, and each file's name and `n_rejected`."""

    invoices: DataFrame
    files: DataFrame


@dataclass(frozen=True)
class CsvLanding:
    """A landing directory for CSV batches, each dated by its file name or, failing that, its modification date.

    Fields are read by position, so a file is rejected unless its first line is the standard header. With `any_header`,
    it is rejected only if that line has an invoice column in the wrong position. A file that cannot be read in full is
    rejected as "unreadable", and none of its lines are ingested.
    """

    spark: SparkSession
    path: str
    any_header: bool = False

    def feed(
        self, store_dir: str, update: Callable[[TableStore, ParsedBatch], object]
    ) -> None:
        """Pass the records of all pending files to `update` exactly once, then stop, like `update_store`.

        A rejected file is reported once. After it is fixed in place, the next run ingests it and clears its rejection.
        Unreadable files are retried on every run, since the cause may have been a transient storage error.
        """
        folder = ExportFolder(self.spark, self.path, with_days=True)
        ingest = partial(self._take, update)
        store = TableStore(self.spark, store_dir)
        if REJECTED_FILES in store:
            with scratch_scope(self.spark):
                self._retry_mended(store, folder, ingest)
        update_store(
            folder.stream(),
            store_dir,
            lambda store, lines: ingest(store, _parse_new_files(store, folder, lines)),
        )

    def _retry_mended(
        self, store: TableStore, folder: ExportFolder, ingest: UpdateFn
    ) -> None:
        """Retry modified rejected files with a batch read, since Spark's file stream delivers each path only once."""
        rejected_files = store.read(REJECTED_FILES)
        current_checksums = folder.checksums().join(
            rejected_files, "file_name", "left_semi"
        )
        changed_files = materialize(
            current_checksums.subtract(rejected_files.select("file_name", "checksum"))
        )
        readable_folder = folder.without_unreadable(changed_files)
        changed_files = changed_files.filter(
            ~col("file_name").isin(*readable_folder.skipped)
        )
        if not changed_files.isEmpty():
            store.replace(
                REJECTED_FILES,
                rejected_files.join(changed_files, "file_name", "left_anti"),
            )
            ingest(store, _parse(readable_folder.read(changed_files)))
            store.commit()

    def _take(
        self,
        update: Callable[[TableStore, ParsedBatch], object],
        store: TableStore,
        parsed: DataFrame,
    ) -> None:
        files, line_counts = run_concurrently(
            store.spark,
            lambda: materialize(self._judge_files(parsed)),
            lambda: materialize(count_lines(parsed)),
        )
        rejected_files = files.filter("problem IS NOT NULL").select(
            "file_name", "problem", "header", "n_records", "checksum"
        )
        if n_rejected_files := rejected_files.count():
            log.warning(
                "%d files were refused for their headers; the table %s lists them",
                n_rejected_files,
                REJECTED_FILES,
            )
            parsed = _exclude_files(
                parsed, store.append_part(REJECTED_FILES, rejected_files)
            )

        records = add_line_numbers(parsed, line_counts).filter("is_record")
        batch_date = coalesce(extract_file_name_date(), "written_on").alias(
            "batch_date"
        )
        invoices = records.filter("problem IS NULL").select(
            *raw_exports.ACCEPTED_COLUMNS, batch_date
        )
        accepted_files = files.filter("problem IS NULL").select(
            "file_name", "n_rejected"
        )
        run_concurrently(
            store.spark,
            lambda: update(store, ParsedBatch(invoices, accepted_files)),
            lambda: store.append_part(
                QUARANTINE, raw_exports.get_rejected_records(records)
            ),
            lambda: store.append_part(INGESTED_FILES, accepted_files),
        )

    def _judge_files(self, parsed: DataFrame) -> DataFrame:
        """Validate headers and return one row per file. `problem` is "reordered_header", "unknown_header" or null."""
        files = parsed.groupBy("file_name").agg(
            F.max(expr(f"if({IS_HEADER}, line, NULL)")).alias("line"),
            count_if("is_record").alias("n_records"),
            count_if(expr("is_record AND problem IS NOT NULL")).alias("n_rejected"),
            bit_xor("stamp").alias("checksum"),
        )
        header_error = when(raw_exports.is_reordered_header(), "reordered_header")
        if not self.any_header:
            header_error = header_error.when(
                ~raw_exports.is_standard_header(), "unknown_header"
            )
        return files.withColumn("problem", header_error).withColumnRenamed(
            "line", "header"
        )


# A source of nightly batches: either a stream with the `schemas.BATCH` schema or raw CSV files.
BatchSource = DataFrame | CsvLanding


def ingest_batches(batches: BatchSource, store_dir: str, update: UpdateFn) -> None:
    """Run `update_store` on either kind of `BatchSource`."""
    if isinstance(batches, CsvLanding):
        batches.feed(
            store_dir, lambda store, batch: update(store, batch.invoices.select(*BATCH))
        )
    else:
        update_store(batches, store_dir, update)


def _parse_new_files(
    store: TableStore, folder: ExportFolder, lines: DataFrame
) -> DataFrame:
    """Parse the lines of a micro-batch's new files, recording unreadable files in the dead-letter table.

    A single unreadable file fails the whole micro-batch scan, so the fallback is a batch read of all pending files.
    """
    # The stream redelivers processed files if they were read by the batch fallback, or if its checkpoint was lost.
    processed_files = [
        store.read(name) for name in (INGESTED_FILES, REJECTED_FILES) if name in store
    ]
    try:
        return _parse(reduce(_exclude_files, processed_files, lines))
    except Py4JJavaError as error:
        if get_unreadable_path(error) is None:
            raise
    pending_files = folder.checksums()
    for files in processed_files:
        pending_files = pending_files.join(files, "file_name", "left_anti")
    pending_files = materialize(pending_files)
    readable_folder = folder.without_unreadable(pending_files)
    if readable_folder.skipped:
        log.warning(
            "%d files could not be read; the table %s lists them",
            len(readable_folder.skipped),
            REJECTED_FILES,
        )
        # A file with a null checksum always counts as changed, so it is retried on every run.
        null_columns = (
            "string(NULL) AS header",
            "bigint(NULL) AS n_records",
            "bigint(NULL) AS checksum",
        )
        unreadable_files = pending_files.filter(
            col("file_name").isin(*readable_folder.skipped)
        )
        store.append_part(
            REJECTED_FILES,
            unreadable_files.selectExpr(
                "file_name", "'unreadable' AS problem", *null_columns
            ),
        )
    return _parse(readable_folder.read(pending_files))


def _parse(lines: DataFrame) -> DataFrame:
    return materialize(raw_exports.parse_for_storage(lines))


def _exclude_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Filter out the lines that belong to the given files."""
    excluded_files = files.select("file_name", lit(True).alias("is_listed"))
    return (
        join_lookup(lines, excluded_files, ["file_name"], row_id="position")
        .filter("is_listed IS NULL")
        .drop("is_listed")
    )
