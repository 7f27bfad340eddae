"""Stage raw CSV exports as a typed table, with per-file record counts for reconciliation."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    size,
    when,
)

from tallyhawk.functions.csv_syntax import parse_header_names
from tallyhawk.schemas import INVOICE
from tallyhawk.session import run_concurrently
from tallyhawk.sources import raw_exports
from tallyhawk.sources.deletions import remove_rows
from tallyhawk.sources.export_files import BLOCK, IS_HEADER, Exports, add_line_numbers
from tallyhawk.sources.ledgers import STAGED
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
OTHER_LINES = "other_lines"
BLOCKS = "blocks"
REFUSED_FILES = "refused_files"


@dataclass(frozen=True)
class StagedExports:
    """A staging directory: accepted records, rejected records, and counts and checksums for each file block."""

    store: TableStore

    @property
    def invoices(self) -> DataFrame:
        """The accepted records with their source file and line number."""
        return add_line_numbers(
            self.store.read(STAGED), self.store.read(BLOCKS)
        ).select(*raw_exports.ACCEPTED_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """The rejected lines with their source file, line number and rejection reason."""
        return add_line_numbers(
            self.store.read(QUARANTINE), self.store.read(BLOCKS)
        ).select(*raw_exports.REJECTED_COLUMNS)

    @property
    def refused_files(self) -> DataFrame:
        """The files rejected when reading by header, with their `missing_columns`."""
        if self.store.notes.get("by_header"):
            return self.store.read(REFUSED_FILES)
        return _find_incomplete_headers(self.store).limit(0)

    def account(self) -> DataFrame:
        """Return the total, staged, rejected and labelled record counts for each file, including empty files."""
        totals = (
            F.sum(name).alias(name)
            for name in ("n_records", "n_staged", "n_rejected", "n_labelled")
        )
        return self.store.read(BLOCKS).groupBy("file_name").agg(*totals)


def stage_exports(exports: Exports, staging_dir: str) -> StagedExports:
    """Sync a staging directory with the exports. Reruns are idempotent, including after an interruption.

    The first run scans the text once. Later runs detect changes by checksum and parse only new and modified files.
    Rows from modified or deleted files are removed in the same commit, which rewrites only the affected Parquet files.

    When reading fields by position, a header with a different column order raises an error. When reading by header,
    a file with missing columns is listed in `refused_files`, its records are quarantined, and the job continues.
    """
    store = TableStore(exports.spark, staging_dir)
    if BLOCKS not in store:
        log.info("staging all exports in %s", staging_dir)
        _stage(store, exports.read(), by_header=exports.by_header)
    elif not _sync_staged_files(store, exports):
        log.info("the exports are already staged in %s", staging_dir)
        return StagedExports(store)
    store.commit(by_header=exports.by_header)
    return StagedExports(store)


def quarantine_rejects(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Validate export lines without staging them, quarantine malformed records, and return the quarantine table."""
    store = TableStore(lines.sparkSession, quarantine_dir)
    rejects = store.replace(
        QUARANTINE, raw_exports.get_rejected_records(raw_exports.parse_records(lines))
    )
    store.commit()
    return rejects


def _sync_staged_files(store: TableStore, exports: Exports) -> bool:
    """Apply new, modified and deleted files to the staging tables and return whether anything changed."""
    staged_checksums = (
        store.read(BLOCKS).groupBy("file_name").agg(bit_xor("checksum").alias("staged"))
    )
    joined_checksums = staged_checksums.join(exports.checksums(), "file_name", "full")
    changed_files = materialize(joined_checksums.filter("NOT staged <=> checksum"))
    n_stale, n_unstaged = changed_files.agg(count("staged"), count("checksum")).first()
    log.info(
        "%d staged files are out of date, and %d files are to be parsed",
        n_stale,
        n_unstaged,
    )
    if n_stale:
        stale_files = changed_files.filter("staged IS NOT NULL").select("file_name")
        tables = (
            name
            for name in (STAGED, QUARANTINE, OTHER_LINES, BLOCKS, REFUSED_FILES)
            if name in store
        )
        run_concurrently(
            store.spark,
            *(partial(remove_rows, store, name, stale_files) for name in tables),
        )
    if n_unstaged:
        _stage(
            store,
            exports.read(changed_files.filter("checksum IS NOT NULL")),
            by_header=exports.by_header,
        )
    return bool(n_stale or n_unstaged)


def _stage(store: TableStore, lines: DataFrame, *, by_header: bool) -> None:
    """Parse each line once, store valid records as typed columns and the rest as raw text, and record block stats."""
    location_columns = (*BLOCK, "position")
    columns_by_table = {
        STAGED: (*location_columns, *INVOICE),
        QUARANTINE: (*location_columns, "line", "problem"),
        OTHER_LINES: (*location_columns, "line"),
    }
    target_table = (
        when(~col("is_record"), OTHER_LINES)
        .when(isnull("problem"), STAGED)
        .otherwise(QUARANTINE)
    )
    parsed = raw_exports.parse_for_storage(lines).withColumn("table", target_table)
    is_staged = col("table") == STAGED
    written = store.split(parsed, "table", columns_by_table, append=True)
    block_stats = written.groupBy(*BLOCK).agg(
        count("*").alias("n_lines"),
        count_if("is_record").alias("n_records"),
        count_if(is_staged).alias("n_staged"),
        count_if(col("table") == QUARANTINE).alias("n_rejected"),
        count_if(is_staged & isnotnull("is_anomaly")).alias("n_labelled"),
        bit_xor("stamp").alias("checksum"),
    )
    run_concurrently(
        store.spark,
        lambda: store.append(BLOCKS, block_stats),
        lambda: (
            _report_refused_files(store)
            if by_header
            else raw_exports.validate_header_order(_read_headers(store))
        ),
    )


def _report_refused_files(store: TableStore) -> None:
    if n_rejected_files := store.replace(
        REFUSED_FILES, _find_incomplete_headers(store)
    ).count():
        log.warning(
            "%d files lack invoice columns and were refused; the table %s lists them",
            n_rejected_files,
            REFUSED_FILES,
        )


def _read_headers(store: TableStore) -> DataFrame:
    return store.read(OTHER_LINES).filter(IS_HEADER)


def _find_incomplete_headers(store: TableStore) -> DataFrame:
    files = _read_headers(store).select(
        "file_name",
        raw_exports.missing_columns(parse_header_names()).alias("missing_columns"),
    )
    return files.filter(size("missing_columns") > 0)
