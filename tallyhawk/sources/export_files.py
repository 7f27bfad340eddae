"""Read raw export lines from files or from a table they were already loaded into.

A large file is read in blocks by several tasks, none of which knows how many lines precede its block. A line is
therefore identified by its `file_name`, `block` and 1-based `position` in that block. `add_line_numbers` converts
these to line numbers using per-block line counts, so the text is read only once.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    nullif,
    regexp_replace,
    substr,
    substring_index,
    to_date,
    url_decode,
    xxhash64,
)

from tallyhawk.functions.csv_syntax import strip_carriage_return
from tallyhawk.operators.joins import join_lookup
from tallyhawk.sources.files import Folder

BLOCK = ("file_name", "block")
IS_HEADER = "block = 0 AND position = 1"
# Maximum number of files to filter by name. Larger sets are filtered by their modification time range.
MAX_NAMED_FILES = 1_024

_MODIFIED_AT = "unix_micros(_metadata.file_modification_time)"
_FILE_CHECKSUM = f"xxhash64(_metadata.file_size, {_MODIFIED_AT})"
_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"
_FAILED_READ = re.compile(
    r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\.\s"
)


class Exports(Protocol):
    """A set of raw CSV exports. Fields are resolved by position, or by name if `by_header` is set."""

    by_header: ClassVar[bool]

    @property
    def spark(self) -> SparkSession:
        """The session used to read the exports."""

    def checksums(self) -> DataFrame:
        """Return one row per `file_name`, with a `checksum` that changes whenever the file does."""

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read each `line` and its location from `files` (default: all). A file's `stamp`s XOR to its checksum."""


@dataclass(frozen=True)
class ExportFolder:
    """A CSV file, directory or glob. Checksums use size and modification time, so known files are never opened.

    File names are relative to the directory, or to the glob prefix before the first wildcard. With `with_days`, each
    line also has its file's modification date as `written_on`. Files listed in `skipped` are not opened.
    """

    spark: SparkSession
    path: str
    with_days: bool = False
    skipped: tuple[str, ...] = ()
    by_header: ClassVar[bool] = False

    def checksums(self) -> DataFrame:
        """Return each file's checksum, computed from the directory listing."""
        return self._listing().select("file_name", "checksum")

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Read the requested files. Others are never parsed, and not opened unless `files` exceeds `MAX_NAMED_FILES`."""
        return self.read_raw(files).withColumn("line", strip_carriage_return())

    def read_raw(self, files: DataFrame | None = None) -> DataFrame:
        """Like `read`, but a line that ends in CRLF keeps its carriage return."""
        return _filter_to_files(self._placed(self._text(files)), files)

    def without_unreadable(self, files: DataFrame) -> "ExportFolder":
        """Return this source with any unreadable `files`, such as truncated archives, added to `skipped`.

        Spark can ignore corrupt files, but it keeps the lines read before the failure and does not report the file.
        Instead, scan the files without parsing them, and retry after excluding each one that fails.
        """
        folder = self
        while True:
            try:
                folder._text(files).count()
                return folder
            except Py4JJavaError as error:
                (name,) = (
                    self.spark.range(1)
                    .select(self._file_name(lit(get_unreadable_path(error))))
                    .first()
                )
                if name is None or name in folder.skipped:
                    raise
                folder = replace(folder, skipped=(*folder.skipped, name))

    def stream(self) -> DataFrame:
        """Like `read`, but stream files as they arrive. All lines of a file are in the same micro-batch."""
        text = self.spark.readStream.text(self.path, lineSep="\n")
        return self._placed(text).withColumn("line", strip_carriage_return())

    def _text(self, files: DataFrame | None) -> DataFrame:
        """Read files as text. Spark prunes the listing by name and modification time before opening any file."""
        text = self.spark.read.text(self.path, lineSep="\n")
        if self.skipped:
            text = text.filter(~self._file_name().isin(*self.skipped))
        if files is None:
            return text
        names = [
            name for (name,) in files.select("file_name").take(MAX_NAMED_FILES + 1)
        ]
        if len(names) <= MAX_NAMED_FILES:
            return text.filter(self._file_name().isin(names))
        requested_files = self._listing().join(files, "file_name", "left_semi")
        min_mtime, max_mtime = requested_files.agg(
            F.min("modified_at"), F.max("modified_at")
        ).first()
        return text.filter(expr(_MODIFIED_AT).between(min_mtime, max_mtime))

    def _placed(self, text: DataFrame) -> DataFrame:
        lines = text.select(
            self._file_name(),
            col("_metadata.file_block_start").alias("block"),
            _row_number_in_key_run(
                xxhash64("_metadata.file_path", "_metadata.file_block_start")
            ).alias("position"),
            col("value").alias("line"),
            expr(_FILE_CHECKSUM).alias("stamp"),
            *(
                [to_date("_metadata.file_modification_time").alias("written_on")]
                if self.with_days
                else []
            ),
        )
        return lines.withColumn("stamp", expr(f"if({IS_HEADER}, stamp, 0)"))

    def _listing(self) -> DataFrame:
        metadata_cols = (
            expr(f"{_MODIFIED_AT} AS modified_at"),
            expr(f"{_FILE_CHECKSUM} AS checksum"),
        )
        return (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .select(self._file_name(), *metadata_cols)
        )

    def _file_name(self, uri: Column | str = "_metadata.file_path") -> Column:
        """Extract the relative file name. Spark URL-encodes paths, but a plus sign is literal."""
        pattern = re.sub(_SCHEME_AND_HOST, "", Folder(self.spark, self.path).uri)
        root = re.match(r"[^*?\[{]*/", f"{pattern}/")[0]
        path = url_decode(F.replace(uri, lit("+"), lit("%2B")))
        relative_path = substr(
            regexp_replace(path, _SCHEME_AND_HOST, ""), lit(len(root) + 1)
        )
        return coalesce(
            nullif(relative_path, lit("")), substring_index(path, "/", -1)
        ).alias("file_name")


@dataclass(frozen=True)
class ExportTable:
    """Exports that have been loaded as a table of `file_name`, `line_no` and `line`. Each file is one block."""

    lines: DataFrame
    by_header: ClassVar[bool] = False

    @property
    def spark(self) -> SparkSession:
        """The table's session."""
        return self.lines.sparkSession

    def checksums(self) -> DataFrame:
        """Compute a checksum of each file's lines."""
        return self.read().groupBy("file_name").agg(bit_xor("stamp").alias("checksum"))

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Return the table's lines and their locations, optionally filtered to `files`."""
        select_exprs = (
            "file_name",
            "0L AS block",
            "line_no AS position",
            "line",
            "xxhash64(line_no, line) AS stamp",
        )
        return _filter_to_files(self.lines.selectExpr(*select_exprs), files)


def get_unreadable_path(error: Py4JJavaError) -> str | None:
    """Return the path of the file that a job failed to read, or None if it failed for another reason."""
    match = _FAILED_READ.search(str(error))
    return match[1] if match else None


def count_lines(lines: DataFrame) -> DataFrame:
    """Count the lines in each block as `n_lines`."""
    return lines.groupBy(*BLOCK).agg(count("*").alias("n_lines"))


def add_line_numbers(df: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Add each row's `line_no`, given the `n_lines` of all blocks. Spark eliminates the join if `line_no` is unused."""
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("n_lines")
    offsets = (
        block_counts.withColumn("before", line_offset)
        .groupBy(*BLOCK)
        .agg(F.max("before").alias("before"))
    )
    return df.join(offsets, list(BLOCK), "left").selectExpr(
        *df.columns, "before + position AS line_no"
    )


def _row_number_in_key_run(key: Column) -> Column:
    """Number a partition's rows from 1, restarting when the key changes. No built-in does this without a shuffle."""

    @arrow_udf("long")
    def number_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_position = 0, 0
        for batch in batches:
            keys = batch.to_numpy()
            indices = np.arange(len(batch))
            run_starts = np.where(
                np.diff(keys, prepend=last_key) != 0, indices, -last_position
            )
            positions = indices - np.maximum.accumulate(run_starts) + 1
            last_key, last_position = keys[-1], positions[-1]
            yield pa.array(positions)

    return number_rows.asNondeterministic()(key)


def _filter_to_files(lines: DataFrame, files: DataFrame | None) -> DataFrame:
    if files is None:
        return lines
    return join_lookup(
        lines, files.select("file_name"), ["file_name"], "left_semi", row_id="position"
    )
