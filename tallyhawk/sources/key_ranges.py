"""Stored tables with one row per key, range-partitioned by that key.

The store's manifest lists each range's first key and folders, so a lookup of a few keys reads only their ranges. Ranges
are stable: splitting an oversized range does not affect the others. Files are also bucketed by range, so a batch of
any size can be repartitioned to match the buckets and joined without shuffling the stored rows. Each file is sorted
by key, so within a range Parquet's page index skips pages outside the min/max span of the requested keys.
"""

import json
import operator
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    is_valid_utf8,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tallyhawk.operators.sizing import fits_broadcast
from tallyhawk.operators.slicing import SLICE, Slicing
from tallyhawk.session import overridden
from tallyhawk.sources.files import Folder
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore

RANGE = "key_range"
RESERVED_COLUMNS = frozenset({RANGE, SLICE, "part"})
# Maximum number of key spans pushed down as a scan filter. Above this, the matching ranges are read in full.
MAX_PUSHED_SPANS = 64

# Allows a join on range and key to reuse a partitioning by range alone.
_JOIN_WITHIN_RANGES = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class KeyRange:
    """A range of about `n_rows` keys, from `first_key` up to the next range. The first range has no lower bound."""

    number: int
    first_key: str | int | None
    n_rows: int
    folders: Sequence[str] = ()


@dataclass(frozen=True)
class KeySpan:
    """Row count and min/max key of the rows that fall in one range. The bounds are None if a key is not valid UTF-8."""

    n_rows: int
    lowest: str | int | None
    highest: str | int | None


class KeyedTable:
    """A stored table with its `ranges` in key order. Write it with `upserts.upsert` and scan it with `store.read`."""

    def __init__(self, store: TableStore, name: str, key: str = "invoice_id"):
        layout = store.layout(name)
        if layout.get("key", key) != key:
            raise ValueError(f"{name} is keyed by {layout['key']}, not by {key}")
        self.store, self.name, self.key = store, name, key
        self.ranges = [KeyRange(**entry) for entry in layout.get("ranges", [])]
        self.n_buckets = (
            layout["n_buckets"] if self.ranges else self.n_session_partitions
        )

    @property
    def n_session_partitions(self) -> int:
        """The session's number of shuffle partitions."""
        return int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in `lookup_df`. Lookup keys may be null, unknown or heavily duplicated.

        Reads only the spans of those keys and does not shuffle stored rows.
        """
        keys_df = lookup_df.select(self.key).dropna()
        if not self.ranges:
            return self.store.read(self.name).join(
                keys_df.distinct(), self.key, "left_semi"
            )
        if len(self.ranges) == 1:
            matched_ranges = self.ranges
            span_filter = lit(True)
        else:
            spans = self.spans_of(keys_df)
            matched_ranges = [r for r in self.ranges if r.number in spans]
            span_filter = self.covering(spans.values())
        if not matched_ranges:
            return self.scan([])
        if fits_broadcast(keys_df):
            return (
                self.scan(matched_ranges)
                .filter(span_filter)
                .join(broadcast(keys_df), self.key, "left_semi")
            )
        with self.in_place(matched_ranges) as stored_df:
            matched_df = stored_df.filter(span_filter).join(
                self.sent_to_files(keys_df.distinct()), [RANGE, self.key], "left_semi"
            )
            return materialize(matched_df.select(self.store.schema(self.name).names))

    def spans_of(self, df: DataFrame) -> dict[int, KeySpan]:
        """Return the span of the keys of `df` in each range they fall in, keyed by range number."""
        key = col(self.key)
        all_valid_utf8 = bool_and(is_valid_utf8(key.cast("string")))
        by_range = self.place(df.select(key), self.ranges).groupBy(RANGE)
        spans_df = by_range.agg(
            count("*"),
            when(all_valid_utf8, F.min(key)),
            when(all_valid_utf8, F.max(key)),
        )
        return {number: KeySpan(*span) for number, *span in spans_df.collect()}

    def covering(self, spans: Collection[KeySpan]) -> Column:
        """Build a pushdown predicate for Parquet page skipping that matches at least every key in the spans."""
        if len(spans) > MAX_PUSHED_SPANS or any(span.lowest is None for span in spans):
            return lit(True)
        key = col(self.key)
        return reduce(
            operator.or_,
            (key.between(span.lowest, span.highest) for span in spans),
            lit(False),
        )

    def place(self, df: DataFrame, ranges: Sequence[KeyRange]) -> DataFrame:
        """Assign each row to one of `ranges` by its key, adding the range number as the `RANGE` column."""
        slicing = Slicing.at_values(self.key, [r.first_key for r in ranges[1:]])
        range_numbers = from_json(
            lit(json.dumps([r.number for r in ranges])), "array<int>"
        )
        # The generator prevents a constant range number from being constant-folded out of the join keys.
        return (
            slicing.assign(df)
            .withColumn(RANGE, explode(array(get(range_numbers, SLICE))))
            .drop(SLICE)
        )

    def scan(self, ranges: Sequence[KeyRange]) -> DataFrame:
        """Read the stored rows of the given ranges."""
        return self.store.read(
            self.name, [folder for r in ranges for folder in r.folders]
        )

    def sent_to_files(self, df: DataFrame) -> DataFrame:
        """Add the `RANGE` column and repartition to match the buckets of `in_place`."""
        return self.place(df, self.ranges).repartition(self.n_buckets, RANGE)

    @contextmanager
    def in_place(self, ranges: Sequence[KeyRange]) -> Iterator[DataFrame]:
        """Yield a bucketed `scan` with `RANGE`. Joins on `RANGE` and the key run inside the block do not shuffle it."""
        spark = self.store.spark
        folders = [folder for r in ranges for folder in r.folders]
        root = (
            Folder(spark, self.store.data_path())
            .uri.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        partitions = " ".join(
            f"PARTITION (part = {i}) LOCATION '{root}/{folder}'"
            for i, folder in enumerate(folders)
        )
        with self._catalog_entry() as temp_table, overridden(
            spark, _JOIN_WITHIN_RANGES
        ):
            spark.sql(
                f"""CREATE TABLE {temp_table} ({self.store.schema(self.name).toDDL()}, {RANGE} int, part int) USING parquet
                PARTITIONED BY (part) CLUSTERED BY ({RANGE}) INTO {self.n_buckets} BUCKETS LOCATION '{root}'"""
            )
            spark.sql(f"ALTER TABLE {temp_table} ADD {partitions}")
            yield spark.table(temp_table).drop("part")

    def write(self, ranged_df: DataFrame) -> dict[int, str]:
        """Write rows that have a `RANGE` column, and return the new folder of each range that received rows."""
        folder = self.store.new_folder(self.name)
        target = Folder(self.store.spark, self.store.data_path(folder))
        writer = ranged_df.withColumn("part", col(RANGE)).write.partitionBy("part")
        with self._catalog_entry() as temp_table:
            writer.bucketBy(self.n_buckets, RANGE).sortBy(self.key).saveAsTable(
                temp_table, "parquet", path=target.uri
            )
        return {
            int(part.removeprefix("part=")): f"{folder}/{part}"
            for part in target.sizes()
        }

    def define(self, schema: StructType, ranges: Sequence[KeyRange]) -> None:
        """Set the table's schema and ranges. Takes effect when the store is committed."""
        self.ranges = sort_ranges(ranges)
        layout = {
            "key": self.key,
            "n_buckets": self.n_buckets,
            "ranges": list(map(asdict, self.ranges)),
        }
        self.store.define(
            self.name,
            schema,
            [folder for r in self.ranges for folder in r.folders],
            layout,
        )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a name for a temporary external table, as bucketing requires a catalog. Dropping it keeps the files."""
        temp_table = f"tallyhawk_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def sort_ranges(ranges: Sequence[KeyRange]) -> list[KeyRange]:
    """Sort ranges by their first key, as `KeyedTable.place` requires."""
    return sorted(ranges, key=lambda r: (r.first_key is not None, r.first_key))


def is_in_ranges(ranges: Sequence[KeyRange]) -> Column:
    """Check whether a row's `RANGE` is one of the given ranges."""
    return expr(
        f"{RANGE} IN ({', '.join(str(r.number) for r in ranges)})"
        if ranges
        else "false"
    )
