"""Upsert batches into a `KeyedTable`, merging on write so that reads remain a plain scan.

The amount of data written depends on the batch, not on the table size. For each key range:

- if nothing changes, because the batch has no keys there or its rows are stale or identical, nothing is written;
- if there are only inserts, they are appended as a new file;
- if a stored row is updated, the range is rewritten without a shuffle;
- if a changed range has grown too large or has too many files, it is repartitioned.

For ranges that are not rewritten, only the span of the batch's keys is read.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    is_valid_utf8,
    isnull,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tallyhawk.operators.merging import should_upsert, join_old_and_new
from tallyhawk.operators.ordering import get_latest_rows
from tallyhawk.operators.sizing import ensure_materialized
from tallyhawk.session import get_rows_per_task
from tallyhawk.sources.column_types import evolve_schema
from tallyhawk.sources.key_ranges import (
    RANGE,
    RESERVED_COLUMNS,
    KeyedTable,
    KeyRange,
    sort_ranges,
    is_in_ranges,
)
from tallyhawk.sources.store import TableStore

# New ranges are sized by `get_rows_per_task`, or larger if the table would otherwise exceed this many ranges.
MAX_NEW_RANGES = 4_096
MAX_FILES_PER_RANGE = 8
SAMPLES_PER_RANGE = 32
# Rebucket a table when both its range count and the shuffle partition count reach this multiple of its bucket count.
BUCKET_SHORTAGE = 4
# Key of the store note that records each upserted table's recency columns, which determine the latest row per key.
RECENCY_NOTE = "recency"


def upsert(
    store: TableStore,
    name: str,
    changes_df: DataFrame,
    recency_columns: Sequence[str],
    initial_df: DataFrame | None = None,
    *,
    key: str = "invoice_id",
) -> DataFrame:
    """Upsert changes into a table and return it as written. The keys of `changes_df` must be unique and non-null.

    For each key, the whole row with the greatest `recency_columns` is kept, with nulls sorting lowest. On a tie, the
    change replaces the stored row, so a corrected rerun takes effect. Columns missing from either side are filled with
    null. If the table does not exist yet, `initial_df` provides its initial rows.

    Unaffected ranges keep their files, so the stored types are fixed and `evolve_schema` aligns the changes with them.
    The upsert takes effect when the caller commits the store.
    """
    stored_recency = store.notes.setdefault(RECENCY_NOTE, {}).setdefault(
        name, list(recency_columns)
    )
    if stored_recency != list(recency_columns):
        raise ValueError(
            f"the rows of {name} are ordered by {stored_recency}, not by {list(recency_columns)}"
        )
    table, changes_df = KeyedTable(store, name, key), ensure_materialized(changes_df)
    stored_df = (
        store.read(name, [] if table.ranges else None) if name in store else initial_df
    )
    columns = {
        column.lower()
        for df in (stored_df, changes_df)
        if df is not None
        for column in df.columns
    }
    if reserved := sorted(columns & RESERVED_COLUMNS):
        raise ValueError(f"the column names {reserved} are reserved in a keyed table")
    if table.ranges:
        changes_df, schema = evolve_schema(changes_df, stored_df.schema)
        ranges = _merge(table, changes_df, recency_columns)
    else:
        df = _union_changes(stored_df, changes_df)
        n_rows = df.count()
        schema = df.drop("_is_change").schema.toNullable()
        ranges = _repartition_ranges(
            table,
            [KeyRange(0, None, n_rows)],
            df,
            recency_columns,
            _target_rows_per_range(table, n_rows),
        )
    table.define(schema, ranges)
    return store.read(name)


def _merge(
    table: KeyedTable, changes_df: DataFrame, recency_columns: Sequence[str]
) -> list[KeyRange]:
    """Merge changes into a table that already has ranges, and return all of its resulting ranges."""
    spans = table.spans_of(changes_df)
    rows_per_range = _target_rows_per_range(
        table, sum(item.n_rows for item in (*table.ranges, *spans.values()))
    )
    needs_rebucketing = (
        min(len(table.ranges), table.n_session_partitions)
        >= BUCKET_SHORTAGE * table.n_buckets
    )
    if needs_rebucketing:
        table.n_buckets = table.n_session_partitions

    finalized, to_merge, to_repartition = [], [], []
    for key_range in table.ranges:
        n_incoming = spans[key_range.number].n_rows if key_range.number in spans else 0
        if needs_rebucketing or n_incoming > 2 * rows_per_range:
            to_repartition.append(
                replace(key_range, n_rows=key_range.n_rows + n_incoming)
            )
        elif n_incoming:
            to_merge.append(key_range)
        else:
            finalized.append(key_range)
    if to_merge:
        span_filter = table.covering([spans[r.number] for r in to_merge])
        merged, over_limit = _merge_in_place(
            table,
            to_merge,
            span_filter,
            changes_df,
            recency_columns,
            2 * rows_per_range,
        )
        finalized = finalized + merged
        to_repartition = to_repartition + over_limit
    if not to_repartition:
        return finalized
    to_repartition = sort_ranges(to_repartition)
    incoming_df = (
        table.place(changes_df, table.ranges)
        .filter(is_in_ranges(to_repartition))
        .drop(RANGE)
    )
    return finalized + _repartition_ranges(
        table,
        to_repartition,
        _union_changes(table.scan(to_repartition), incoming_df),
        recency_columns,
        rows_per_range,
    )


def _merge_in_place(
    table: KeyedTable,
    ranges: Sequence[KeyRange],
    span_filter: Column,
    changes_df: DataFrame,
    recency_columns: Sequence[str],
    max_rows: int,
) -> tuple[list[KeyRange], list[KeyRange]]:
    """Count the inserts and updates per range, then append to or rewrite only the ranges that change.

    Returns the fully merged ranges, and the ranges left unwritten because they would exceed the row or file limit.
    """
    incoming_df = table.sent_to_files(changes_df)
    join_keys = [RANGE, table.key]
    is_insert = isnull("old")
    should_apply = should_upsert(recency_columns)
    with table.in_place(ranges) as stored_df:
        by_range = join_old_and_new(
            stored_df.filter(span_filter),
            incoming_df.filter(is_in_ranges(ranges)),
            join_keys,
            "right",
        ).groupBy(RANGE)
        counts = by_range.agg(
            count_if(is_insert), count_if(should_apply & (col("old") != col("new")))
        ).collect()
        counts_by_range = {
            number: (n_inserts, n_updates) for number, n_inserts, n_updates in counts
        }

        unchanged = []
        over_limit = []
        to_rewrite = []
        to_append = []
        for key_range in ranges:
            n_inserts, n_updates = counts_by_range[key_range.number]
            resized_range = replace(key_range, n_rows=key_range.n_rows + n_inserts)
            if not (n_inserts or n_updates):
                unchanged.append(key_range)
            elif (
                resized_range.n_rows > max_rows
                or len(key_range.folders) >= MAX_FILES_PER_RANGE
            ):
                over_limit.append(resized_range)
            elif n_updates:
                to_rewrite.append(replace(resized_range, folders=[]))
            else:
                to_append.append(resized_range)
        if not (changed := to_rewrite + to_append):
            return unchanged, over_limit

        pruned_df = stored_df.filter(
            is_in_ranges(changed) & (is_in_ranges(to_rewrite) | span_filter)
        )
        joined_df = join_old_and_new(
            pruned_df, incoming_df.filter(is_in_ranges(changed)), join_keys, "full"
        )
        latest_row = when(should_apply, col("new")).otherwise(col("old")).alias("row")
        new_folders = table.write(
            joined_df.filter(is_insert | is_in_ranges(to_rewrite))
            .select(latest_row)
            .select("row.*")
        )
    return (
        unchanged
        + [replace(r, folders=[*r.folders, new_folders[r.number]]) for r in changed],
        over_limit,
    )


def _repartition_ranges(
    table: KeyedTable,
    ranges: Sequence[KeyRange],
    df: DataFrame,
    recency_columns: Sequence[str],
    rows_per_range: int,
) -> list[KeyRange]:
    """Write `_union_changes` output as ranges of about `rows_per_range` rows, so no task gets an oversized range."""
    is_oversized = any(r.n_rows > 1.5 * rows_per_range for r in ranges)
    new_ranges = (
        _split_ranges(table, ranges, df, rows_per_range) if is_oversized else ranges
    )
    ranged_df = table.place(df, new_ranges).repartition(2 * len(new_ranges) - 1, RANGE)
    if "_is_change" in df.columns:
        ranged_df = get_latest_rows(
            ranged_df, [RANGE, table.key], [*recency_columns, "_is_change"]
        ).drop("_is_change")
    new_folders = table.write(ranged_df)
    return [
        replace(r, folders=[new_folders[r.number]])
        for r in new_ranges
        if r.number in new_folders
    ]


def _split_ranges(
    table: KeyedTable, ranges: Sequence[KeyRange], df: DataFrame, rows_per_range: int
) -> list[KeyRange]:
    """Split each range evenly, using a hash-based sample of about `SAMPLES_PER_RANGE` keys per new range."""
    stride = math.ceil(rows_per_range / SAMPLES_PER_RANGE)
    key = col(table.key)
    is_sampled = (pmod(xxhash64(key), lit(stride)) == 0) & is_valid_utf8(
        key.cast("string")
    )
    by_range = table.place(df.select(key).filter(is_sampled), ranges).groupBy(RANGE)
    samples = dict(by_range.agg(sort_array(collect_set(key))).collect())
    range_numbers = count(max(r.number for r in (*table.ranges, *ranges)) + 1)
    new_ranges = []
    for key_range in ranges:
        sample = samples.get(key_range.number, [])
        n_splits = max(round(len(sample) * stride / rows_per_range), 1)
        for start, stop in pairwise(
            len(sample) * i // n_splits for i in range(n_splits + 1)
        ):
            new_ranges.append(
                KeyRange(
                    next(range_numbers),
                    sample[start] if start else key_range.first_key,
                    (stop - start) * stride,
                )
            )
    return new_ranges


def _union_changes(stored_df: DataFrame | None, changes_df: DataFrame) -> DataFrame:
    """Union the stored rows with the changes, flagged by `_is_change`. Without `stored_df`, return the changes as is."""
    if stored_df is None:
        return changes_df
    return stored_df.unionByName(
        changes_df.withColumn("_is_change", lit(True)), allowMissingColumns=True
    )


def _target_rows_per_range(table: KeyedTable, n_rows: int) -> int:
    return max(get_rows_per_task(table.store.spark), math.ceil(n_rows / MAX_NEW_RANGES))
