"""Exact running median per key and day, for keys with any number of rows.

A key's rows are range-partitioned into slices by value, not by date, so each day's median falls in one slice. A slice
can compute it independently given the daily value counts of the key's lower and higher slices. Shuffling those counts
takes one row per day and slice, and only for the few keys that span multiple slices.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    when,
    xxhash64,
)

from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.ordering import add_running_aggregates, running_sum
from tallyhawk.operators.sizing import materialize_if_large
from tallyhawk.operators.slicing import SLICE, Slicing, plan_slices
from tallyhawk.session import get_rows_per_task
from tallyhawk.sources.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def running_middle_values(
    df: DataFrame, *, key: str, day: str, value: str, row_id: str
) -> DataFrame:
    """For each string key and day with a value, return the `middle` of the key's values up to and including that day.

    An odd count yields one row and an even count yields two, so the median is the average of a day's rows.
    """
    values = (
        df.select(key, day, value, xxhash64(row_id))
        .toDF("key", "day", "value", "tie")
        .dropna()
    )
    slicing = plan_slices(values, ["key"], ["value", "tie"])
    sliced = (
        _slice_by_rank(values, slicing)
        if slicing.is_coarse
        else _slice_by_cuts(values, slicing)
    )
    entries = sliced.selectExpr("*", "0L AS n_lower", "0L AS n_higher")
    if slicing.cuts or slicing.is_coarse:
        entries = entries.unionByName(
            _counts_from_other_slices(sliced.filter("is_split")),
            allowMissingColumns=True,
        )
    # Each slice of a split key gets its own partition. Unsplit keys are hashed into partitions of similar size.
    partitions = entries.withColumns(
        {
            "part": expr(
                f"if(is_split, xxhash64(key), pmod(xxhash64(key), {slicing.n_tasks}))"
            ),
            "slice": expr("if(is_split, slice, 0)"),
        }
    ).groupBy("part", "slice")
    return partitions.applyInArrow(
        _find_partition_middle_values, "key string, day date, middle double"
    ).toDF(key, day, "middle")


def _slice_by_cuts(values: DataFrame, slicing: Slicing) -> DataFrame:
    """Add each value's `slice` and an `is_split` flag for keys that span multiple slices."""
    slice_id = col(SLICE).alias("slice")
    is_split = slicing.is_split().alias("is_split")
    return slicing.assign(values).select("key", "day", "value", slice_id, is_split)


def _slice_by_rank(values: DataFrame, slicing: Slicing) -> DataFrame:
    """Like `_slice_by_cuts`, but re-slices by rank when a task can sort a slice on disk but not hold it in memory."""
    slice_size = get_rows_per_task(values.sparkSession)
    ranked = add_running_aggregates(values, slicing, {"rank": running_sum(lit(1))})
    slice_id = f"(rank - 1) DIV {slice_size} AS slice"
    is_split = f"rank_total > {slice_size} AS is_split"
    return materialize(ranked.selectExpr("key", "day", "value", slice_id, is_split))


def _counts_from_other_slices(sliced: DataFrame) -> DataFrame:
    """For each day and slice of a split key, count that day's values in lower and in higher slices."""
    daily_counts = materialize_if_large(
        sliced.groupBy("key", "day", "slice").agg(count("*").alias("n"))
    )
    slice_ranges = daily_counts.groupBy("key").agg(
        F.min("slice").alias("first"), F.max("slice").alias("last")
    )
    nonempty_slices = join_lookup(
        daily_counts, slice_ranges, ["key"], "inner", row_id="day"
    )
    day_window = Window.partitionBy("key", "day").orderBy("slice")
    total_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Fill gaps: each non-empty slice also emits rows for the empty slices below it, and the highest for those above.
    target_slices = sequence(
        coalesce(lag("slice").over(day_window) + 1, "first"),
        when(lead("slice").over(day_window).isNull(), col("last")).otherwise(
            col("slice")
        ),
    )
    running_counts = nonempty_slices.withColumns(
        {
            "through": F.sum("n").over(day_window),
            "total": F.sum("n").over(total_window),
            "reach": target_slices,
        }
    )
    return running_counts.withColumn("target", explode("reach")).selectExpr(
        "key",
        "day",
        "target AS slice",
        "true AS is_split",
        "if(target > slice, through, through - n) AS n_lower",
        "total - if(target < slice, through - n, through) AS n_higher",
    )


def _find_partition_middle_values(entries: pa.Table) -> pa.Table:
    """Return the middle values that fall in this partition, which must hold at most one slice per key."""
    key_ids = entries["key"].dictionary_encode().combine_chunks().indices.to_numpy()
    day = entries["day"].cast(pa.int32()).to_numpy()
    order = np.lexsort((day, key_ids))
    key_ids, day = key_ids[order], day[order]
    value, n_lower, n_higher = (
        entries[name].to_numpy()[order] for name in ("value", "n_lower", "n_higher")
    )
    has_value = ~np.isnan(value)

    day_ends = (
        np.flatnonzero(
            np.append((key_ids[1:] != key_ids[:-1]) | (day[1:] != day[:-1]), True)
        )
        + 1
    )
    key_starts = np.searchsorted(key_ids, key_ids[day_ends - 1])
    cum_local, cum_lower, cum_higher = (
        np.append(0, np.cumsum(counts)) for counts in (has_value, n_lower, n_higher)
    )
    start = cum_local[key_starts]
    stop = cum_local[day_ends]
    rank_offset = cum_lower[day_ends] - cum_lower[key_starts]
    n_total = (
        rank_offset + (stop - start) + cum_higher[day_ends] - cum_higher[key_starts]
    )

    even_idx = np.flatnonzero(n_total % 2 == 0)
    query_idx = np.append(np.arange(len(n_total)), even_idx)
    local_ranks = (
        np.append((n_total - 1) // 2, n_total[even_idx] // 2) - rank_offset[query_idx]
    )
    in_slice = (local_ranks >= 0) & (local_ranks < (stop - start)[query_idx])
    query_idx = query_idx[in_slice]
    local_ranks = local_ranks[in_slice]
    middle = _kth_smallest(
        value[has_value], start[query_idx], stop[query_idx], local_ranks
    )
    return (
        entries.select(["key", "day"])
        .take(order[day_ends[query_idx] - 1])
        .append_column("middle", pa.array(middle))
    )


def _kth_smallest(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return the k-th smallest (0-based) of `values[start:stop]`, vectorized over many ranges.

    Traverses a wavelet matrix: each step determines one bit of the result ranks, most significant bit first.
    """
    sorted_idx = np.argsort(values)
    ranks = np.empty_like(sorted_idx)
    ranks[sorted_idx] = np.arange(len(values))
    result_ranks = np.zeros_like(k)
    for bit in reversed(range(len(values).bit_length())):
        is_zero = (ranks >> bit) & 1 == 0
        cum_zeros = np.append(0, np.cumsum(is_zero))
        n_zeros = cum_zeros[stop] - cum_zeros[start]
        result_bit = k >= n_zeros
        k = k - n_zeros * result_bit
        result_ranks = 2 * result_ranks + result_bit
        start, stop = (
            np.where(
                result_bit, cum_zeros[-1] + bound - cum_zeros[bound], cum_zeros[bound]
            )
            for bound in (start, stop)
        )
        ranks = np.append(ranks[is_zero], ranks[~is_zero])
    return values[sorted_idx[result_ranks]]
