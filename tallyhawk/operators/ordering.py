"""Skew-safe row numbering and running aggregates for groups that are too large for one task.

A plain window sends each group to a single task. Here a large group is first range-partitioned into slices by its sort
order. The window runs within each slice, and a small table of per-slice subtotals supplies the offsets from the other
slices. The rows are shuffled once, and results do not depend on the slice boundaries.
Rows with a null key belong to no group, and their results are undefined.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    row_number,
)

from tallyhawk.operators.sizing import fits_broadcast, materialize_if_large
from tallyhawk.operators.slicing import SLICE, Order, Slicing, plan_slices

# For rank limits up to this threshold, Spark applies the per-group limit in each input partition, before the shuffle.
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per slice: its input `term`, and a function to `merge` two partial results."""

    term: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(term: Column | str) -> RunningAggregate:
    """Define a running sum of `term`, which must not be null."""
    return RunningAggregate(
        term, F.sum, lambda current, offset: current + coalesce(offset, lit(0))
    )


def running_max(term: Column | str) -> RunningAggregate:
    """Define a running maximum of `term`, ignoring nulls."""
    return RunningAggregate(term, F.max, greatest)


def add_running_aggregates(
    df: DataFrame,
    slicing: Slicing,
    measures: Mapping[str, RunningAggregate],
    aggregated_from: DataFrame | None = None,
) -> DataFrame:
    """For each measure, add `<name>` (cumulative through the current row) and `<name>_total` (over the whole group).

    If `df` is already aggregated, pass its source as `aggregated_from` so that the subtotals need not wait
    for that shuffle.
    """
    sliced = slicing.assign(df)
    running_window = slicing.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slicing.window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        name: measure.aggregate(measure.term) for name, measure in measures.items()
    }
    partial_results = sliced.select(
        "*",
        *(
            aggregate.over(running_window).alias(name)
            for name, aggregate in aggregates.items()
        ),
        *(
            aggregate.over(total_window).alias(f"{name}_total")
            for name, aggregate in aggregates.items()
        ),
    )
    if not slicing.cuts:
        return partial_results.drop(SLICE)

    offsets = _compute_slice_offsets(
        sliced if aggregated_from is None else slicing.assign(aggregated_from),
        slicing,
        measures,
    )
    # Safe to broadcast: one row per slice of a split group, so fewer than `2 * MAX_SLICES` rows.
    return partial_results.join(
        broadcast(offsets), [*slicing.keys, SLICE], "left"
    ).select(
        *df.columns,
        *(
            measure.merge(col(name), col(f"_earlier_{name}")).alias(name)
            for name, measure in measures.items()
        ),
        *(
            coalesce(f"_overall_{name}", f"{name}_total").alias(f"{name}_total")
            for name in measures
        ),
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number within each group."""
    return _number_sliced_rows(df, plan_slices(df, keys, order), output_col)


def number_summary_rows(summary: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Like `number_rows`, for an aggregate that is usually small. Skips slicing if it is small enough to broadcast."""
    summary = materialize_if_large(summary)
    slicing = (
        Slicing([], order)
        if fits_broadcast(summary)
        else plan_slices(summary, [], order)
    )
    return _number_sliced_rows(summary, slicing, output_col)


def get_top_n_rows(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, output_col: str = "rank"
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1. Each input partition shuffles only its local top `n`."""
    if n > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_SETTING)):
        numbered = number_rows(df, keys, order, output_col)
        return numbered.filter(f"{output_col} <= {n}").withColumn(
            output_col, col(output_col).cast("int")
        )
    return _top_n_by_window(
        df if keys else df.orderBy(*order).limit(n), keys, order, n, output_col
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group, ordering by `recency_cols` descending with nulls last.

    Each input partition shuffles one row per group, so hot keys do not cause skew.
    """
    return _top_n_by_window(
        df, keys, [desc(column) for column in recency_cols], 1, "_recency"
    ).drop("_recency")


def _number_sliced_rows(df: DataFrame, slicing: Slicing, output_col: str) -> DataFrame:
    return add_running_aggregates(df, slicing, {output_col: running_sum(lit(1))}).drop(
        f"{output_col}_total"
    )


def _top_n_by_window(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, output_col: str
) -> DataFrame:
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(f"{output_col} <= {n}")


def _compute_slice_offsets(
    sliced: DataFrame, slicing: Slicing, measures: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a split group, aggregate every measure over the preceding slices and over the whole group."""
    per_slice = sliced.filter(slicing.is_split()).groupBy(*slicing.keys, SLICE)
    subtotals = per_slice.agg(
        *(
            measure.aggregate(measure.term).alias(name)
            for name, measure in measures.items()
        )
    )
    group_window = Window.partitionBy(*slicing.keys).orderBy(SLICE)
    prior_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        *slicing.keys,
        SLICE,
        *(
            measure.aggregate(name).over(prior_window).alias(f"_earlier_{name}")
            for name, measure in measures.items()
        ),
        *(
            measure.aggregate(name).over(total_window).alias(f"_overall_{name}")
            for name, measure in measures.items()
        ),
    )
