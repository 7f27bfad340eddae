"""Range-partition oversized groups into slices that each fit in one task.

Slice boundaries come from a bounded sample and are embedded in the plan as literals. Slice assignment is therefore
deterministic: a row gets the same slice in every branch of a query and on every task retry.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyhawk.session import get_rows_per_task

# Ascending sort expressions; negate a number to sort descending. Rows that tie on all of them share a slice.
Order = Sequence[Column | str]

SLICE = "_slice"
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries along `order` for the groups of `keys`, in a table large enough for `n_tasks` tasks.

    `cuts` holds the boundaries as ascending sort keys; small groups have none.
    """

    keys: Sequence[str]
    order: Order
    cuts: Sequence[dict[str, Any]] = ()
    n_tasks: int = 1

    @classmethod
    def at_values(cls, column: str, values: Sequence[Any]) -> "Slicing":
        """Create a slicing that splits a whole table at the given ascending values of one column."""
        return cls([], [column], [{"by_0": value} for value in values])

    @property
    def is_coarse(self) -> bool:
        """Whether the table is so large that `MAX_SLICES` slices each hold more than `get_rows_per_task` rows."""
        return self.n_tasks > MAX_SLICES

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SLICE` column: 0 for unsplit groups, otherwise the number of boundaries at or below the row.

        Uses a binary search with one projection per level, which keeps it within whole-stage codegen.
        """
        if not self.cuts:
            return df.withColumn(SLICE, lit(0))
        sort_key = when(self.is_split(), _sort_key(self.keys, self.order))
        sliced = df.select("*", sort_key.alias("_sort_key"), lit(0).alias(SLICE))
        boundaries_type = ArrayType(sliced.schema["_sort_key"].dataType)
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = from_json(
                lit(json.dumps(self.cuts[2**level - 1 :: 2 ** (level + 1)])),
                boundaries_type,
            )
            is_past_pivot = get(pivots, SLICE) <= col("_sort_key")
            sliced = sliced.withColumn(
                SLICE, F.expr(f"2 * {SLICE}") + when(is_past_pivot, 1).otherwise(0)
            )
        # Each level references the previous one twice, so tracing a join key back through them takes the optimizer
        # exponential time. The explode acts as an optimization barrier.
        return sliced.drop("_sort_key").withColumn(SLICE, explode(array(SLICE)))

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by group and slice, for use on the output of `assign`."""
        partition_cols = [*self.keys, SLICE]
        if self.keys and self.cuts:
            # A leading hash lets the sort distinguish groups without comparing long keys that share a prefix.
            partition_cols = [xxhash64(*partition_cols), *partition_cols]
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def is_split(self) -> Column:
        """Return whether a row's group is split. Split groups have fewer than `2 * MAX_SLICES` slices in total."""
        if not (self.keys and self.cuts):
            return lit(bool(self.cuts))
        return has_key_hash(
            self.keys, sorted({boundary["key_hash"] for boundary in self.cuts})
        )


def plan_slices(
    df: DataFrame, keys: Sequence[str], order: Order, n_rows: int | None = None
) -> Slicing:
    """Plan slices of about `get_rows_per_task` rows for large groups, sampling `SAMPLES_PER_SLICE` keys per slice.

    Pass `n_rows` if it is known, to avoid a count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_tasks = math.ceil(n_rows / get_rows_per_task(df.sparkSession))
    if n_tasks <= 1:
        return Slicing(keys, order)
    sample = df.sample(
        min(1.0, min(n_tasks, MAX_SLICES) * SAMPLES_PER_SLICE / n_rows), seed=0
    )
    return plan_slices_from_sample(sample, keys, order, n_tasks)


def plan_slices_from_sample(
    sample: DataFrame, keys: Sequence[str], order: Order, n_tasks: int
) -> Slicing:
    """Choose boundaries that divide a sample (a few rows per slice) evenly across `n_tasks` tasks."""
    n_slices = min(n_tasks, MAX_SLICES)
    if n_slices <= 1:
        return Slicing(keys, order)
    sorted_sample = sample.agg(
        sort_array(collect_list(_sort_key(keys, order))).alias("sample")
    )
    boundary_expr = f"transform(sequence(1L, {n_slices - 1}L), i -> get(sample, int(i * size(sample) DIV {n_slices})))"
    boundaries = json.loads(
        sorted_sample.selectExpr(f"to_json(array_compact({boundary_expr}))").first()[0]
    )
    if keys:
        # A group with only one boundary is smaller than two slices, so it is not split.
        boundaries_per_group = Counter(boundary["key_hash"] for boundary in boundaries)
        boundaries = [
            boundary
            for boundary in boundaries
            if boundaries_per_group[boundary["key_hash"]] > 1
        ]
    return Slicing(keys, order, boundaries, n_tasks)


def has_key_hash(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return whether the `xxhash64` of a row's keys is in `hashes`, which must not be empty."""
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _sort_key(keys: Sequence[str], order: Order) -> Column:
    """Build the sort key struct. Group keys are hashed so that boundaries stay small regardless of key length."""
    fields = (
        (col(expr) if isinstance(expr, str) else expr).alias(f"by_{i}")
        for i, expr in enumerate(order)
    )
    return struct(*([xxhash64(*keys).alias("key_hash")] if keys else []), *fields)
