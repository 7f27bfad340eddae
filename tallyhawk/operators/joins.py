"""Skew-aware joins that broadcast tables known to be small and otherwise salt hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhawk.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    materialize_if_large,
)
from tallyhawk.operators.slicing import has_key_hash
from tallyhawk.session import get_rows_per_task

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096
# Hot key detection samples this many out of every `get_rows_per_task` rows.
SAMPLES_PER_TASK = 32
# Prefiltering is worthwhile when the filter keys are at most this fraction of the table's keys.
MAX_SELECTIVE_FRACTION = 0.5


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_id: str = "invoice_id",
) -> DataFrame:
    """Join an aggregated lookup via `join_skewed`, measuring its size first because Spark often far overestimates it."""
    return join_skewed(df, materialize_if_large(lookup), keys, how, row_id=row_id)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_id: str = "invoice_id",
    same_keys: DataFrame | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup with few rows per key (left, inner or left_semi).

    A small lookup is broadcast. Otherwise, each hot key's rows are salted by `row_id` and its lookup rows are
    replicated once per salt, so that no single task processes the whole key.

    Hot keys are detected by sampling `df`. If `df` is expensive to compute, pass `same_keys`, a table with the same
    join keys, to sample instead. Streams cannot be sampled up front, so their hot keys are estimated from the
    historical key counts in the lookup's `frequency` column.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)

    if df.isStreaming:
        tasks_per_hot_key = (
            _estimate_hot_keys_from_lookup(lookup, keys, frequency) if frequency else {}
        )
    else:
        tasks_per_hot_key = _detect_hot_keys(
            df if same_keys is None else same_keys, keys
        )
    if not tasks_per_hot_key:
        return df.join(lookup, list(keys), how)
    n_salts = min(max(tasks_per_hot_key.values()), MAX_SALTS)
    salt_buckets = (
        when(has_key_hash(keys, list(tasks_per_hot_key)), n_salts)
        .otherwise(1)
        .cast("bigint")
    )
    # Hashing the partition ID spreads even exact duplicates and, unlike a random salt, is stable across task retries.
    salted = df.withColumn(
        "_salt", pmod(xxhash64(row_id, spark_partition_id()), salt_buckets)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), salt_buckets - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows with no match in `filter_df` using a broadcast semi join, so a later join does not shuffle them.

    If `filter_df` fails the `is_selective` check, return `df` unchanged and leave the filtering to the later join.
    """
    if not is_selective(filter_df, df, keys):
        return df
    return df.join(
        broadcast(filter_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def is_selective(filter_df: DataFrame, df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the keys of `filter_df` are small enough to broadcast and small relative to those of `df`."""
    filter_keys = filter_df.select(*keys)
    all_keys = df.select(*keys)
    return fits_broadcast(filter_keys) and estimate_size_bytes(
        filter_keys
    ) / MAX_SELECTIVE_FRACTION <= estimate_size_bytes(all_keys)


def _detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the estimated number of tasks it needs. Missing a key only affects performance."""
    rows_per_task = get_rows_per_task(df.sparkSession)
    samples_per_task = min(SAMPLES_PER_TASK, rows_per_task)
    counts = (
        df.sample(samples_per_task / rows_per_task, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
    )
    hot_keys = (
        counts.filter(col("count") > samples_per_task)
        .orderBy(desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
    )
    return {
        key_hash: math.ceil(count / samples_per_task)
        for key_hash, count in hot_keys.collect()
    }


def _estimate_hot_keys_from_lookup(
    lookup: DataFrame, keys: Sequence[str], frequency: str
) -> dict[int, int]:
    """Like `_detect_hot_keys`, but assume incoming keys follow the historical frequencies in the lookup."""
    (total,) = lookup.agg(F.sum(frequency)).first()
    rows_per_task = (total or 0) / int(
        lookup.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        lookup.filter(col(frequency) > rows_per_task)
        .orderBy(desc(frequency), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return {
        key_hash: math.ceil(n / rows_per_task)
        for key_hash, n in hot_keys.select(xxhash64(*keys), frequency).collect()
    }
