"""Locate the quantiles of large groups with a histogram, so the remaining values need not be sorted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    signum,
)

from tallyhawk.operators.joins import join_lookup
from tallyhawk.session import get_rows_per_task

# Each bin is about 1.6% wider than the previous one, so fewer than 100,000 bins cover the full double range.
BINS_PER_LOG_UNIT = 64
# The values within this many ranks of a quantile are enough to compute it and its leave-one-out variants.
NEIGHBOURS = 3


def coarsen_between_quantiles(
    df: DataFrame, key_col: str, value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Collapse the values between adjacent quantiles to one value, in groups with over `get_rows_per_task` values.

    Sort order and the values in the bins around each quantile are preserved, so those quantiles stay exact. Returns
    the input unchanged if no group is that large.
    """
    group_sizes = df.groupBy(key_col).agg(count(value_col).alias("_size"))
    large_groups = group_sizes.filter(col("_size") > get_rows_per_task(df.sparkSession))
    if large_groups.isEmpty():
        return df
    binned = df.withColumn(
        "_bin", floor(signum(value_col) * log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT)
    )
    bins = join_lookup(
        binned.dropna(subset="_bin"), large_groups, [key_col], "inner"
    ).groupBy(key_col, "_size", "_bin")
    bins = bins.agg(count("*").alias("_count"), F.min(value_col).alias("_lowest"))

    bin_window = Window.partitionBy(key_col).orderBy("_bin")
    end_rank = F.sum("_count").over(bin_window)
    ranks = (probability * (col("_size") - 1) for probability in probabilities)
    near_quantile = (
        rank.between(end_rank - col("_count") - NEIGHBOURS, end_rank + NEIGHBOURS)
        for rank in ranks
    )
    flagged_bins = bins.withColumn("_is_kept", greatest(lit(False), *near_quantile))
    gap_bins = flagged_bins.withColumn(
        "_stretch", count_if("_is_kept").over(bin_window)
    ).filter("NOT _is_kept")
    replacement = (
        F.min("_lowest")
        .over(Window.partitionBy(key_col, "_stretch"))
        .alias("_stand_in")
    )
    joined = join_lookup(
        binned, gap_bins.select(key_col, "_bin", replacement), [key_col, "_bin"]
    )
    return joined.withColumn(value_col, coalesce("_stand_in", value_col)).select(
        df.columns
    )
