"""Drift monitoring without labels: compare each batch's feature and score distributions with a baseline.

The metric is the population stability index (PSI) over the baseline's exact deciles. By the usual rule of thumb, a
signal is stable below 0.1 and has drifted significantly above 0.25.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    when,
)

from tallyhawk.operators.ordering import add_running_aggregates, running_sum
from tallyhawk.operators.scoring import Bundle, score_invoices
from tallyhawk.operators.slicing import plan_slices
from tallyhawk.schemas import FEATURES
from tallyhawk.sources.scratch import materialize

SIGNALS = (*FEATURES, "raw_score")
N_BINS = 10
NULL_BIN = N_BINS
# Added to the count of every occupied bin, so the PSI stays finite when a bin is empty on one side.
SMOOTHING = 0.5


@dataclass(frozen=True)
class Histogram:
    """A signal's baseline decile `edges` and per-bin `counts`, with the null bin last."""

    edges: Sequence[float] = ()
    counts: Sequence[int] = (0,) * (N_BINS + 1)

    def bin_of(self, value: Column) -> Column:
        """Return the bin index: the number of edges strictly below `value`, or `NULL_BIN` for nulls."""
        n_below = sum(((value > edge).cast("int") for edge in self.edges), lit(0))
        return when(value.isNull(), NULL_BIN).otherwise(n_below)


def measure_batch_drift(
    batches: DataFrame, history: DataFrame, bundle: Bundle
) -> DataFrame:
    """Measure drift in the nine features and the raw score, scoring the batches and history with the same bundle."""
    return measure_drift(
        score_invoices(batches, bundle), fit_baseline(score_invoices(history, bundle))
    )


def fit_baseline(
    df: DataFrame, signals: Sequence[str] = SIGNALS
) -> dict[str, Histogram]:
    """Compute a decile histogram for each numeric column in `signals`.

    Edge i is the smallest value with at least i tenths of the non-null values at or below it. The input is scanned
    once, and only each signal's distinct values are shuffled and ranked.
    """
    values_df = df.select(*(col(name).cast("double") for name in signals)).unpivot(
        [], None, "signal", "value"
    )
    value_counts_df = materialize(
        values_df.groupBy("signal", "value").agg(count("*").alias("n_rows"))
    )
    cumulative_count = running_sum(expr("if(value IS NULL, 0, n_rows)"))
    ranked_df = add_running_aggregates(
        value_counts_df,
        plan_slices(value_counts_df, ["signal"], ["value"]),
        {"up_to": cumulative_count},
    )
    deciles = (
        expr(
            f"min(struct(up_to, value)) FILTER (WHERE up_to > 0 AND up_to * {N_BINS} >= {i} * up_to_total)"
        )
        for i in range(1, N_BINS)
    )
    summary_df = ranked_df.groupBy("signal").agg(
        array_compact(array(*deciles)), F.max("up_to"), F.sum("n_rows")
    )
    baseline = dict.fromkeys(signals, Histogram())
    for signal, edges, n_non_null, n_rows in summary_df.collect():
        bin_ends = [edge.up_to for edge in edges] or [0] * (N_BINS - 1)
        counts = [
            end - start for start, end in pairwise([0, *bin_ends, n_non_null, n_rows])
        ]
        baseline[signal] = Histogram([edge.value for edge in edges], counts)
    return baseline


def measure_drift(
    df: DataFrame, baseline: Mapping[str, Histogram], batch_col: str = "batch_date"
) -> DataFrame:
    """Return `n_rows`, `n_null` and `psi` per batch and `signal`. `psi` is null if the baseline is empty.

    Bins that are empty on both sides are ignored. Counts are aggregated map-side, so input rows are never shuffled.
    """
    binned_df = df.select(
        batch_col,
        *(
            histogram.bin_of(col(name)).alias(name)
            for name, histogram in baseline.items()
        ),
    )
    grouped = binned_df.unpivot(batch_col, None, "signal", "bin").groupBy(
        batch_col, "signal"
    )
    batch_counts_df = grouped.agg(
        count("*").alias("n_rows"),
        array(
            *(count_if(col("bin") == bin_idx) for bin_idx in range(N_BINS + 1))
        ).alias("batch"),
    )
    baseline_counts = array(
        *(
            lit(list(histogram.counts)).cast("array<bigint>")
            for histogram in baseline.values()
        )
    )
    combined_df = batch_counts_df.withColumn(
        "baseline", map_from_arrays(lit(list(baseline)), baseline_counts)[col("signal")]
    ).selectExpr(
        "*",
        "aggregate(baseline, 0L, (total, n) -> total + n) AS n_baseline",
        "filter(arrays_zip(batch, baseline), bin -> bin.batch + bin.baseline > 0) AS occupied",
    )
    q = f"((bin.batch + {SMOOTHING}D) / (n_rows + {SMOOTHING}D * size(occupied)))"
    p = f"((bin.baseline + {SMOOTHING}D) / (n_baseline + {SMOOTHING}D * size(occupied)))"
    psi = f"if(n_baseline > 0, aggregate(occupied, 0D, (total, bin) -> total + ({q} - {p}) * ln({q} / {p})), NULL)"
    return combined_df.selectExpr(
        batch_col, "signal", "n_rows", f"batch[{NULL_BIN}] AS n_null", f"{psi} AS psi"
    )
