"""Rerank review queues using reviewer feedback from earlier runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.review import rank_queue
from tallyhawk.sources.scratch import materialize

# Maps each count column to the `is_anomaly` label it counts.
VERDICTS = {"n_cleared": 0, "n_confirmed": 1}


def rerank_by_feedback(queues: DataFrame) -> DataFrame:
    """Weight each flagged row's score by its vendor's prior verdicts, then `rank` each run by `adjusted_score`.

    The `weight` is `(1 + n_confirmed) / (1 + n_confirmed + n_cleared)`. It is 1 until an alert is cleared and never
    reaches 0, so flagged invoices always rank above unflagged ones. Rows with a null vendor have no verdict history.
    Null and non-positive scores are unchanged.
    """
    with_counts = join_lookup(
        queues, count_prior_verdicts(queues), ["vendor", "run_date"]
    ).fillna(0, list(VERDICTS))
    weighted = with_counts.withColumn(
        "weight", expr("(1 + n_confirmed) / (1 + n_confirmed + n_cleared)")
    )
    adjusted = weighted.withColumn(
        "adjusted_score", expr("anomaly_score * if(anomaly_score > 0, weight, 1)")
    )
    return rank_queue(materialize(adjusted), ["run_date"], score="adjusted_score")


def count_prior_verdicts(queues: DataFrame) -> DataFrame:
    """Count the flagged rows cleared and confirmed in earlier runs, per vendor and `run_date`.

    Groups with no prior verdicts are omitted. Pre-aggregating limits the window input to one row per vendor and run,
    regardless of invoice volume.
    """
    counts = (
        count_if(expr(f"anomaly_score > 0 AND is_anomaly = {label}")).alias(name)
        for name, label in VERDICTS.items()
    )
    per_run = (
        queues.filter("vendor IS NOT NULL").groupBy("vendor", "run_date").agg(*counts)
    )
    prior_runs_window = (
        Window.partitionBy("vendor")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = per_run.withColumns(
        {name: F.sum(name).over(prior_runs_window) for name in VERDICTS}
    )
    return prior_counts.filter("n_cleared + n_confirmed > 0")
