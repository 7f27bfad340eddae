"""Score thresholds and ranking metrics for each scoring run."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators import metrics
from tallyhawk.sources.tables import read_table

RUN_GROUP_KEYS = ("run_date",)


def contamination_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact score threshold for 3% contamination (the 97th percentile)."""
    return metrics.compute_contamination_cutoff(
        read_table(spark, data_dir, "scored_queue"), RUN_GROUP_KEYS
    )


def contamination_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's score threshold for 3% contamination without ranking the invoices."""
    return metrics.approximate_cutoff(
        read_table(spark, data_dir, "scored_queue"), RUN_GROUP_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC-AUC on labelled invoices and check it against the quality gate."""
    metrics_df = metrics.evaluate_ranking(
        read_table(spark, data_dir, "scored_queue"), RUN_GROUP_KEYS
    )
    return metrics_df.select(
        "run_date", "n_positive", "n_negative", "roc_auc", "passes_gate"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC in a single scan."""
    return metrics.approximate_roc_auc(
        read_table(spark, data_dir, "scored_queue"), RUN_GROUP_KEYS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's average precision (PR-AUC)."""
    metrics_df = metrics.evaluate_ranking(
        read_table(spark, data_dir, "scored_queue"), RUN_GROUP_KEYS
    )
    return metrics_df.select("run_date", "n_labelled", "n_positive", "pr_auc")


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall at k = 50, 100, 200 and 500."""
    return metrics.precision_recall_at(
        read_table(spark, data_dir, "scored_queue"), RUN_GROUP_KEYS
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall at every distinct score threshold."""
    return metrics.precision_recall_points(
        read_table(spark, data_dir, "scored_queue"), RUN_GROUP_KEYS
    )
