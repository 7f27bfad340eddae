"""Labelled evaluation data generated from the ledger. Sampling is random, so these queries have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators import planting
from tallyhawk.plans import evaluation
from tallyhawk.sources.tables import read_table


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with 3% of its rows converted to labelled anomalies."""
    return planting.plant_anomalies(read_table(spark, data_dir, "invoices"))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with labelled duplicates added for 0.5% of its rows."""
    return planting.plant_duplicates(read_table(spark, data_dir, "invoices"))


def shuffle_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new consecutive IDs to the ledger rows in random order."""
    return planting.rekey_at_random(read_table(spark, data_dir, "invoices"))


def planted_anomaly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a detector on the ledger with injected anomalies and compute recall per injected anomaly type."""
    return evaluation.measure_injected_anomaly_recall(
        read_table(spark, data_dir, "invoices")
    )
