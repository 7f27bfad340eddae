"""Queries that profile the ledger before modelling."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators import profiling
from tallyhawk.sources.tables import read_table

SPOT_CHECK_SIZE = 100


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct vendors in the ledger and in the nightly batches."""
    return profiling.profile_sources(
        {
            name: read_table(spark, data_dir, name)
            for name in ("invoices", "new_invoices")
        }
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice count and spend per cost category, ranked by descending total spend."""
    return profiling.summarize_categories(read_table(spark, data_dir, "invoices"))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of positive amounts with 60 logarithmic bins."""
    return profiling.bin_amounts(read_table(spark, data_dir, "invoices"))


def label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of labelled anomalies, overall and by type."""
    return profiling.count_labels(read_table(spark, data_dir, "invoices"))


def red_flag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with a large amount and no purchase order, a round amount, or a weekend issue date."""
    return profiling.shortlist_red_flags(read_table(spark, data_dir, "invoices"))


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of invoices for spot checks."""
    invoices_df = read_table(spark, data_dir, "invoices").select(
        "invoice_id", "vendor", "amount_czk"
    )
    return profiling.sample_invoices(invoices_df, SPOT_CHECK_SIZE).select(
        "sample_no", *invoices_df.columns
    )
