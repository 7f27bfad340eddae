"""Queries for individual model features, feature sets and their lookup tables."""

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhawk.functions import signals
from tallyhawk.functions.holidays import HOLIDAYS_2025
from tallyhawk.operators import lookups
from tallyhawk.operators.features import (
    COMPACT_FEATURE_SET,
    LOOKUP_FEATURES,
    encode,
    fit_features,
    measure_lookup_drift,
)
from tallyhawk.operators.scaling import fit_scaler
from tallyhawk.schemas import FEATURES
from tallyhawk.sources.bundles import read_latest_lookups
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.tables import read_table


def log_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's log-transformed amount, as used by the model."""
    return _read_ledger_columns(
        spark, data_dir, "amount_czk", signals.log_amount().alias("log_amount")
    )


def missing_po_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoices without a purchase order."""
    return _read_ledger_columns(
        spark, data_dir, "po_number", _to_int_flag(signals.lacks_order(), "missing_po")
    )


def round_sum_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoices whose amount is a positive multiple of 10,000 CZK."""
    flag = _to_int_flag(signals.is_round_sum(to_the_cent=True), "round_sum_flag")
    return _read_ledger_columns(spark, data_dir, "amount_czk", flag)


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week and a weekend flag for each invoice's issue date."""
    day_name = signals.issue_day_name().alias("issued_dow")
    return _read_ledger_columns(
        spark,
        data_dir,
        "issued_on",
        day_name,
        _to_int_flag(signals.issued_on_weekend(), "is_weekend"),
    )


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoices issued on a public holiday in 2025."""
    return _read_ledger_columns(
        spark,
        data_dir,
        "issued_on",
        _to_int_flag(signals.issued_on_holiday(), "is_holiday"),
    )


def days_to_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's payment term in days."""
    return _read_ledger_columns(
        spark,
        data_dir,
        "issued_on",
        "due_on",
        signals.days_to_due().alias("days_to_due"),
    )


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount and purchase order features for each invoice."""
    return _read_ledger_columns(
        spark,
        data_dir,
        signals.log_amount().alias("log_amount"),
        _to_int_flag(signals.lacks_order(), "missing_po"),
        _to_int_flag(signals.is_round_sum(to_the_cent=True), "round_sum_flag"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date features for each invoice, using the 2025 holiday calendar."""
    return _read_ledger_columns(
        spark,
        data_dir,
        signals.issue_day_name().alias("issued_dow"),
        _to_int_flag(signals.issued_on_weekend(), "is_weekend"),
        _to_int_flag(signals.issued_on_holiday(HOLIDAYS_2025), "is_holiday"),
        signals.days_to_due().alias("days_to_due"),
    )


def vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices per vendor."""
    return lookups.count_vendors(read_table(spark, data_dir, "invoices"))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of amounts per category."""
    return lookups.fit_category_stats(read_table(spark, data_dir, "invoices"))


def category_stats_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of amounts per category after iteratively removing outliers."""
    return lookups.fit_trimmed_category_stats(read_table(spark, data_dir, "invoices"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to the integer index used by the model."""
    return lookups.index_categories(read_table(spark, data_dir, "invoices"))


def history_lookup_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three lookup features for each new invoice, using lookups fitted on the ledger."""
    return _encode_batches(spark, data_dir, *LOOKUP_FEATURES)


def category_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new invoice's amount z-score, using the ledger statistics for its category."""
    return _encode_batches(
        spark, data_dir, "category", "amount_czk", "amount_zscore_in_category"
    )


def vendor_frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each new invoice's vendor, using invoice counts from the ledger."""
    return _encode_batches(spark, data_dir, "vendor", "vendor_frequency")


def category_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each new invoice's category with the index fitted on the ledger, using -1 for unseen categories."""
    return _encode_batches(spark, data_dir, "category", "category_idx")


def features_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine training features for each ledger invoice."""
    features_df, _ = fit_features(read_table(spark, data_dir, "invoices"))
    return features_df.select("invoice_id", *FEATURES)


def features_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight features used by the scheduled training job for each ledger invoice."""
    features_df, _ = fit_features(
        read_table(spark, data_dir, "invoices"), feature_set=COMPACT_FEATURE_SET
    )
    return features_df.select("invoice_id", *COMPACT_FEATURE_SET.columns)


def features_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine features for each new invoice, using the latest model bundle's frozen lookups."""
    features_df, _ = fit_features(
        read_table(spark, data_dir, "new_invoices"),
        read_latest_lookups(spark, data_dir),
    )
    return features_df.select("batch_date", "invoice_id", *FEATURES)


def lookup_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift on new invoices between the latest bundle's lookups and lookups refitted on the ledger."""
    refitted_lookups = lookups.fit_lookups(read_table(spark, data_dir, "invoices"))
    return measure_lookup_drift(
        read_table(spark, data_dir, "new_invoices"),
        read_latest_lookups(spark, data_dir),
        refitted_lookups,
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored feature rows and standardize each feature."""
    log_df = read_table(spark, data_dir, "feature_log")
    features_df = materialize(
        log_df.select("invoice_id", "pushed_at", *FEATURES).distinct()
    )
    return fit_scaler(features_df, FEATURES).transform(features_df)


def _read_ledger_columns(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_table(spark, data_dir, "invoices").select("invoice_id", *columns)


def _to_int_flag(condition: Column, name: str) -> Column:
    return condition.cast("int").alias(name)


def _encode_batches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    fitted_lookups = lookups.fit_lookups(read_table(spark, data_dir, "invoices"))
    return encode(read_table(spark, data_dir, "new_invoices"), fitted_lookups).select(
        "batch_date", "invoice_id", *columns
    )
