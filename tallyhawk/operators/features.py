"""Feature engineering shared by training and scoring."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tallyhawk.functions import signals
from tallyhawk.functions.holidays import HOLIDAYS_2025
from tallyhawk.operators.joins import join_skewed
from tallyhawk.operators.lookups import Lookups, fit_lookups
from tallyhawk.operators.sizing import materialize_if_large
from tallyhawk.schemas import CATEGORIES, FEATURES, VENDOR_COUNTS, Schema

LOOKUP_FEATURES = ("amount_zscore_in_category", "vendor_frequency", "category_idx")


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered feature columns and the settings used to compute them. Saved with the model."""

    columns: tuple[str, ...] = FEATURES
    holidays: tuple[date, ...] = HOLIDAYS_2025
    round_sum_to_the_cent: bool = True


FULL_FEATURE_SET = FeatureSet()
# The scheduled training job's variant, which needs no holiday calendar.
COMPACT_FEATURE_SET = FeatureSet(
    tuple(name for name in FEATURES if name != "is_holiday"),
    round_sum_to_the_cent=False,
)


def fit_features(
    invoices: DataFrame,
    prefitted: Lookups = Lookups(),
    feature_set: FeatureSet = FULL_FEATURE_SET,
) -> tuple[DataFrame, Lookups]:
    """Fit any lookups missing from `prefitted`, then return the invoices with features added and the lookups used."""
    lookups = fit_lookups(invoices, prefitted)
    return add_features(invoices, lookups, feature_set), lookups


def add_features(
    invoices: DataFrame, lookups: Lookups, feature_set: FeatureSet = FULL_FEATURE_SET
) -> DataFrame:
    """Add all nine features as doubles using fully fitted lookups. Stateless, so it also supports streaming input."""
    joined = _join_lookups(
        invoices, lookups.vendor_counts.select(*VENDOR_COUNTS), lookups.categories
    )
    return joined.select(*invoices.columns, *_feature_columns(feature_set))


def add_feature_variants(
    invoices: DataFrame, variants: Mapping[str, tuple[Lookups, FeatureSet]]
) -> DataFrame:
    """Add a struct column of the nine features for each named variant, e.g. one per model.

    The variants' lookups are combined first, so the invoices go through no more joins than for a single variant.
    """
    lookups = {name: variant_lookups for name, (variant_lookups, _) in variants.items()}
    vendors = _combine_lookups(
        {name: tables.vendor_counts for name, tables in lookups.items()}, VENDOR_COUNTS
    )
    categories = _combine_lookups(
        {name: tables.categories for name, tables in lookups.items()}, CATEGORIES
    )
    structs = (
        struct(*_feature_columns(feature_set, f"{name}_")).alias(name)
        for name, (_, feature_set) in variants.items()
    )
    return _join_lookups(invoices, vendors, categories).select(
        *invoices.columns, *structs
    )


def encode(invoices: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the three lookup-based features.

    An unseen vendor has frequency 0. An unseen category has index -1 and a null z-score. A zero-variance category
    uses a standard deviation of 1.
    """
    joined = _join_lookups(
        invoices, lookups.vendor_counts.select(*VENDOR_COUNTS), lookups.categories
    )
    return joined.select(
        *invoices.columns,
        *(feature.alias(name) for name, feature in _lookup_feature_columns().items()),
    )


def measure_lookup_drift(
    invoices: DataFrame, frozen: Lookups, refitted: Lookups, *, tolerance: float = 1e-4
) -> DataFrame:
    """Return drift statistics for each lookup feature, comparing its values under the frozen and refitted lookups."""

    def drift_stats(feature: str) -> Column:
        before = col(f"frozen.{feature}")
        after = col(f"refitted.{feature}")
        abs_diff = F.abs(after - before)
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("n_rows"),
            count_if(before.isNull() != after.isNull()).alias("n_one_null"),
            count_if(abs_diff > tolerance).alias("n_different"),
            avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )

    with_variants = add_feature_variants(
        invoices,
        {
            "frozen": (frozen, FULL_FEATURE_SET),
            "refitted": (refitted, FULL_FEATURE_SET),
        },
    )
    return with_variants.agg(
        array(*map(drift_stats, LOOKUP_FEATURES)).alias("drifts")
    ).select(inline("drifts"))


def _join_lookups(
    invoices: DataFrame, vendors: DataFrame, categories: DataFrame
) -> DataFrame:
    frequency_col = "n_invoices" if "n_invoices" in vendors.columns else None
    with_vendors = join_skewed(
        invoices, materialize_if_large(vendors), ["vendor"], frequency=frequency_col
    )
    return join_skewed(
        with_vendors, materialize_if_large(categories), ["category"], same_keys=invoices
    )


def _feature_columns(feature_set: FeatureSet, prefix: str = "") -> list[Column]:
    """Return the nine feature expressions in model order. They require the lookups to be joined already."""
    features = {
        "log_amount": signals.log_amount(),
        "is_weekend": signals.issued_on_weekend(),
        "is_holiday": signals.issued_on_holiday(feature_set.holidays),
        "missing_po": signals.lacks_order(),
        "round_sum_flag": signals.is_round_sum(
            to_the_cent=feature_set.round_sum_to_the_cent
        ),
        "days_to_due": signals.days_to_due(),
        **_lookup_feature_columns(prefix),
    }
    return [features[name].cast("double").alias(name) for name in FEATURES]


def _lookup_feature_columns(prefix: str = "") -> dict[str, Column]:
    """Return the lookup-based feature expressions, reading lookup columns whose names start with `prefix`."""
    std_expr = f"coalesce(nullif({prefix}amount_std, 0D), 1D)"
    return {
        "amount_zscore_in_category": expr(
            f"(amount_czk - {prefix}amount_mean) / {std_expr}"
        ),
        "vendor_frequency": expr(f"coalesce({prefix}n_invoices, 0L)"),
        "category_idx": expr(f"coalesce({prefix}category_idx, -1)"),
    }


def _combine_lookups(tables: Mapping[str, DataFrame], schema: Schema) -> DataFrame:
    """Pivot same-schema lookups into one table keyed on the first column. The others become `<table name>_<column>`."""
    key_col, *value_cols = schema
    tagged = (
        table.select(*schema, lit(name).alias("source"))
        for name, table in tables.items()
    )
    pivot_exprs = (
        F.max(when(col("source") == name, col(value_col))).alias(f"{name}_{value_col}")
        for name in tables
        for value_col in value_cols
    )
    return reduce(DataFrame.union, tagged).groupBy(key_col).agg(*pivot_exprs)
