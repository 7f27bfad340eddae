"""Feature store operations: ingestion rows, latest snapshots, key lookups and point-in-time joins.

A feature row has an `invoice_id`, an `event_timestamp` and an ingestion time column, normally `pushed_at`.
An invoice's latest row is chosen by event time, then by ingestion time. Rows without an event time are never served.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, isnotnull, struct, unix_micros

from tallyhawk.functions.times import timestamp_literal, utc_midnight
from tallyhawk.operators.joins import join_skewed, prefilter_by_keys
from tallyhawk.operators.ordering import (
    add_running_aggregates,
    get_latest_rows,
    running_max,
)
from tallyhawk.operators.slicing import plan_slices
from tallyhawk.schemas import FEATURES, SERVED_FEATURES

TIME_TO_LIVE = timedelta(days=365)
PARITY_DECIMALS = 4


def to_feature_rows(features: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Project invoices to the storage schema: key, event time (issue date at midnight UTC), features, `extra_cols`."""
    return features.select(
        "invoice_id",
        utc_midnight("issued_on").alias("event_timestamp"),
        *FEATURES,
        *extra_cols,
    )


def to_serving_view(
    stored_df: DataFrame, *extra_cols: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Select the key, event time and `features` cast to their serving types. Raises on unknown or missing columns."""
    unknown = [name for name in features if name not in SERVED_FEATURES]
    missing = [
        name
        for name in ("invoice_id", "event_timestamp", *features)
        if name not in stored_df.columns
    ]
    if unknown or missing:
        raise ValueError(
            f"unknown features: {unknown}"
            if unknown
            else f"the feature table lacks {missing}"
        )
    cast_exprs = (f"{_cast_to_serving_type(name)} AS {name}" for name in features)
    return stored_df.selectExpr(
        "invoice_id", "event_timestamp", *cast_exprs, *extra_cols
    )


def filter_servable(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null event time."""
    return df.filter("event_timestamp IS NOT NULL")


def get_latest_features(
    log_df: DataFrame, ingestion_col: str = "pushed_at"
) -> DataFrame:
    """Return the latest feature row for each invoice."""
    return get_latest_rows(
        filter_servable(log_df), ["invoice_id"], ["event_timestamp", ingestion_col]
    )


def get_features_at_cutoff(
    log_df: DataFrame, cutoff: datetime, time_to_live: timedelta = TIME_TO_LIVE
) -> DataFrame:
    """Return each invoice's latest feature row among those pushed, valid and not yet expired as of `cutoff`."""
    is_valid = col("event_timestamp").between(
        timestamp_literal(cutoff - time_to_live), timestamp_literal(cutoff)
    )
    return get_latest_features(
        log_df.filter(is_valid & (col("pushed_at") <= timestamp_literal(cutoff)))
    )


def look_up_features(
    requests_df: DataFrame, snapshot_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Look up each distinct request by `invoice_id`, adding `found` and `features` cast to their serving types."""
    serving_df = to_serving_view(
        prefilter_by_keys(snapshot_df, requests_df, ["invoice_id"]), features=features
    )
    joined_df = join_skewed(
        requests_df.distinct(),
        serving_df,
        ["invoice_id"],
        row_id="request_id",
        same_keys=requests_df,
    )
    return joined_df.select(
        *requests_df.columns, isnotnull("event_timestamp").alias("found"), *features
    )


def join_features_as_of(
    requests_df: DataFrame,
    log_df: DataFrame,
    time_to_live: timedelta = TIME_TO_LIVE,
    *,
    pushed_by_then: bool = False,
) -> DataFrame:
    """Join each distinct request to the feature row valid as of its `requested_at`, or nulls if there is none.

    With `pushed_by_then`, rows ingested after the request are also excluded. To avoid a range join, requests and
    feature rows are sorted into one timeline per invoice, and the latest feature row is forward-filled.
    If that row has expired, so have all older ones.
    """
    stored_cols = ["event_timestamp", "pushed_at", *FEATURES]
    visible_from = (
        greatest("event_timestamp", "pushed_at")
        if pushed_by_then
        else col("event_timestamp")
    )
    versions_df = filter_servable(log_df).select(
        "invoice_id",
        unix_micros(visible_from).alias("_moment"),
        struct(*stored_cols).alias("_version"),
    )
    timeline_df = requests_df.withColumn(
        "_moment", unix_micros("requested_at")
    ).unionByName(versions_df, True)
    # Feature rows have a null request ID, so they sort before requests with the same timestamp.
    slice_plan = plan_slices(timeline_df, ["invoice_id"], ["_moment", "request_id"])
    filled_df = add_running_aggregates(
        timeline_df.distinct(), slice_plan, {"_best": running_max("_version")}
    )

    is_within_ttl = f"_moment - unix_micros(_best.event_timestamp) <= {time_to_live // timedelta(microseconds=1)}"
    return filled_df.filter("request_id IS NOT NULL").select(
        *requests_df.columns,
        *(
            expr(f"if({is_within_ttl}, _best.{name}, NULL) AS {name}")
            for name in stored_cols
        ),
    )


def check_parity(
    computed_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare computed and stored features by invoice ID, cast to serving types and rounded to `PARITY_DECIMALS`.

    Returns the `keys`, `found`, `is_match` and the names of the `mismatched` features (null if not found).
    """

    def build_match_expr(name: str) -> str:
        computed_expr = _cast_to_serving_type(name)
        stored_expr = _cast_to_serving_type(name, "stored.")
        if SERVED_FEATURES[name] == "int":
            return f"{computed_expr} <=> {stored_expr}"
        rounded_match = " <=> ".join(
            f"bround(double({value}), {PARITY_DECIMALS})"
            for value in (computed_expr, stored_expr)
        )
        return f"({computed_expr} <=> {stored_expr} OR {rounded_match})"

    mismatch_arrays = ", ".join(
        f"if({build_match_expr(name)}, array(), array('{name}'))" for name in FEATURES
    )
    # Fast path: nearly all rows match exactly, so they need only one struct comparison.
    mismatched_expr = f"""
        CASE WHEN stored = struct({", ".join(FEATURES)}) THEN array()
             WHEN stored IS NOT NULL THEN concat({mismatch_arrays}) END"""
    stored_df = prefilter_by_keys(snapshot_df, computed_df, ["invoice_id"]).select(
        "invoice_id", struct(*FEATURES).alias("stored")
    )
    compared_df = computed_df.join(stored_df, "invoice_id", "left").selectExpr(
        *keys, "stored IS NOT NULL AS found", f"{mismatched_expr} AS mismatched"
    )
    return compared_df.selectExpr(
        *keys, "found", "array_size(mismatched) <=> 0 AS is_match", "mismatched"
    )


def _cast_to_serving_type(feature: str, prefix: str = "") -> str:
    return f"try_cast({prefix}{feature} AS {SERVED_FEATURES[feature]})"
