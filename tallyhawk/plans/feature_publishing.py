"""The feature store: a ledger's offline table, the log of pushed rows, and the snapshot with one row per invoice."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhawk.functions.times import timestamp_literal, utc_month
from tallyhawk.operators.feature_store import (
    check_parity,
    get_latest_features,
    to_feature_rows,
    look_up_features,
    filter_servable,
)
from tallyhawk.operators.features import (
    FULL_FEATURE_SET,
    FeatureSet,
    add_features,
    fit_features,
)
from tallyhawk.operators.lookups import Lookups
from tallyhawk.schemas import FEATURES
from tallyhawk.session import MICROSECOND_TIMESTAMP_CONF, overridden, run_concurrently
from tallyhawk.sources.key_ranges import KeyedTable
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.upserts import upsert

OFFLINE = "features"
PUSHES = "pushes"
SNAPSHOT = "snapshot"
EVENT_MONTH = "event_month"
LABEL = "is_anomaly"


def write_feature_table(
    invoices: DataFrame,
    store_dir: str,
    *,
    frozen: Lookups = Lookups(),
    feature_set: FeatureSet = FULL_FEATURE_SET,
    audit_dir: str | None = None,
) -> tuple[DataFrame, Lookups]:
    """Overwrite the offline table with the invoices' features and return the written table and the lookups used.

    Lookups not provided in `frozen` are fitted on the invoices. The audit copy is made from the written files.
    """
    features, lookups = fit_features(invoices, frozen, feature_set)
    written = _overwrite_offline_table(to_feature_rows(features), store_dir)
    if audit_dir is not None:
        _overwrite_offline_table(written, audit_dir)
    return written, lookups


def read_feature_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the offline feature table without the label column."""
    return TableStore(spark, store_dir).read(OFFLINE).drop(LABEL)


def read_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the snapshot, which holds the latest feature row for each invoice."""
    return TableStore(spark, store_dir).read(SNAPSHOT)


def open_snapshot(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the snapshot for lookups by key."""
    return KeyedTable(TableStore(spark, store_dir), SNAPSHOT)


def serve_features(
    requests: DataFrame, store_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Run `look_up_features` against the snapshot, filtering to the requested keys within the scan tasks."""
    return look_up_features(
        requests,
        open_snapshot(requests.sparkSession, store_dir).rows_for(requests),
        features,
    )


def check_served_features(
    computed: DataFrame, store_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Run `check_parity` against the snapshot, reading it by key as in `serve_features`."""
    return check_parity(
        computed,
        open_snapshot(computed.sparkSession, store_dir).rows_for(computed),
        keys,
    )


def append_pushes(rows: DataFrame, store_dir: str) -> DataFrame:
    """Append feature rows to the push log, which is partitioned by `EVENT_MONTH`, and return the full log."""
    store = TableStore(rows.sparkSession, store_dir)
    rows_with_month = rows.withColumn(EVENT_MONTH, utc_month(col("event_timestamp")))
    with overridden(rows.sparkSession, MICROSECOND_TIMESTAMP_CONF):
        push_log = store.append_partitioned(PUSHES, rows_with_month, EVENT_MONTH)
    store.commit()
    return push_log


def read_pushes(spark: SparkSession, path: str) -> DataFrame:
    """Read the push log written by `append_pushes`, falling back to reading `path` as plain Parquet."""
    store = TableStore(spark, path)
    return store.read(PUSHES) if PUSHES in store else spark.read.parquet(path)


def filter_by_event_time(
    push_log: DataFrame, start: datetime | None, end: datetime
) -> DataFrame:
    """Filter to event times in (`start`, `end`], pruning month partitions. A `start` of None means no lower bound."""
    event_time = col("event_timestamp")
    is_partitioned = EVENT_MONTH in push_log.columns
    bounds = [
        (
            event_time <= timestamp_literal(end),
            col(EVENT_MONTH) <= utc_month(timestamp_literal(end)),
        )
    ]
    if start is not None:
        bounds.append(
            (
                event_time > timestamp_literal(start),
                col(EVENT_MONTH) >= utc_month(timestamp_literal(start)),
            )
        )
    for time_filter, partition_filter in bounds:
        push_log = push_log.filter(
            time_filter & partition_filter if is_partitioned else time_filter
        )
    return push_log.drop(EVENT_MONTH)


def merge_into_snapshot(
    store: TableStore, rows: DataFrame, arrival: str = "pushed_at"
) -> None:
    """Upsert feature rows into the snapshot. The change takes effect when the caller commits.

    A late-arriving row does not overwrite a stored row with a newer event time.
    """
    upsert(
        store,
        SNAPSHOT,
        get_latest_features(rows, arrival),
        ["event_timestamp", arrival],
    )


def upsert_snapshot(
    rows: DataFrame, store_dir: str, arrival: str = "pushed_at"
) -> DataFrame:
    """Upsert feature rows into the snapshot, commit, and return the snapshot. The operation is idempotent."""
    store = TableStore(rows.sparkSession, store_dir)
    merge_into_snapshot(store, rows, arrival)
    store.commit()
    return store.read(SNAPSHOT)


def materialize_until(push_log: DataFrame, store_dir: str, end: datetime) -> DataFrame:
    """Incrementally load rows pushed by `end` with event times in (watermark, `end`], advancing the watermark to `end`.

    The watermark is committed with the rows, whose `loaded_by` column identifies the run. A run that does not advance
    the watermark is a no-op. Rows arriving after the watermark has passed their event time need `upsert_snapshot`.

    For a log written by `append_pushes`, only the month partitions from the watermark onward are read.
    """
    store = TableStore(push_log.sparkSession, store_dir)
    watermark = (
        datetime.fromisoformat(store.notes["mark"]) if "mark" in store.notes else None
    )
    new_rows = filter_by_event_time(push_log, watermark, end).filter(
        col("pushed_at") <= timestamp_literal(end)
    )
    if watermark is not None and end <= watermark:
        return store.read(SNAPSHOT)
    merge_into_snapshot(store, new_rows.withColumn("loaded_by", timestamp_literal(end)))
    store.commit(mark=end.isoformat())
    return store.read(SNAPSHOT)


def store_history_features(
    features: DataFrame, store_dir: str, *, with_label: bool = False
) -> DataFrame:
    """Overwrite the offline table with a ledger's features and return the written table.

    Storing the label alongside the features lets training use these files. It is never read back as a feature.
    """
    return _overwrite_offline_table(
        to_feature_rows(features, *([LABEL] if with_label else [])), store_dir
    )


def publish_history_features(offline_features: DataFrame, store_dir: str) -> DataFrame:
    """Upsert a ledger's offline table into the snapshot and return the snapshot.

    The ledger has one row per id. Its `batch_date` is null, so a nightly batch with the same event time takes priority.
    """
    return _upsert_dated_rows(
        filter_servable(offline_features)
        .drop(LABEL)
        .withColumn("batch_date", lit(None).cast("date")),
        store_dir,
    )


def publish_batch_features(features: DataFrame, store_dir: str) -> DataFrame:
    """Upsert nightly batch features into the snapshot and return the snapshot."""
    return upsert_snapshot(
        to_feature_rows(features, "batch_date"), store_dir, "batch_date"
    )


def populate_feature_store(
    history: DataFrame, batches: DataFrame, store_dir: str
) -> DataFrame:
    """Publish the history features, then the batch features, encoded with lookups fitted on the history."""
    features, lookups = fit_features(history)
    batch_features = to_feature_rows(add_features(batches, lookups), "batch_date")
    _, updates = run_concurrently(
        history.sparkSession,
        lambda: publish_history_features(
            store_history_features(features, store_dir), store_dir
        ),
        lambda: materialize(get_latest_features(batch_features, "batch_date")),
    )
    return _upsert_dated_rows(updates, store_dir)


def _upsert_dated_rows(rows: DataFrame, store_dir: str) -> DataFrame:
    """Upsert rows and return the snapshot. Rows must be servable, unique per invoice and have a `batch_date` column."""
    store = TableStore(rows.sparkSession, store_dir)
    snapshot = upsert(store, SNAPSHOT, rows, ["event_timestamp", "batch_date"])
    store.commit()
    return snapshot


def _overwrite_offline_table(rows: DataFrame, store_dir: str) -> DataFrame:
    store = TableStore(rows.sparkSession, store_dir)
    with overridden(rows.sparkSession, MICROSECOND_TIMESTAMP_CONF):
        written = store.replace(OFFLINE, rows)
    store.commit()
    return written
