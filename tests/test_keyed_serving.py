"""Tests for feature storage, loading and serving by key and month, and for exactly-once request processing."""

import pytest
from pyspark.sql.functions import expr, lit

from tallyhawk.plans import feature_publishing
from tallyhawk.schemas import FEATURES, TABLES, to_ddl
from tallyhawk.session import ROWS_PER_TASK_SETTING, overridden
from tallyhawk.sources.bundles import read_latest_bundle
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore
from tallyhawk.streaming import landing
from tallyhawk.streaming.decisions import answer_requests, read_decisions
from tests.event_log import recorded_work
from tests.support import collect_column, get_physical_plan, stopped_before_commit
from tests.test_features import DAY, START, pushes

N_STORED_ROWS = 24_000
RANGE_ROWS = 2_000


@pytest.fixture(scope="module", autouse=True)
def small_ranges_and_no_broadcasts(spark):
    with overridden(
        spark,
        {
            ROWS_PER_TASK_SETTING: str(RANGE_ROWS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def create_daily_features(spark, key="format_string('I%05d', id)"):
    """Generate 100 feature rows per day, with `pushed_at` equal to the event timestamp."""
    ts_expr = f"timestamp_seconds({int(START.timestamp())} + id DIV 100 * 86400)"
    features = (f"double(id % 7) AS {name}" for name in FEATURES)
    df = spark.range(N_STORED_ROWS)
    return df.selectExpr(
        f"{key} AS invoice_id",
        f"{ts_expr} AS event_timestamp",
        *features,
        f"{ts_expr} AS pushed_at",
    )


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features"))
    feature_publishing.upsert_snapshot(create_daily_features(spark), path)
    return path


def test_point_lookup_reads_only_matching_key_range(spark, store_dir):
    ids = ["I12000", "I12000", "I12000 ", None]
    requests_df = spark.createDataFrame(
        enumerate(ids), "request_id long, invoice_id string"
    )
    with recorded_work(spark) as stats:
        served_df = feature_publishing.serve_features(
            requests_df, store_dir, ["days_to_due"]
        )
        assert collect_column(served_df, "days_to_due", "request_id") == [
            2,
            2,
            None,
            None,
        ]
    assert stats.rows_read < 2 * RANGE_ROWS


def test_lookup_and_parity_check_across_all_key_ranges_do_not_shuffle_snapshot(
    spark, store_dir
):
    computed_df = materialize(
        create_daily_features(spark).filter("endswith(invoice_id, '00')")
    )
    requests_df = computed_df.selectExpr(
        "xxhash64(invoice_id) AS request_id", "invoice_id"
    )
    with recorded_work(spark) as stats:
        assert (
            feature_publishing.serve_features(requests_df, store_dir)
            .filter("found")
            .count()
            == 240
        )
        parity_df = feature_publishing.check_served_features(
            computed_df, store_dir, ["invoice_id"]
        )
        assert parity_df.filter("is_match").count() == 240
    assert stats.shuffled_rows < 12 * 240


def test_incremental_load_prunes_month_partitions_and_writes_only_new_rows(
    spark, tmp_path
):
    df = create_daily_features(spark, key="md5(string(id))")
    store_dir = str(tmp_path)
    feature_publishing.append_pushes(
        df.limit(3).withColumn("event_timestamp", expr("timestamp(NULL)")), store_dir
    )
    log_df = feature_publishing.append_pushes(df, store_dir)
    watermark = START + 210 * DAY
    end = START + 215 * DAY
    plan = get_physical_plan(
        feature_publishing.filter_by_event_time(log_df, watermark, end)
    )
    (partition_filters,) = (
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert ">= 202407" in partition_filters and "<= 202408" in partition_filters

    feature_publishing.materialize_until(log_df, store_dir, watermark)
    with recorded_work(spark) as stats:
        snapshot_df = feature_publishing.materialize_until(log_df, store_dir, end)
    # Each new row is written twice: once to scratch storage and once to the snapshot.
    assert (
        stats.rows_written == 2 * 500
        and snapshot_df.count() == 21_600
        and log_df.count() == N_STORED_ROWS + 3
    )


def test_push_with_missing_columns_or_narrower_types_preserves_log_schema_and_data(
    spark, tmp_path
):
    initial_df = feature_publishing.append_pushes(
        pushes(spark, [("a", 1, 1, 0.5)]), str(tmp_path)
    )
    old_schema_df = (
        pushes(spark, [("b", 1, 2, None)])
        .drop("is_holiday")
        .withColumn("days_to_due", lit(30))
    )
    log_df = feature_publishing.append_pushes(old_schema_df, str(tmp_path))
    assert (
        log_df.dtypes == initial_df.dtypes
        and log_df.filter("invoice_id = 'a'").collect() == initial_df.collect()
    )
    assert log_df.filter("invoice_id = 'b'").select(
        "days_to_due", "is_holiday"
    ).collect() == [(30.0, None)]


def test_compaction_rewrites_only_month_partitions_with_multiple_pushes(
    spark, tmp_path
):
    def push(*rows):
        return feature_publishing.append_pushes(pushes(spark, rows), str(tmp_path))

    def compact_log():
        TableStore(spark, str(tmp_path)).compact()
        return feature_publishing.read_pushes(spark, str(tmp_path))

    push(("a", 1, 1, 1.0), ("b", 40, 40, 2.0))
    log_df = push(("c", 41, 41, 3.0), ("c", 41, 41, 3.0), ("d", 70, 70, 4.0))
    with stopped_before_commit():
        compact_log()
    files = set(compact_log().inputFiles())
    assert len(files) == 3 and len(files & set(log_df.inputFiles())) == 2
    assert (
        sorted(compact_log().collect()) == sorted(log_df.collect())
        and TableStore(spark, str(tmp_path)).version == 3
    )

    push(("e", 2, 80, 5.0))
    january_df = feature_publishing.filter_by_event_time(
        compact_log(), START, START + 9 * DAY
    )
    assert (
        collect_column(january_df, "invoice_id") == ["a", "e"]
        and len(compact_log().inputFiles()) == 3
    )
    superseded_paths = TableStore(spark, str(tmp_path)).superseded_paths()
    assert superseded_paths and not any(
        path in file for path in superseded_paths for file in january_df.inputFiles()
    )


def test_requests_are_scored_exactly_once_with_features_as_of_processing_time(
    spark, tiny_dir, tmp_path, monkeypatch
):
    bundle = read_latest_bundle(spark, tiny_dir)
    schema = TABLES["feature_requests"]
    store_dir = f"{tmp_path}/features"
    output_dir = f"{tmp_path}/decisions"

    def process_requests(*requests):
        requests_df = spark.createDataFrame(
            [(*request, START) for request in requests], to_ddl(schema)
        )
        requests_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        answer_requests(
            landing.read_landing(spark, f"{tmp_path}/landing", schema),
            output_dir,
            store_dir,
            bundle,
        )

    feature_publishing.upsert_snapshot(pushes(spark, [("a", 1, 1, 9.0)]), store_dir)
    process_requests((1, "a"), (1, "a"), (2, "b"), (3, None))
    feature_publishing.upsert_snapshot(
        pushes(spark, [("a", 1, 2, 30.0), ("b", 1, 2, None)]), store_dir
    )
    with stopped_before_commit():
        process_requests((1, "a"), (4, "a"), (5, "b"))
    monkeypatch.setattr(landing, "PROGRESS", "progress-after-a-loss")
    process_requests()

    decisions = read_decisions(spark, output_dir).orderBy("request_id").collect()
    assert [row.found for row in decisions] == [True, False, False, True, True]
    assert decisions[3].pushed_at - decisions[0].pushed_at == DAY
    assert (
        decisions[3].anomaly_score > decisions[0].anomaly_score
        and decisions[1][4:] == (None,) * 4
    )
