"""Tests for merge-on-write upserts: only affected key ranges are written, and reads are plain scans."""

import random

import pytest

from tallyhawk.session import ROWS_PER_TASK_SETTING, overridden
from tallyhawk.sources import key_ranges, upserts
from tallyhawk.sources.key_ranges import KeyedTable
from tallyhawk.sources.scratch import materialize
from tallyhawk.sources.store import TableStore
from tests.event_log import recorded_work
from tests.support import get_physical_plan, stopped_before_commit, table

ROW_SCHEMA = {"invoice_id": "string", "day": "int", "note": "string"}
N_STORED_ROWS = 20_000
RANGE_ROWS = 2_000
PAGE_ROWS = 100


@pytest.fixture(scope="module", autouse=True)
def small_ranges(spark):
    with overridden(
        spark,
        {
            ROWS_PER_TASK_SETTING: str(RANGE_ROWS),
            "parquet.page.row.count.limit": str(PAGE_ROWS),
        },
    ):
        yield


@pytest.fixture
def store(spark, tmp_path):
    """Return a store whose table `t` has `N_STORED_ROWS` rows for day 5, in about ten key ranges."""
    store = TableStore(spark, str(tmp_path))
    upserts.upsert(
        store, "t", create_numbered_rows(spark, N_STORED_ROWS, day=5), ["day"]
    )
    store.commit()
    return store


@pytest.fixture
def no_broadcasts(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def create_numbered_rows(spark, n_rows, day, key="string(id)"):
    df = spark.range(n_rows).selectExpr(
        f"{key} AS invoice_id", f"{day} AS day", "md5(string(id)) AS note"
    )
    return materialize(df.coalesce(1))


def rows_written(store, batch):
    with recorded_work(store.spark) as metrics:
        upserts.upsert(store, "t", batch, ["day"])
    store.commit()
    return metrics.rows_written


def create_small_batch(spark, *rows):
    return materialize(
        table(
            spark, ROW_SCHEMA, [dict(zip(ROW_SCHEMA, row, strict=True)) for row in rows]
        ).coalesce(1)
    )


def read_current_rows(spark, path):
    rows = TableStore(spark, str(path)).read("t").collect()
    by_id = {row.invoice_id: (row.day, row.note) for row in rows}
    assert len(by_id) == len(rows)
    return by_id


@pytest.mark.parametrize(
    "max_files", [upserts.MAX_FILES_PER_RANGE, 1], ids=["in_place", "cut_anew"]
)
def test_random_upserts_match_python_reference(
    spark, no_broadcasts, store, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr(upserts, "MAX_FILES_PER_RANGE", max_files)
    rng = random.Random(0)
    expected = read_current_rows(spark, tmp_path)
    for batch_no in range(6):
        ids = rng.sample(["0", "1", "2", "new", "New", ""], 4)
        batch = [
            (
                invoice_id,
                rng.choice([None, 4, 5, 5, 6]),
                rng.choice([None, f"{batch_no}"]),
            )
            for invoice_id in ids
        ]
        for invoice_id, day, note in batch:
            if invoice_id not in expected or (day or 0) >= (
                expected[invoice_id][0] or 0
            ):
                expected[invoice_id] = (day, note)
        upserts.upsert(store, "t", create_small_batch(spark, *batch), ["day"])
        store.commit()
        assert read_current_rows(spark, tmp_path) == expected


def test_parquet_files_contain_full_table_after_small_and_large_batches(spark, store):
    upserts.upsert(store, "t", create_small_batch(spark, ("0", 9, "small")), ["day"])
    assert dict(
        spark.read.parquet(*store.paths("t")).groupBy("day").count().collect()
    ) == {5: N_STORED_ROWS - 1, 9: 1}
    upserts.upsert(
        store, "t", create_numbered_rows(spark, N_STORED_ROWS // 2, day=6), ["day"]
    )
    parquet_df = spark.read.parquet(*store.paths("t"))
    assert dict(parquet_df.groupBy("day").count().collect()) == {
        5: N_STORED_ROWS // 2,
        6: N_STORED_ROWS // 2 - 1,
        9: 1,
    }


def test_merge_shuffles_only_batch_and_keeps_one_file_per_range(
    spark, no_broadcasts, store
):
    batch = create_numbered_rows(spark, 300, day=6, key="string(id * 66)")
    with recorded_work(spark) as metrics:
        merged = upserts.upsert(store, "t", batch, ["day"])
    # The batch is shuffled twice (change detection, then merge), plus one count row per range.
    n_ranges = len(KeyedTable(store, "t").ranges)
    assert (
        metrics.shuffled_rows == 2 * 300 + n_ranges
        and len(merged.inputFiles()) == n_ranges > 1
    )


def test_rows_written_scale_with_batch_not_table_size(spark, store):
    paths_before = set(store.paths("t"))
    n_rewritten = rows_written(
        store, create_small_batch(spark, ("15000", 6, "corrected"))
    )
    assert n_rewritten < 2 * RANGE_ROWS and store.superseded_paths() == list(
        paths_before - set(store.paths("t"))
    )
    assert len(store.superseded_paths()) == 1

    appended = create_numbered_rows(
        spark, 4 * N_STORED_ROWS, day=5, key="'later ' || id"
    )
    assert rows_written(store, appended) < 4 * N_STORED_ROWS + 2 * RANGE_ROWS
    assert (
        max(
            n
            for _, n in store.read("t").groupBy("_metadata.file_path").count().collect()
        )
        < 2 * RANGE_ROWS
    )
    assert (
        rows_written(store, create_small_batch(spark, ("15000", 7, "again")))
        == n_rewritten
    )


def test_appends_new_keys_and_skips_duplicate_or_stale_rows(spark, store):
    inserts = create_numbered_rows(spark, 300, day=5, key="id * 66 || 'a'")
    assert [
        rows_written(store, batch)
        for batch in (inserts, inserts, create_numbered_rows(spark, 900, 4))
    ] == [300, 0, 0]
    assert (
        store.read("t").select("invoice_id").distinct().count()
        == store.read("t").count()
        == N_STORED_ROWS + 300
    )


def test_full_replay_rewrites_only_changed_range(spark, store):
    replay = create_numbered_rows(spark, N_STORED_ROWS, day=5)
    assert rows_written(store, replay) == 0
    corrected = replay.selectExpr(
        "invoice_id", "if(invoice_id = '15000', 6, day) AS day", "note"
    )
    assert (
        0 < rows_written(store, corrected) < 2 * RANGE_ROWS
        and len(store.superseded_paths()) == 1
    )


def test_mixed_batch_splits_rewrites_and_appends_to_different_ranges(
    spark, store, tmp_path
):
    bulk_inserts = create_numbered_rows(
        spark, 3 * RANGE_ROWS, day=1, key="'later ' || id"
    )
    overflow_inserts = create_numbered_rows(
        spark, 2 * RANGE_ROWS - 1, day=1, key="'-' || id"
    )
    changes = create_small_batch(
        spark,
        ("0", 4, "loses"),
        ("15000", 6, "corrected"),
        ("4000a", 1, "added"),
        ("9999", 6, None),
    )
    batch = materialize(bulk_inserts.union(overflow_inserts).union(changes))
    applied_rows = {
        row.invoice_id: (row.day, row.note)
        for row in batch.collect()
        if row.note != "loses"
    }
    expected = read_current_rows(spark, tmp_path) | applied_rows

    upserts.upsert(store, "t", batch, ["day"])
    store.commit()
    assert (
        read_current_rows(spark, tmp_path) == expected
        and len(store.superseded_paths()) == 3
    )
    assert (
        max(
            n
            for _, n in store.read("t").groupBy("_metadata.file_path").count().collect()
        )
        < 2 * RANGE_ROWS
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert KeyedTable(store, "t").rows_for(store.read("t")).count() == len(expected)


def test_insert_reads_only_parquet_page_covering_key(spark, store):
    batch = create_small_batch(spark, ("15000a", 1, "added"))
    with recorded_work(spark) as metrics:
        upserts.upsert(store, "t", batch, ["day"])
    assert metrics.rows_written == 1 and metrics.rows_read < 3 * PAGE_ROWS


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "in_place"])
def test_point_lookup_reads_one_page_per_key(spark, store, threshold):
    lookup_keys = create_small_batch(
        spark, *((key, 0, None) for key in ("15000", "15000", "4000", "unknown", None))
    )
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), recorded_work(spark) as metrics:
        matched_rows = KeyedTable(store, "t").rows_for(lookup_keys).collect()
    assert (
        sorted(row.invoice_id for row in matched_rows) == ["15000", "4000"]
        and metrics.rows_read < 3 * PAGE_ROWS
    )


def test_lookup_finds_keys_when_spans_cannot_be_pushed_down(spark, store, monkeypatch):
    # Synthetic edge case: a key that is not valid UTF-8.
    invalid_utf8_batch = create_numbered_rows(spark, 1, day=1, key="string(x'3135FF')")
    assert [rows_written(store, invalid_utf8_batch) for _ in range(2)] == [1, 0]
    assert KeyedTable(store, "t").rows_for(invalid_utf8_batch).count() == 1
    monkeypatch.setattr(key_ranges, "MAX_PUSHED_SPANS", 1)
    assert (
        KeyedTable(store, "t")
        .rows_for(create_numbered_rows(spark, 30, day=1, key="string(id * 600)"))
        .count()
        == 30
    )


def test_filtered_read_pushes_down_predicate_without_shuffle(
    spark, no_broadcasts, store
):
    upserts.upsert(store, "t", create_small_batch(spark, ("0", 9, "changed")), ["day"])
    plan = get_physical_plan(store.read("t").filter("note = 'changed'"))
    assert "EqualTo(note,changed)" in plan and "Exchange" not in plan


def test_bucket_count_grows_with_table_size(spark, no_broadcasts, tmp_path):
    store = TableStore(spark, f"{tmp_path}/it's 100%")
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        upserts.upsert(
            store, "t", create_numbered_rows(spark, N_STORED_ROWS, day=5), ["day"]
        )
    assert KeyedTable(store, "t").n_buckets == 1
    for day in (6, 7):
        merged = upserts.upsert(
            store, "t", create_numbered_rows(spark, 500, day), ["day"]
        )
    assert KeyedTable(store, "t").n_buckets == 8
    assert dict(merged.groupBy("day").count().collect()) == {
        5: N_STORED_ROWS - 500,
        7: 500,
    }


def test_rejects_mismatched_ordering_columns(spark, store):
    with pytest.raises(ValueError, match="ordered by"):
        upserts.upsert(
            store, "t", create_small_batch(spark, ("0", 9, "later")), ["note"]
        )


def test_batch_with_narrower_types_keeps_untouched_ranges_readable(
    spark, store, tmp_path
):
    rows_written(store, create_small_batch(spark, ("9999", 70_000, "wide")))
    expected = read_current_rows(spark, tmp_path) | {"0": (6, None)}
    rows_written(
        store,
        create_small_batch(spark, ("0", 6, "")).selectExpr(
            "invoice_id", "tinyint(day)", "NULL AS note"
        ),
    )
    assert (
        read_current_rows(spark, tmp_path) == expected
        and dict(store.read("t").dtypes) == ROW_SCHEMA
    )


@pytest.mark.parametrize(
    "retyped",
    ["bigint(invoice_id), day", "invoice_id, string(day)", "invoice_id, double(day)"],
)
def test_rejects_batch_with_incompatible_types(spark, store, retyped):
    with pytest.raises(ValueError, match="is stored as"):
        upserts.upsert(
            store,
            "t",
            create_small_batch(spark, ("0", 6, "")).selectExpr(*retyped.split(", ")),
            ["day"],
        )


def test_initial_rows_and_first_batch_are_stored_with_wider_type(spark, tmp_path):
    initial_df = create_numbered_rows(spark, 2, day=2**40)
    store = TableStore(spark, str(tmp_path))
    merged = upserts.upsert(
        store, "t", create_small_batch(spark, ("2", 1, "")), ["day"], initial_df
    )
    assert dict(merged.select("invoice_id", "day").collect()) == {
        "0": 2**40,
        "1": 2**40,
        "2": 1,
    }


@pytest.mark.parametrize("name", ["part", "Key_Range"])
def test_rejects_reserved_column_names(spark, tmp_path, name):
    batch = create_small_batch(spark, ("0", 1, "kept")).withColumnRenamed("note", name)
    with pytest.raises(ValueError, match="reserved"):
        upserts.upsert(TableStore(spark, str(tmp_path)), "t", batch, ["day"])


def test_interrupted_merge_leaves_table_unchanged(spark, store, tmp_path):
    expected = read_current_rows(spark, tmp_path)
    with stopped_before_commit():
        upserts.upsert(
            store,
            "t",
            create_small_batch(spark, ("0", 9, "corrected"), ("new", 1, None)),
            ["day"],
        )
        store.commit()
    assert (
        read_current_rows(spark, tmp_path) == expected
        and spark.catalog.listTables() == []
    )


def test_compaction_preserves_rows_and_is_safe_to_interrupt(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for invoice_id in "ab":
        store.append("t", create_small_batch(spark, (invoice_id, 1, None)))
        store.commit()
    expected = read_current_rows(spark, tmp_path)

    with stopped_before_commit():
        TableStore(spark, str(tmp_path)).compact()
    assert read_current_rows(spark, tmp_path) == expected
    store.compact()
    assert read_current_rows(spark, tmp_path) == expected and len(store.paths("t")) == 1
    # The two appended directories, plus the output of the interrupted compaction.
    assert len(store.superseded_paths()) == 3
