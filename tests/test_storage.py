"""Tests that table stores, scratch tables, model bundles and CSV exports handle interruptions and reruns."""

import csv
import random
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhawk.operators.features import COMPACT_FEATURE_SET
from tallyhawk.operators.review import get_queue_head
from tallyhawk.operators.scoring import score_invoices
from tallyhawk.plans.history import merge_batches, read_history
from tallyhawk.schemas import INVOICE, QUEUE
from tallyhawk.session import run_concurrently
from tallyhawk.sources import bundles, csv_files, scratch
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    batches,
    collect_column,
    invoices,
    queue,
    collect_records,
    stopped_before_commit,
)


@pytest.fixture(scope="module")
def bundle(spark, tiny_dir):
    models = bundles.read_models(spark, tiny_dir)
    return replace(
        *models.load([min(models.published)]),
        feature_set=COMPACT_FEATURE_SET,
        training={"params": {"seed": 7}},
    )


def test_store_exposes_only_committed_writes(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    writer.replace("a", spark.range(2))
    writer.commit(mark=1)
    writer.append("a", spark.range(3))
    writer.replace("b", writer.read("a"))

    before = TableStore(spark, str(tmp_path))
    assert (before.read("a").count(), before.get("b"), before.notes) == (
        2,
        None,
        {"mark": 1},
    )
    writer.commit(other=2)
    after = TableStore(spark, str(tmp_path))
    assert (after.read("a").count(), after.read("b").count(), after.notes) == (
        5,
        5,
        {"mark": 1, "other": 2},
    )
    assert before.read("a").count() == 2


def test_superseded_paths_exclude_current_and_uncommitted_data(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("a", spark.range(1))
    store.commit()
    first_commit_paths = store.paths("a")
    store.replace("a", spark.range(2))
    store.commit()
    store.replace("a", spark.range(3))
    assert TableStore(spark, str(tmp_path)).superseded_paths() == first_commit_paths


def test_split_appends_to_multiple_tables_and_allows_empty_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    tables = {"odd": ["id"], "even": ["half"], "neither": ["id"]}
    df = spark.range(5).selectExpr(
        "id", "id DIV 2 AS half", "if(id % 2 = 0, 'even', 'odd') AS kind"
    )
    for _ in range(2):
        store.split(df, "kind", tables, append=True)
    store.commit()
    actual = {
        name: sorted(row[0] for row in store.read(name).collect()) for name in tables
    }
    assert actual == {"odd": [1, 1, 3, 3], "even": [0, 0, 1, 1, 2, 2], "neither": []}
    assert store.superseded_paths() == []


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert TableStore(spark, str(tmp_path)).notes == {"by": "first"}


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get(scratch.CHECKPOINT_SETTING) in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_tables_on_exit(spark):
    def create_scratch_file():
        return Path(
            scratch.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )

    unscoped_file = create_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert (
        unscoped_file.exists()
        and create_scratch_file().exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(cluster_session, "anything")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_history_merge_is_idempotent_and_order_independent(spark, tmp_path):
    ledger = invoices(
        spark, [{"vendor": "Kept"}, {"vendor": "Replaced", "is_anomaly": 1}]
    )
    first_batch = batches(
        spark, [{"invoice_id": "I001", "vendor": "First"}, {"invoice_id": "new"}]
    )
    second_batch = batches(
        spark, [{"invoice_id": "I001", "vendor": None, "batch_date": date(2026, 1, 6)}]
    )
    expected_df = merge_batches(
        first_batch.union(second_batch), f"{tmp_path}/at_once", ledger
    )
    assert collect_column(expected_df, "vendor") == ["Kept", None, "Acme"]

    merge_batches(second_batch, f"{tmp_path}/in_turn", ledger)
    with stopped_before_commit():
        merge_batches(first_batch, f"{tmp_path}/in_turn", ledger)
    assert read_history(spark, f"{tmp_path}/in_turn").count() == 2
    for batch in (first_batch, first_batch, second_batch):
        assert_same_rows(
            collect_records(merge_batches(batch, f"{tmp_path}/in_turn", ledger)),
            collect_records(expected_df),
        )


def test_bundle_round_trip_preserves_model_and_scores(
    spark, tiny_dir, bundle, tmp_path
):
    assert bundles.publish_bundle(spark, bundle, str(tmp_path))
    loaded = bundles.load_bundle(spark, str(tmp_path))
    assert replace(loaded, lookups=None) == replace(bundle, lookups=None)
    df = read_table(spark, tiny_dir, "invoices")
    before, after = (
        collect_column(score_invoices(df, model), "anomaly_score")
        for model in (bundle, loaded)
    )
    assert after == before


def test_publish_is_atomic_and_never_overwrites_a_version(spark, bundle, tmp_path):
    with stopped_before_commit():
        bundles.publish_bundle(spark, bundle, str(tmp_path))
    assert list(tmp_path.iterdir()) == []

    assert bundles.publish_bundle(spark, bundle, str(tmp_path))
    assert not bundles.publish_bundle(
        spark, replace(bundle, threshold=0.1), str(tmp_path)
    )
    assert bundles.list_published_versions(spark, str(tmp_path)) == [bundle.version]
    assert bundles.load_bundle(spark, str(tmp_path)).threshold == bundle.threshold


@pytest.mark.parametrize(
    "lost", ["manifest.json", "nodes/*.parquet", "vendor_counts/*.parquet"]
)
def test_load_rejects_incomplete_bundle(spark, bundle, tmp_path, lost):
    bundles.publish_bundle(spark, bundle, str(tmp_path))
    next((tmp_path / bundle.version).glob(lost)).unlink()
    with pytest.raises(bundles.IncompleteBundleError):
        bundles.load_bundle(spark, str(tmp_path), bundle.version)


def test_publish_rejects_path_traversal_in_version(spark, bundle, tmp_path):
    with pytest.raises(ValueError, match="cannot name a folder"):
        bundles.publish_bundle(
            spark, replace(bundle, version="../elsewhere"), str(tmp_path)
        )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic test data: the text is intentionally garbled.
    rng, characters = random.Random(0), "a\",\\\n\r \t#\0\ufeffé'"
    columns = ("invoice_id", "vendor", "anomaly_type")
    rows = [
        {
            name: "".join(rng.choices(characters, k=rng.randint(1, 5)))
            for name in columns
        }
        for _ in range(5_000)
    ]
    ledger = invoices(spark, rows)
    export_dir = csv_files.export_csv(ledger, str(tmp_path))
    assert_same_rows(
        collect_records(csv_files.read_csv(spark, export_dir, INVOICE)),
        collect_records(ledger),
    )


def test_export_overwrites_latest_path_only_on_success(spark, tmp_path):
    def count_exported_rows():
        return sum(
            len(path.read_text().splitlines()) - 1
            for path in tmp_path.glob("latest/*.csv")
        )

    csv_files.export_csv(invoices(spark, [{}] * 3), str(tmp_path))
    with pytest.raises(Exception, match="stopped on purpose"):
        failing_df = invoices(spark, [{}] * 2).filter(
            "assert_true(invoice_id = 'I000', 'stopped on purpose') IS NULL"
        )
        csv_files.export_csv(failing_df, str(tmp_path))
    assert count_exported_rows() == 3
    assert (
        csv_files.export_csv(invoices(spark, [{}]), str(tmp_path))
        == f"{tmp_path}/latest"
    )
    assert (
        count_exported_rows()
        == spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 1
    )


def test_rerun_overwrites_only_its_own_queue_file(spark, tmp_path):
    def export_queue(rows):
        csv_files.write_queue_files(
            get_queue_head(queue(spark, rows), ["run_date"]),
            "run_date",
            QUEUE,
            str(tmp_path),
        )

    def read_invoice_ids(path):
        with path.open(newline="", encoding="utf-8") as csv_file:
            return [record["invoice_id"] for record in csv.DictReader(csv_file)]

    export_queue([{"run_date": date(2026, 1, 5)}, {"run_date": date(2026, 1, 12)}])
    export_queue(
        [
            {"run_date": date(2026, 1, 12), "anomaly_score": score}
            for score in (None, -0.2, 0.3)
        ]
    )
    assert {path.name: read_invoice_ids(path) for path in tmp_path.glob("[!.]*")} == {
        "review_queue_2026-01-05.csv": ["I000"],
        "review_queue_2026-01-12.csv": ["I002", "I001", "I000"],
    }
