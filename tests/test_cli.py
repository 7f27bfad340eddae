"""End-to-end tests that chain CLI commands into realistic workflows."""

import shutil
from datetime import date

import pytest

from tallyhawk import cli
from tallyhawk.plans.feature_publishing import read_snapshot
from tallyhawk.plans.history import read_history
from tallyhawk.sources.bundles import load_bundle
from tallyhawk.sources.store import TableStore
from tallyhawk.sources.tables import read_table, table_path
from tallyhawk.streaming.scoring import read_scores


def run(command, **options):
    argv = [command]
    for name, value in options.items():
        argv += [
            f"--{name.replace('_', '-')}",
            *map(str, value if isinstance(value, list) else [value]),
        ]
    cli.main(argv)


@pytest.fixture(scope="module")
def ledger(tiny_dir):
    return table_path(tiny_dir, "invoices")


@pytest.fixture(scope="module")
def new_invoices(tiny_dir):
    return table_path(tiny_dir, "new_invoices")


@pytest.fixture(scope="module")
def exports(spark, ledger, tmp_path_factory):
    """Return a directory of CSV exports with the first 1,005 ledger invoices that fit the raw export format."""
    base_dir = tmp_path_factory.mktemp("labelled")
    is_exportable = (
        r"NOT concat_ws('', *) RLIKE '[\r\n]' AND amount_czk BETWEEN 1 AND 9e6"
    )
    spark.read.parquet(ledger).filter(is_exportable).orderBy("invoice_id").limit(
        1_005
    ).write.parquet(f"{base_dir}/ledger")
    run("export", ledger=base_dir / "ledger", output=base_dir / "export")
    return base_dir / "export/latest"


@pytest.fixture(scope="module")
def trained(exports, tmp_path_factory):
    """Train a model on the exports and return the output directory."""
    output_dir = tmp_path_factory.mktemp("trained")
    model_options = {"model_name": "screen", "version": "v1"}
    run(
        "train",
        ledger=f"{exports}/*.csv",
        trees=20,
        holiday_years=[2025, 2026],
        output=output_dir,
        **model_options,
    )
    return output_dir


@pytest.fixture
def models(trained):
    return trained / "models/screen"


def test_exports_are_staged_and_explored(spark, exports, tmp_path):
    run("ingest", exports=exports, output=tmp_path / "staging")
    run("explore", exports=exports, output=tmp_path)
    assert TableStore(spark, f"{tmp_path}/report").notes["n_rows"] == 1_005
    assert TableStore(spark, f"{tmp_path}/staging").read("invoices").count() == 1_005


def test_quality_gate_failure_uses_dedicated_exit_code(exports, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        run("train-gated", exports=exports, trees=20, min_roc_auc=1, output=tmp_path)
    assert exc_info.value.code == cli.EXIT_QUALITY_GATE_FAILED


def test_model_bundle_persists_training_holiday_calendar(spark, models):
    assert date(2026, 4, 6) in load_bundle(spark, str(models)).feature_set.holidays


def test_batch_scoring_writes_review_queue(
    exports, models, ledger, new_invoices, tmp_path
):
    batch_options = {"batches": f"{exports}/*.csv", "batch_date": "2026-05-04"}
    run(
        "score",
        models=models,
        ledger=ledger,
        queue_length=3,
        output=tmp_path / "night",
        **batch_options,
    )
    run(
        "train-and-review",
        ledger=ledger,
        batches=new_invoices,
        trees=20,
        output=tmp_path / "fresh",
    )
    assert (tmp_path / "night/review_queue/review_queue_2026-05-04.csv").exists()
    assert len(list(tmp_path.glob("*/review_queue/*.csv"))) == 2


def test_scores_all_rows_of_csv_batches_with_duplicate_ids(
    spark, exports, models, ledger, tmp_path
):
    for name in ("d9.csv", "d10.csv"):
        shutil.copy(next(exports.glob("*.csv")), tmp_path / name)
    run(
        "score",
        models=models,
        ledger=ledger,
        batches=tmp_path / "d*.csv",
        output=tmp_path / "night",
    )
    assert (
        TableStore(spark, f"{tmp_path}/night/report").read("scored").count()
        == 2 * 1_005
    )


def test_backtests_model_on_merged_history(
    spark, models, ledger, new_invoices, tmp_path, capsys
):
    spark.read.parquet(new_invoices).fillna("corrected", "po_number").write.parquet(
        f"{tmp_path}/corrected"
    )
    for batches_path in (new_invoices, new_invoices, tmp_path / "corrected"):
        run(
            "merge-history",
            ledger=ledger,
            batches=batches_path,
            output=tmp_path / "history",
        )
    run("compact", output=tmp_path / "history")
    assert len(capsys.readouterr().out.split()) == 1

    run(
        "backtest",
        models=models,
        ledger=tmp_path / "history",
        output=tmp_path / "backtest",
    )
    n_rows = read_history(spark, f"{tmp_path}/history").count()
    assert spark.read.parquet(f"{tmp_path}/backtest").first()[:2] == ("v1", n_rows)
    assert n_rows > spark.read.parquet(ledger).count()


def test_serves_features_and_predictions_for_requests(spark, trained, models, tmp_path):
    requests_df = spark.sql("""
        VALUES (1L, 'INV-000001', 'v1', array_repeat(0D, 9)), (2L, 'unknown', 'v1', array(0D))
        AS requests(request_id, invoice_id, model_version, feature_values)
        """)
    requests_df.union(requests_df).write.parquet(path := f"{tmp_path}/requests")
    store_dir = trained / "feature_store"
    run(
        "look-up-features",
        feature_store=store_dir,
        requests=path,
        features=["log_amount"],
        output=tmp_path / "served",
    )
    run("predict", models=models, requests=path, output=tmp_path / "predicted")
    features_df, predictions_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("served", "predicted")
    )
    actual_df = (
        features_df.join(predictions_df, "request_id")
        .orderBy("request_id")
        .select("found", "status")
    )
    assert actual_df.collect() == [(True, "ok"), (False, "bad_width")]


def test_materializes_snapshot_from_feature_log(spark, tiny_dir, tmp_path):
    log_path = table_path(tiny_dir, "feature_log")
    run(
        "materialize-features",
        feature_log=log_path,
        until="2024-07-01T00:00Z",
        output=tmp_path / "features",
    )
    assert not read_snapshot(spark, f"{tmp_path}/features").isEmpty()


def test_pushed_features_are_materialized_and_served_to_streaming_requests(
    spark, tiny_dir, models, tmp_path
):
    store_dir = tmp_path / "features"
    requests_df = read_table(spark, tiny_dir, "feature_requests")
    run(
        "push-features",
        feature_log=table_path(tiny_dir, "feature_log"),
        output=store_dir,
    )
    run(
        "materialize-features",
        feature_log=store_dir,
        until="2024-07-01T00:00Z",
        output=store_dir,
    )
    requests_df.write.parquet(f"{tmp_path}/landing")
    run(
        "stream-predictions",
        landing=tmp_path / "landing",
        feature_store=store_dir,
        models=models,
        output=tmp_path / "log",
    )
    decisions_df = TableStore(spark, f"{tmp_path}/log").read("decisions")
    assert (
        decisions_df.count()
        == requests_df.distinct().count()
        > decisions_df.filter("found").count()
        > 0
    )


def test_writes_precedents_and_lookalike_vendors(
    spark, models, ledger, new_invoices, tmp_path
):
    run(
        "precedents",
        models=models,
        ledger=ledger,
        batches=new_invoices,
        output=tmp_path / "similar",
    )
    run("lookalikes", ledger=ledger, batches=new_invoices, output=tmp_path / "vendors")
    assert {
        row.rank
        for row in TableStore(spark, f"{tmp_path}/similar").read("precedents").collect()
    } == {*range(1, 9)}
    assert not spark.read.parquet(f"{tmp_path}/vendors").isEmpty()


def test_report_does_not_overwrite_existing_output(spark, tiny_dir, tmp_path):
    run("report", query="corpus_profile", tables=tiny_dir, output=tmp_path / "profile")
    with pytest.raises(Exception, match="already exists"):
        run("report", query="label_mix", tables=tiny_dir, output=tmp_path / "profile")
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 2


def test_stream_scores_parquet_batches(spark, tiny_dir, models, tmp_path):
    batches_df = read_table(spark, tiny_dir, "new_invoices")
    batches_df.write.parquet(f"{tmp_path}/landing")
    run(
        "stream-scores",
        landing=tmp_path / "landing",
        models=models,
        output=tmp_path / "scores",
    )
    assert read_scores(spark, f"{tmp_path}/scores").count() == batches_df.count()


def test_stream_scores_csv_files(spark, exports, models, tmp_path):
    run("stream-scores", landing=exports, format="csv", models=models, output=tmp_path)
    assert read_scores(spark, str(tmp_path)).count() == 1_005


def test_training_uses_lookups_maintained_by_stream(spark, tiny_dir, ledger, tmp_path):
    read_table(spark, tiny_dir, "new_invoices").write.parquet(f"{tmp_path}/landing")
    run(
        "stream-lookups",
        landing=tmp_path / "landing",
        ledger=ledger,
        output=tmp_path / "lookups",
    )
    run(
        "train",
        ledger=ledger,
        lookups=tmp_path / "lookups",
        trees=20,
        model_name="screen",
        output=tmp_path,
    )
    stream_counts = (
        TableStore(spark, f"{tmp_path}/lookups").read("vendor_counts").collect()
    )
    bundle_counts = load_bundle(
        spark, f"{tmp_path}/models/screen"
    ).lookups.vendor_counts.collect()
    assert stream_counts and sorted(bundle_counts) == sorted(stream_counts)


@pytest.mark.parametrize(
    ("command", "source", "result"),
    [
        ("stream-queue", "scored_queue", "queue"),
        ("stream-duplicates", "new_invoices", "alerts"),
        ("stream-features", "feature_log", "snapshot"),
    ],
)
def test_streaming_commands(spark, tiny_dir, tmp_path, command, source, result):
    read_table(spark, tiny_dir, source).write.parquet(f"{tmp_path}/landing")
    run(command, landing=tmp_path / "landing", output=tmp_path / "out")
    assert not TableStore(spark, f"{tmp_path}/out").read(result).isEmpty()


def test_csv_stream_records_scored_row_counts_per_file(
    spark, exports, models, tmp_path
):
    run("stream-csv-scores", landing=exports, models=models, output=tmp_path)
    assert (
        sum(
            row.n_scored
            for row in TableStore(spark, str(tmp_path)).read("files").collect()
        )
        == 1_005
    )


def test_drift_by_header_processes_valid_files_when_one_is_rejected(
    spark, exports, models, ledger, tmp_path
):
    shutil.copytree(exports, tmp_path / "inbox")
    (tmp_path / "inbox/other.csv").write_text("invoice_id,note\nA1,no amounts here\n")
    run(
        "drift",
        models=models,
        ledger=ledger,
        batches=tmp_path / "inbox",
        by_header=[],
        output=tmp_path / "watch",
    )
    assert [
        row.n_rows
        for row in TableStore(spark, f"{tmp_path}/watch").read("drift").collect()
    ] == [1_005] * 10
    assert (
        TableStore(spark, f"{tmp_path}/watch/staged_batches")
        .read("refused_files")
        .first()
        .file_name
        == "other.csv"
    )


def test_retrain_keeps_live_model_when_candidate_fails_quality_gate(
    spark, models, ledger, new_invoices, tmp_path
):
    with pytest.raises(SystemExit) as exc_info:
        run(
            "retrain",
            models=models,
            ledger=ledger,
            batches=new_invoices,
            trees=20,
            min_roc_auc=1.1,
            output=tmp_path,
        )
    assert (
        exc_info.value.code == cli.EXIT_QUALITY_GATE_FAILED
        and load_bundle(spark, str(models)).version == "v1"
    )


def test_rerank_preserves_row_count(spark, tiny_dir, tmp_path):
    run(
        "rerank",
        queues=table_path(tiny_dir, "scored_queue"),
        output=tmp_path / "reranked",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/reranked").count()
        == read_table(spark, tiny_dir, "scored_queue").count()
    )
