"""Tests for reading raw CSV exports and staging them incrementally."""

import gzip
import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhawk.plans.exploration import explore_exports
from tallyhawk.plans.ingestion import stage_exports
from tallyhawk.schemas import INVOICE
from tallyhawk.session import overridden
from tallyhawk.sources import export_files
from tallyhawk.sources.export_files import ExportFolder, ExportTable
from tallyhawk.sources.raw_exports import parse_records, read_exports
from tallyhawk.sources.scratch import materialize
from tests.event_log import recorded_work
from tests.support import collect_column, stopped_before_commit


def make_csv_line(
    invoice_id, vendor="Acme", amount="10.5", issued_on="2025-03-04", labels=",0,"
):
    return f"{invoice_id},{vendor},tools,{amount},{issued_on},2025-04-03,PO-1,CC-1,clerk{labels}"


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    return export_dir


def write_export(path, lines, line_end="\n"):
    path.write_bytes(line_end.join(["\ufeff" + ",".join(INVOICE), *lines, ""]).encode())


def as_table(spark, path):
    text_by_file = {
        file.name: file.read_text(encoding="utf-8") for file in Path(path).iterdir()
    }
    lines = [
        (name, *entry)
        for name, text in text_by_file.items()
        for entry in enumerate(text.splitlines(), 1)
    ]
    return ExportTable(
        materialize(
            spark.createDataFrame(lines, "file_name string, line_no long, line string")
        )
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, any_scale, exports):
    write_export(
        exports / "a b+c%.csv",
        [make_csv_line(line_no) for line_no in range(2, 400)],
        line_end="\r\n",
    )
    write_export(exports / "short.csv", [make_csv_line(2)])
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overridden(spark, split_conf):
        rows = read_exports(spark, str(exports)).collect()
        staged = stage_exports(ExportFolder(spark, str(exports)), f"{exports}-staging")
    assert sorted(staged.invoices.collect()) == sorted(rows)
    assert len(rows) == 399 and {row.file_name for row in rows} == {
        "a b+c%.csv",
        "short.csv",
    }
    assert all(
        row.line_no == int(row.invoice_id) and row.anomaly_type is None for row in rows
    )


def test_parse_records_reports_first_validation_error(spark, exports):
    # Synthetic records, some intentionally malformed.
    cases = {
        make_csv_line("a", vendor='"x, ""y"" \\"', labels=""): None,
        make_csv_line("b", amount="NA", issued_on='""'): None,
        make_csv_line("c", vendor='"' + '""' * 20_000 + '"'): None,
        make_csv_line("d", vendor='x"y'): "shape",
        make_csv_line("e", labels=",1"): "shape",
        "   ": "shape",
        make_csv_line("null", amount="x"): "id",
        make_csv_line("f", amount="1e3", issued_on="x"): "amount",
        make_csv_line("g", issued_on="2025-02-29", labels=",2,"): "date",
        make_csv_line("h", labels=", 1,"): "label",
    }
    write_export(exports / "a.csv", ["", *cases])
    parsed_df = parse_records(as_table(spark, exports).lines)
    assert collect_column(parsed_df, "problem", order="line_no") == list(cases.values())
    row = parsed_df.filter("invoice_id = 'a'").first()
    assert (row.line_no, row.vendor, row.issued_on, row.is_anomaly) == (
        3,
        'x, "y" \\',
        date(2025, 3, 4),
        None,
    )


def test_strict_mode_reports_file_and_line_of_malformed_record(spark, exports):
    write_export(exports / "a.csv", [make_csv_line("a")])
    assert read_exports(spark, str(exports), strict=True).count() == 1
    write_export(
        exports / "b.csv", [make_csv_line("a"), make_csv_line("b", amount="ten")]
    )
    with pytest.raises(PySparkException, match=r"\(amount\) in b.csv, line 3"):
        read_exports(spark, str(exports), strict=True).count()


@pytest.mark.parametrize(
    "header", [",".join(sorted(INVOICE)), make_csv_line("headless")]
)
def test_strict_mode_rejects_unexpected_header(spark, exports, header):
    (exports / "a.csv").write_text(f"{header}\n{make_csv_line('a')}\n")
    with pytest.raises(ValueError, match="header of a.csv"):
        read_exports(spark, str(exports), strict=True)


@pytest.mark.parametrize("source", [ExportFolder, as_table])
def test_staging_is_incremental_and_idempotent(spark, exports, tmp_path, source):
    def run_staging():
        return stage_exports(source(spark, str(exports)), f"{tmp_path}/staging")

    write_export(exports / "a.csv", [make_csv_line("a"), make_csv_line("a"), "broken"])
    initial = run_staging()
    assert run_staging().store.version == initial.store.version

    write_export(exports / "b.csv", [make_csv_line("b", labels="")])
    with stopped_before_commit():
        run_staging()
    updated = run_staging()
    assert set(updated.invoices.inputFiles()) > set(initial.invoices.inputFiles())
    assert sorted(updated.account().collect()) == [
        ("a.csv", 3, 2, 1, 2),
        ("b.csv", 1, 1, 0, 0),
    ]

    write_export(exports / "a.csv", [])
    assert sorted(run_staging().account().collect()) == [
        ("a.csv", 0, 0, 0, 0),
        ("b.csv", 1, 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("source", "scan"),
    [(ExportFolder, "FileScan text"), (as_table, "line_no:bigint,line:")],
)
def test_initial_load_scans_once_and_drops_raw_text_of_valid_rows(
    spark, exports, tmp_path, source, scan
):
    write_export(exports / "a.csv", [make_csv_line("a"), "broken"])
    raw_source = source(spark, str(exports))
    with recorded_work(spark) as stats:
        staged = stage_exports(raw_source, f"{tmp_path}/staging")
    assert "".join(stats.plans).count(scan) == 1 and not any(
        "Join" in plan for plan in stats.plans
    )
    assert collect_column(
        spark.read.parquet(*staged.store.paths("invoices")), "line"
    ) == [None]
    assert staged.quarantine.collect() == [("a.csv", 3, "broken", "shape")]


def test_modified_file_is_restaged_despite_same_name_in_another_directory(
    spark, exports, tmp_path
):
    def stage_and_collect_amounts():
        staged = stage_exports(
            ExportFolder(spark, f"{exports}/*/invoices.csv"), f"{tmp_path}/staging"
        )
        return dict(staged.invoices.select("file_name", "amount_czk").collect())

    for subdir, amount in (("a", "100"), ("b", "200")):
        (exports / subdir).mkdir()
        write_export(
            exports / subdir / "invoices.csv", [make_csv_line("x", amount=amount)]
        )
    assert stage_and_collect_amounts() == {"a/invoices.csv": 100, "b/invoices.csv": 200}
    write_export(exports / "b/invoices.csv", [make_csv_line("x", amount="900")])
    assert stage_and_collect_amounts() == {"a/invoices.csv": 100, "b/invoices.csv": 900}


def test_staging_rejects_header_with_swapped_columns(spark, exports, tmp_path):
    swapped_header = ",".join(INVOICE).replace("issued_on,due_on", "due_on,issued_on")
    (exports / "a.csv").write_text(f"{swapped_header}\n{make_csv_line('a')}\n")
    with pytest.raises(ValueError, match="header of a.csv"):
        stage_exports(ExportFolder(spark, f"{exports}/a.csv"), f"{tmp_path}/staging")


def test_already_staged_files_are_not_reread(spark, exports, tmp_path):
    def write_with_fixed_mtime(content):
        (exports / "old.csv.gz").write_bytes(content)
        os.utime(exports / "old.csv.gz", (1_000_000, 1_000_000))

    compressed = gzip.compress(f"header\n{make_csv_line('a')}\n".encode())
    write_with_fixed_mtime(compressed)
    stage_exports(ExportFolder(spark, str(exports)), f"{tmp_path}/staging")

    # Corrupt the file but preserve its size and mtime, so any attempt to reread it fails.
    write_with_fixed_mtime(bytes(len(compressed)))
    write_export(exports / "a b+c%.csv", [make_csv_line("b")])
    staged = stage_exports(ExportFolder(spark, str(exports)), f"{tmp_path}/staging")
    assert collect_column(staged.invoices, "file_name") == ["old.csv.gz", "a b+c%.csv"]


@pytest.mark.parametrize(
    ("max_named", "max_read"), [(100, 500), (1, 3_000)], ids=["by_name", "by_time"]
)
def test_stages_both_backdated_and_new_files(
    spark, exports, tmp_path, monkeypatch, max_named, max_read
):
    def write_with_mtime(name, n_records, mtime):
        write_export(exports / name, [make_csv_line(i) for i in range(n_records)])
        os.utime(exports / name, (mtime, mtime))

    monkeypatch.setattr(export_files, "MAX_NAMED_FILES", max_named)
    write_with_mtime("earlier.csv", 2_000, 1_000)
    write_with_mtime("between.csv", 2_000, 3_000)
    stage_exports(ExportFolder(spark, str(exports)), f"{tmp_path}/staging")
    write_with_mtime("restored.csv", 1, 2_000)
    write_with_mtime("today's 100%+.csv", 2, 4_000)
    with recorded_work(spark) as stats:
        staged = stage_exports(ExportFolder(spark, str(exports)), f"{tmp_path}/staging")
    assert collect_column(staged.account(), "n_staged", order="file_name") == [
        2_000,
        2_000,
        1,
        2,
    ]
    assert stats.rows_read < max_read


def test_updating_or_deleting_a_file_does_not_reprocess_other_files(
    spark, exports, tmp_path
):
    def run_staging():
        with recorded_work(spark) as stats:
            staged = stage_exports(
                ExportFolder(spark, str(exports)), f"{tmp_path}/staging"
            )
        return staged, stats

    def get_data_files(staged):
        return set(staged.store.read("invoices").inputFiles())

    for name in "abcd":
        write_export(
            exports / f"{name}.csv",
            [*(make_csv_line(f"{name}{i}") for i in range(500)), "broken"],
        )
    initial, _ = run_staging()
    write_export(exports / "b.csv", ["", make_csv_line("b0", amount="7")])
    with stopped_before_commit():
        run_staging()
    after_update, stats = run_staging()
    assert (
        len(get_data_files(initial) & get_data_files(after_update)) == 3
        and stats.rows_written < 20
    )
    assert after_update.invoices.filter("file_name = 'b.csv'").select(
        "line_no", "amount_czk"
    ).collect() == [(3, 7)]

    (exports / "c.csv").unlink()
    after_delete, stats = run_staging()
    assert not any("FileScan text" in plan for plan in stats.plans)
    assert collect_column(after_delete.quarantine, "file_name", order="file_name") == [
        "a.csv",
        "d.csv",
    ]
    assert collect_column(after_delete.account(), "n_staged", order="file_name") == [
        500,
        1,
        500,
    ]
    assert after_delete.invoices.count() == 1001
    superseded_files = {
        Path(path).name for path in after_delete.store.superseded_paths()
    }
    assert {
        Path(path).name
        for path in get_data_files(initial) - get_data_files(after_delete)
    } <= superseded_files


def test_exploration_writes_complete_report(spark, exports, tmp_path):
    write_export(
        exports / "a.csv",
        [
            make_csv_line("a"),
            make_csv_line("b", amount="20000"),
            make_csv_line("c", amount="-1"),
            "broken",
        ],
    )
    report = explore_exports(ExportFolder(spark, str(exports)), f"{tmp_path}/out")
    assert report.notes == {"n_rows": 3, "n_red_flags": 1, "red_flag_share": 1 / 3}
    assert collect_column(report.read("red_flags"), "invoice_id") == ["b"]
    assert collect_column(
        report.read("amount_histogram"), "n_invoices", order="bin_no"
    ) == [1, *[0] * 58, 1]
    assert report.read("category_summary").first()[:4] == ("tools", 1, 3, 20009.5)
