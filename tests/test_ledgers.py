"""Tests that invoices are read consistently from external files and upstream job outputs."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyhawk.plans.history import merge_batches
from tallyhawk.plans.ingestion import stage_exports
from tallyhawk.schemas import INVOICE, INVOICE_FIELDS
from tallyhawk.sources.csv_files import export_csv
from tallyhawk.sources.export_files import ExportFolder
from tallyhawk.sources.ledgers import read_batches, read_ledger
from tests.support import (
    assert_same_rows,
    batches,
    collect_column,
    invoices,
    collect_records,
)


def test_external_parquet_is_cast_to_invoice_schema(spark, tmp_path):
    external_df = invoices(spark, [{}, {"amount_czk": float("nan")}]).select(
        *reversed(INVOICE_FIELDS)
    )
    casts = {
        "amount_czk": col("amount_czk").cast("float"),
        "issued_on": col("issued_on").cast("timestamp_ntz"),
    }
    external_df.withColumns(casts).write.parquet(f"{tmp_path}/ledger")

    ledger_df = read_ledger(spark, f"{tmp_path}/ledger")
    assert ledger_df.dtypes == list(INVOICE.items())
    assert_same_rows(
        collect_records(ledger_df),
        collect_records(invoices(spark, [{}, {"amount_czk": None}])),
    )


def test_missing_required_column_raises(spark, tmp_path):
    invoices(spark, [{}]).drop("po_number").write.parquet(f"{tmp_path}/ledger")
    with pytest.raises(ValueError, match="po_number"):
        read_ledger(spark, f"{tmp_path}/ledger")


def test_default_batch_date_fills_only_nulls(spark, tmp_path):
    batches(spark, [{}, {"batch_date": None}]).write.parquet(f"{tmp_path}/batches")
    batches_df = read_batches(spark, f"{tmp_path}/batches", date(2026, 2, 1))
    assert collect_column(batches_df, "batch_date") == [
        date(2026, 1, 5),
        date(2026, 2, 1),
    ]


def test_merged_history_and_csv_export_round_trip(spark, tmp_path):
    rows = [{"vendor": "two\nlines"}, {"is_anomaly": 1}]
    merge_batches(batches(spark, rows), f"{tmp_path}/history")
    export_csv(invoices(spark, rows), f"{tmp_path}/export")
    for subdir in ("history", "export"):
        assert_same_rows(
            collect_records(read_ledger(spark, f"{tmp_path}/{subdir}")),
            collect_records(invoices(spark, rows)),
        )


def write_csv(path, **id_by_vendor):
    common_fields = "tools,5,2025-03-04,2025-04-03,PO-1,CC-1,clerk"
    lines = (
        f"{invoice_id},{vendor},{common_fields}\n"
        for vendor, invoice_id in id_by_vendor.items()
    )
    path.write_text(",".join(INVOICE_FIELDS) + "\n" + "".join(lines))


def test_raw_exports_are_deduplicated_to_latest_record_per_id(spark, tmp_path, caplog):
    write_csv(tmp_path / "d9.csv", First="a", Early="b", Second="b")
    write_csv(tmp_path / "d10.csv", Third="a")
    stage_exports(ExportFolder(spark, f"{tmp_path}/*.csv"), f"{tmp_path}/staging")
    for source in ("*.csv", "staging"):
        assert collect_column(read_ledger(spark, f"{tmp_path}/{source}"), "vendor") == [
            "Third",
            "Second",
        ]
    assert caplog.text.count("2 records were superseded") == 2


def test_read_batches_keeps_all_rows_and_infers_date_from_file_name(spark, tmp_path):
    write_csv(tmp_path / "new_2026-01-09.csv", A="a", B="b")
    write_csv(tmp_path / "20260110.csv", C="a", D="b")
    write_csv(tmp_path / "d9.csv", E="a")
    write_csv(tmp_path / "20261345.csv", F="a")
    stage_exports(ExportFolder(spark, f"{tmp_path}/*.csv"), f"{tmp_path}/staging")
    for source in ("*.csv", "staging"):
        dates = collect_column(
            read_batches(spark, f"{tmp_path}/{source}", date(2026, 1, 31)),
            "batch_date",
            order="vendor",
        )
        assert dates == [date(2026, 1, day) for day in (9, 9, 10, 10, 31, 31)]


def test_raw_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "note,approver,cost_center,po_number,due_on,issued_on,amount_czk,category,vendor,invoice_id"
    line = '"x, y",clerk,CC-100,PO-1,2025-04-03T00:00:00Z,2025-03-04 13:30,1234.5,tools,Acme,I000'
    (tmp_path / "other.csv").write_text(f"{header}\n{line}\n")
    assert_same_rows(
        collect_records(read_ledger(spark, f"{tmp_path}/other.csv")),
        collect_records(invoices(spark, [{}])),
    )
    (tmp_path / "other.csv").write_text(f"{header.replace('due_on', 'due')}\n{line}\n")
    with pytest.raises(ValueError, match="header of other.csv"):
        read_ledger(spark, f"{tmp_path}/other.csv")
