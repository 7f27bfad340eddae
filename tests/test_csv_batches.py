"""Test ingestion and scoring of realistic CSV files. All inputs, including the malformed ones, are synthetic."""

import csv
import gzip
import os
import random

import pytest

from tallyhawk.operators.scoring import score_invoices
from tallyhawk.plans.ingestion import stage_exports
from tallyhawk.schemas import INVOICE, INVOICE_FIELDS
from tallyhawk.session import overridden
from tallyhawk.sources.bundles import read_latest_bundle
from tallyhawk.sources.export_files import ExportFolder
from tallyhawk.sources.headered_files import HeaderedFolder
from tallyhawk.sources.store import TableStore
from tallyhawk.streaming import landing
from tallyhawk.streaming.csv_scoring import read_output, score_landed_csv
from tests.support import (
    assert_same_rows,
    invoices,
    collect_records,
    stopped_before_commit,
)

HEADER = ",".join(INVOICE_FIELDS)
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "1500"}


def line(invoice_id, vendor="Acme", amount="1234.5"):
    return (
        f"{invoice_id},{vendor},tools,{amount},2025-03-04,2025-04-03,PO-1,CC-100,clerk"
    )


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_csv_layouts_round_trip_across_blocks(spark, any_scale, inbox, tmp_path):
    rng = random.Random(1)

    def make_edge_case_text():
        return "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "\r", " ", "\\", "ž"], k=rng.randint(1, 4)
            )
        )

    amounts = [None, 1e-7, 4.5e22, -0.1]
    overrides = [
        {
            "vendor": make_edge_case_text(),
            "approver": make_edge_case_text(),
            "amount_czk": amount,
        }
        for amount in amounts * 30
    ]
    rows = collect_records(invoices(spark, overrides))
    for file_index, quoting in enumerate(
        [csv.QUOTE_MINIMAL, csv.QUOTE_ALL, csv.QUOTE_MINIMAL]
    ):
        columns = [*(INVOICE if file_index else INVOICE_FIELDS), 'note, "internal"']
        with (inbox / f"{file_index}.csv").open(
            "w", newline="", encoding="utf-8-sig" if file_index else "utf-8"
        ) as file:
            writer = csv.DictWriter(
                file,
                rng.sample(columns, len(columns)),
                extrasaction="ignore",
                quoting=quoting,
            )
            writer.writeheader()
            writer.writerows(rows[file_index::3])
    with overridden(spark, SMALL_PARTITION_CONF):
        staged = stage_exports(HeaderedFolder(spark, str(inbox)), f"{tmp_path}/staging")
    assert_same_rows(collect_records(staged.invoices.select(*INVOICE)), rows)


def test_quarantines_only_malformed_records_and_files(spark, inbox, tmp_path):
    records = [
        line("a", '"never closed'),
        line("b"),
        line("c", '"two\n\nlines"'),
        line("d", '5" pipe'),
        line("e"),
    ]
    (inbox / "damaged.csv").write_text(
        "\n".join([HEADER, *records, line("f", '"x\ny"', "1e999")])
    )
    staging_dir = f"{tmp_path}/staging"
    source = HeaderedFolder(spark, str(inbox))
    assert (
        stage_exports(ExportFolder(spark, str(inbox)), staging_dir).invoices.count()
        == 2
    )
    assert stage_exports(source, staging_dir).refused_files.isEmpty()

    (inbox / "short.csv").write_text(
        f"{HEADER.replace('amount_czk', 'Amount_czk')}\n{line('g')}\n"
    )
    staged = stage_exports(source, staging_dir)
    accepted = staged.invoices.select("line_no", "vendor").collect()
    assert sorted(accepted) == [(3, "Acme"), (4, "two\n\nlines"), (8, "Acme")]
    assert sorted(staged.quarantine.collect()) == [
        ("damaged.csv", 2, records[0], "shape"),
        ("damaged.csv", 7, records[3], "shape"),
        ("damaged.csv", 9, line("f", '"x\ny"', "1e999"), "amount"),
        ("short.csv", 2, line("g"), "header"),
    ]
    assert staged.refused_files.collect() == [("short.csv", ["amount_czk"])]


def test_reads_long_multiline_record_intact(spark, inbox, tmp_path):
    vendor = "\n".join(["x"] * 100_000 + [line("no invoice")] + ['say ""x""'] * 100_000)
    (inbox / "long.csv").write_text(
        "\n".join([HEADER, line("a"), line("b", f'"{vendor}"'), line("c")])
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        staged = stage_exports(HeaderedFolder(spark, str(inbox)), f"{tmp_path}/staging")
    accepted = sorted(staged.invoices.select("line_no", "vendor").collect())
    assert (
        accepted == [(2, "Acme"), (3, vendor.replace('""', '"')), (200_004, "Acme")]
        and staged.quarantine.isEmpty()
    )


def test_quote_state_across_blocks_matches_reference(spark, inbox):
    opening = 'a,"b'
    closing = 'c",d'
    lone_quote = '"'
    balanced = 'h,"i",j'
    escaped = 'k"",l'
    rng = random.Random(2)
    lines = [
        *rng.choices(
            [opening, closing, lone_quote, lone_quote, balanced, escaped], k=400
        ),
        *[lone_quote] * 301,
        escaped,
        closing,
    ]
    expected, record_start = dict(enumerate(lines)), None
    for index, text in enumerate(lines):
        if record_start is not None and text in (closing, lone_quote):
            expected[record_start] = "\n".join(
                expected.pop(i) for i in range(record_start, index + 1)
            )
            record_start = None
        elif text != escaped:
            record_start = index if text in (opening, lone_quote) else None
    (inbox / "quotes.csv").write_text("\n".join([HEADER, *lines]))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "102"}):
        actual = HeaderedFolder(spark, str(inbox)).read().filter("line != ''").collect()
    sorted_rows = sorted(actual, key=lambda row: (row.block, row.position))
    assert [row.line for row in sorted_rows] == [
        HEADER,
        *(expected[index] for index in sorted(expected)),
    ]


def test_landed_records_are_scored_or_quarantined_exactly_once(
    spark, tiny_dir, inbox, tmp_path, monkeypatch
):
    bundle = read_latest_bundle(spark, tiny_dir)
    output_dir = f"{tmp_path}/output"

    def process_available_files():
        with overridden(spark, SMALL_PARTITION_CONF):
            score_landed_csv(spark, str(inbox), output_dir, bundle)

    process_available_files()
    assert read_output(spark, output_dir, "scores").isEmpty()
    first_batch = [HEADER, *[line("a")] * 40, "", line("b", amount="x"), line("c")]
    (inbox / "first night.csv").write_text("\r\n".join(first_batch))
    process_available_files()
    (inbox / "100%.csv").write_text(f"{HEADER}\n{line('a')}\n")
    (inbox / "empty.csv").write_text(f"{HEADER}\n")
    (inbox / "swapped.csv").write_text(
        f"{HEADER.replace('vendor,category', 'category,vendor')}\n{line('a')}\n"
    )
    with stopped_before_commit():
        process_available_files()
    process_available_files()
    process_available_files()
    monkeypatch.setattr(landing, "PROGRESS", "progress-after-a-loss")
    process_available_files()

    (expected,) = score_invoices(invoices(spark, [{}]), bundle).collect()
    scores = (
        read_output(spark, output_dir, "scores")
        .select("file_name", "line_no", "anomaly_score")
        .collect()
    )
    record_keys = [
        ("100%.csv", 2),
        *(("first night.csv", line_no) for line_no in [*range(2, 42), 44]),
    ]
    assert sorted(scores) == [(*key, expected.anomaly_score) for key in record_keys]
    rejected = read_output(spark, output_dir, "quarantine").collect()
    assert rejected == [("first night.csv", 43, line("b", amount="x"), "amount")]
    assert sorted(read_output(spark, output_dir, "files").collect()) == [
        ("100%.csv", 1, expected.is_flagged, 0),
        ("empty.csv", 0, 0, 0),
        ("first night.csv", 41, 41 * expected.is_flagged, 1),
    ]
    assert [
        row[:2] for row in read_output(spark, output_dir, "refused_files").collect()
    ] == [("swapped.csv", "reordered_header")]


def test_unreadable_file_does_not_block_other_files(
    spark, tiny_dir, inbox, tmp_path, monkeypatch
):
    bundle = read_latest_bundle(spark, tiny_dir)
    output_dir = f"{tmp_path}/output"

    def write_input_file(name, content):
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (1_000_000, 1_000_000))

    def process_available_files():
        score_landed_csv(spark, str(inbox), output_dir, bundle)
        scored_counts_df = (
            read_output(spark, output_dir, "scores").groupBy("file_name").count()
        )
        rejected_df = read_output(spark, output_dir, "refused_files").select(
            "file_name", "problem"
        )
        return dict(scored_counts_df.collect()), sorted(rejected_df.collect())

    compressed = gzip.compress("\n".join([HEADER, *map(line, range(500))]).encode())
    write_input_file("whole.csv.gz", compressed)
    write_input_file("cut 50%+.csv.gz", compressed[: len(compressed) // 2])
    write_input_file("zeroed.csv.gz", bytes(len(compressed)))
    expected_first_run = (
        {"whole.csv.gz": 500},
        [("cut 50%+.csv.gz", "unreadable"), ("zeroed.csv.gz", "unreadable")],
    )
    assert (
        process_available_files() == process_available_files() == expected_first_run
        and TableStore(spark, output_dir).version == 1
    )

    # Keep the file's size and modification time unchanged to simulate recovery from a storage outage.
    write_input_file("zeroed.csv.gz", compressed)
    write_input_file("next.csv", f"{HEADER}\n{line('a')}\n".encode())
    monkeypatch.setattr(landing, "PROGRESS", "progress-after-a-loss")
    assert process_available_files() == (
        {"whole.csv.gz": 500, "zeroed.csv.gz": 500, "next.csv": 1},
        expected_first_run[1][:1],
    )
