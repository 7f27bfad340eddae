"""Tests for the streaming jobs under restarts, replays and late-arriving data."""

import random
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from tallyhawk.operators.features import fit_features
from tallyhawk.operators.lookups import count_vendors
from tallyhawk.operators.scoring import score_invoices
from tallyhawk.schemas import BATCH, INVOICE_FIELDS, SCORED_QUEUE
from tallyhawk.session import ROWS_PER_TASK_SETTING, overridden
from tallyhawk.sources.bundles import read_latest_bundle
from tallyhawk.sources.store import TableStore
from tallyhawk.streaming import landing, scoring
from tallyhawk.streaming.csv_landing import REJECTED_FILES, CsvLanding
from tallyhawk.streaming.duplicates import alert_on_duplicates
from tallyhawk.streaming.features import read_refreshed_lookups, refresh_lookups
from tallyhawk.streaming.landing import PROGRESS, read_landing
from tallyhawk.streaming.scoring import (
    read_scores,
    refresh_standing_queue,
    score_arrivals,
)
from tests.event_log import recorded_work
from tests.support import (
    batches,
    collect_column,
    invoices,
    queue,
    stopped_before_commit,
)

N_STORED_ROWS = 12_000
RANGE_ROWS = 1_000


@pytest.fixture
def output_dir(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes each DataFrame as one landing file and reads the directory as a stream.

    The stream defaults to one file per micro-batch.
    """

    def land_files(*dfs, schema=BATCH, files_per_batch=1):
        for df in dfs:
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        return read_landing(spark, f"{tmp_path}/landing", schema, files_per_batch)

    return land_files


@pytest.fixture
def small_ranges(spark):
    with overridden(spark, {ROWS_PER_TASK_SETTING: str(RANGE_ROWS)}):
        yield


def generate_row_variants(template_df, **column_exprs):
    """Expand one row into `N_STORED_ROWS` rows, setting columns from SQL expressions over the row number `n`."""
    numbered_df = template_df.withColumn(
        "n", explode(sequence(lit(1), lit(N_STORED_ROWS)))
    )
    return numbered_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("n")


def remove_batch_commit(output_dir, batch_id):
    """Simulate a crash after a micro-batch writes its output but before it is committed to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(output_dir, PROGRESS, "commits", name).unlink()


def test_every_file_is_scored_exactly_once(spark, tiny_dir, land, output_dir):
    bundle = read_latest_bundle(spark, tiny_dir)
    score_arrivals(
        land(batches(spark, [{"issued_on": date(2031, 1, 1)}, {}])), output_dir, bundle
    )
    remove_batch_commit(output_dir, 0)
    backdated_df = batches(
        spark, [{"issued_on": date(2019, 1, 1), "batch_date": date(2026, 1, 2)}]
    )
    score_arrivals(land(backdated_df), output_dir, bundle)
    score_arrivals(land(), output_dir, bundle)
    assert collect_column(read_scores(spark, output_dir), "invoice_id") == [
        "I000",
        "I000",
        "I001",
    ]


def test_stream_salts_join_for_hot_vendor_from_training(
    spark, as_if_huge, tiny_dir, land, output_dir
):
    skewed_df = batches(
        spark,
        [
            {"vendor": f"V{i}" if i % 3 else "Hot", "amount_czk": 100.0 * i}
            for i in range(150)
        ],
    )
    bundle = read_latest_bundle(spark, tiny_dir)
    bundle = replace(
        bundle, lookups=replace(bundle.lookups, vendor_counts=count_vendors(skewed_df))
    )
    with recorded_work(spark) as metrics:
        score_arrivals(land(skewed_df), output_dir, bundle)
    assert any(re.search(r"Join \[vendor#\d+, _salt", plan) for plan in metrics.plans)
    batch_scores = collect_column(score_invoices(skewed_df, bundle), "anomaly_score")
    assert (
        collect_column(read_scores(spark, output_dir), "anomaly_score") == batch_scores
    )


def test_csv_files_are_scored_once_and_invalid_headers_are_rejected_until_fixed(
    spark, tiny_dir, tmp_path, output_dir
):
    bundle = read_latest_bundle(spark, tiny_dir)
    header = ",".join(INVOICE_FIELDS)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_score(headers_by_day):
        for day, file_header in headers_by_day.items():
            record = "A1,Acme,tools,5,2025-03-04,2025-04-03,,CC-1,clerk"
            (landing_dir / f"2026-01-0{day}.csv").write_text(
                f"{file_header}\r\n{record}\r\nunreadable\n\n"
            )
        score_arrivals(CsvLanding(spark, str(landing_dir)), output_dir, bundle)
        rejected_df = (
            TableStore(spark, output_dir)
            .read(REJECTED_FILES)
            .select("file_name", "problem", "n_records")
        )
        return collect_column(
            read_scores(spark, output_dir), F.day("batch_date"), "batch_date"
        ), sorted(rejected_df.collect())

    reordered_header = header.replace("issued_on,due_on", "due_on,issued_on")
    dead_letters = [
        ("2026-01-04.csv", "unknown_header", 2),
        ("2026-01-06.csv", "reordered_header", 2),
    ]
    assert write_and_score({4: "no header", 5: header, 6: reordered_header}) == (
        [5],
        dead_letters,
    )
    remove_batch_commit(output_dir, 0)
    assert write_and_score({7: header}) == ([5, 7], dead_letters)
    assert write_and_score({4: "still no header", 6: header}) == (
        [5, 6, 7],
        dead_letters[:1],
    )


def test_detects_duplicates_across_csv_files_and_skips_rejected_file(
    spark, tmp_path, output_dir
):
    (tmp_path / "landing").mkdir()
    for name, fields in (
        ("a", list(INVOICE_FIELDS)),
        ("b", list(INVOICE_FIELDS)),
        ("c", reversed(INVOICE_FIELDS)),
    ):
        (tmp_path / f"landing/{name}.csv").write_text(
            f"{','.join(fields)}\n{name},Acme,tools,5,2025-03-04,,,,\n"
        )
    alert_on_duplicates(CsvLanding(spark, f"{tmp_path}/landing"), output_dir)
    assert TableStore(spark, output_dir).read("alerts").collect() == [("a", "b")]


def test_queue_is_refilled_when_rescored_invoice_drops_out(spark, land, output_dir):
    def refresh_queue(*runs):
        refresh_standing_queue(land(*runs, schema=SCORED_QUEUE), output_dir, length=2)
        return collect_column(
            TableStore(spark, output_dir).read("queue"), "invoice_id", order="rank"
        )

    assert refresh_queue(
        queue(spark, [{"anomaly_score": score} for score in (0.9, 0.8, 0.7)])
    ) == ["I000", "I001"]
    rescored_df = queue(spark, [{"anomaly_score": None, "run_date": date(2026, 2, 1)}])
    stale_df = queue(spark, [{"anomaly_score": 5.0, "run_date": date(2026, 1, 20)}])
    assert refresh_queue(rescored_df, stale_df) == ["I001", "I002"]


def test_standing_queue_matches_full_sort_when_reserve_is_exhausted(
    spark, land, output_dir, monkeypatch
):
    monkeypatch.setattr(scoring, "QUEUE_RESERVE", 2)
    rng, scores = random.Random(0), {}

    def refresh_and_check_queue(day, updates):
        scores.update(updates)
        rows = [
            {
                "invoice_id": key,
                "anomaly_score": updates[key],
                "run_date": date(2026, 3, day),
            }
            for key in updates
        ]
        refresh_standing_queue(
            land(queue(spark, rows), schema=SCORED_QUEUE), output_dir, length=3
        )
        expected = sorted(
            scores, key=lambda key: (scores[key] is None, -(scores[key] or 0), key)
        )[:3]
        actual = (
            TableStore(spark, output_dir)
            .read("queue")
            .select("rank", "invoice_id")
            .collect()
        )
        assert actual == list(enumerate(expected, 1))
        return expected

    top_ids = refresh_and_check_queue(
        1, {f"I{i}": float(rng.randrange(6)) for i in range(20)}
    )
    top_ids = refresh_and_check_queue(
        2, {top_ids[0]: None, "tied": scores[top_ids[1]], "low": -1.0}
    )
    refresh_and_check_queue(3, dict.fromkeys(top_ids, -2.0))
    refresh_and_check_queue(4, {f"high {i}": 9.0 for i in range(6)})


def test_small_queue_update_avoids_full_scan(spark, small_ranges, land, output_dir):
    first_run = generate_row_variants(
        queue(spark, [{}]), invoice_id="string(n)", anomaly_score="double(-n)"
    )
    refresh_standing_queue(land(first_run, schema=SCORED_QUEUE), output_dir, length=2)
    rescored_df = queue(
        spark,
        [{"invoice_id": "1", "anomaly_score": None, "run_date": date(2027, 1, 1)}],
    )
    stream = land(rescored_df, schema=SCORED_QUEUE)
    with recorded_work(spark) as metrics:
        refresh_standing_queue(stream, output_dir, length=2)
    assert collect_column(
        TableStore(spark, output_dir).read("queue"), "invoice_id", order="rank"
    ) == ["2", "3"]
    assert metrics.rows_read < N_STORED_ROWS / 2


def test_duplicate_alert_is_raised_once_when_invoices_are_resent(
    spark, land, output_dir
):
    original_df = batches(spark, [{"invoice_id": "b"}])
    alert_on_duplicates(land(original_df, original_df), output_dir)
    assert TableStore(spark, output_dir).read("alerts").isEmpty()

    duplicate_df = batches(spark, [{"invoice_id": "a", "issued_on": date(2025, 3, 11)}])
    with stopped_before_commit():
        alert_on_duplicates(land(duplicate_df), output_dir)
    alert_on_duplicates(
        land(original_df, duplicate_df.withColumn("amount_czk", lit(1.0))), output_dir
    )
    assert TableStore(spark, output_dir).read("alerts").collect() == [("a", "b")]


def test_detects_late_arriving_duplicates_across_month_boundaries(
    spark, land, output_dir
):
    def make_batch(**issue_dates):
        return batches(
            spark,
            [
                {"invoice_id": invoice_id, "issued_on": day}
                for invoice_id, day in issue_dates.items()
            ],
        )

    initial_df = make_batch(
        a=date(2019, 12, 25), b=date(2025, 7, 1), c=date(2025, 10, 31)
    )
    late_df = make_batch(x=date(2020, 1, 1), y=date(2025, 6, 24), z=date(2025, 11, 8))
    alert_on_duplicates(land(initial_df, make_batch(undated=None), late_df), output_dir)
    assert sorted(TableStore(spark, output_dir).read("alerts").collect()) == [
        ("a", "x"),
        ("b", "y"),
    ]


def test_refreshed_lookups_count_each_id_once_and_feed_training(
    spark, land, output_dir
):
    history = invoices(spark, [{"amount_czk": 10.0}])
    refresh_lookups(
        land(batches(spark, [{"amount_czk": 999.0}, {"amount_czk": 20.0}])),
        output_dir,
        history,
    )
    remove_batch_commit(output_dir, 0)
    refresh_lookups(
        land(batches(spark, [{}, {}, {"amount_czk": 30.0}])), output_dir, history
    )
    assert TableStore(spark, output_dir).version == 3

    features, _ = fit_features(
        invoices(spark, [{"amount_czk": 50.0}]),
        read_refreshed_lookups(spark, output_dir),
    )
    assert features.select(
        "vendor_frequency", "amount_zscore_in_category"
    ).first() == pytest.approx((3.0, 3.0))


def test_batch_rewrites_only_affected_vendor_count_ranges(
    spark, small_ranges, land, output_dir
):
    history = generate_row_variants(
        invoices(spark, [{}]), invoice_id="string(n)", vendor="'V' || n"
    )
    refresh_lookups(
        land(batches(spark, [{"invoice_id": "a", "vendor": None}])), output_dir, history
    )
    stream = land(
        batches(
            spark,
            [{"vendor": "V7"}, {"vendor": "V7"}, {"vendor": "A"}, {"invoice_id": "1"}],
        )
    )
    with recorded_work(spark) as metrics:
        refresh_lookups(stream, output_dir, history)
    counts = read_refreshed_lookups(spark, output_dir).vendor_counts.collect()
    assert sorted(counts) == sorted(
        ({f"V{n + 1}": 1 for n in range(N_STORED_ROWS)} | {"V7": 3, "A": 1}).items()
    )
    assert metrics.rows_written < 2 * RANGE_ROWS


def test_restart_with_new_checkpoint_does_not_skip_or_double_count_files(
    spark, land, output_dir, monkeypatch
):
    history = invoices(spark, [{"invoice_id": "old"}])
    refresh_lookups(land(batches(spark, [{"invoice_id": "a"}])), output_dir, history)
    monkeypatch.setattr(landing, "PROGRESS", "other_progress")
    refresh_lookups(
        land(batches(spark, [{"invoice_id": "b"}]), files_per_batch=None),
        output_dir,
        history,
    )
    assert read_refreshed_lookups(spark, output_dir).vendor_counts.collect() == [
        ("Acme", 3)
    ]
