"""Test that WARC archives round-trip, are deterministic, and are published atomically."""

import base64
import gzip
import hashlib
import io
import re
from unittest import mock

import pytest

from tallyhawk.llm.warc import read_archive, write_archive
from tallyhawk.llm.warc_records import Capture, build_page_record, read_records
from tallyhawk.sources.files import Folder
from tests.llm.support import sort_rows, make_synthetic_text, collect_sorted_tuples

SMALL_FILE_OPTIONS = {"max_file_bytes": 6000, "n_shards": 4}
# Synthetic pages, a third of which share a payload. Some URLs and payloads mimic WARC record headers.
PAGES = [
    (i, f"http://example.org/{i * 37 % 90}", make_synthetic_text(i if i % 3 else 0, 40))
    for i in range(5, 95)
] + [
    (100, None, None),
    (101, "", ""),
    (102, "http://example.org/é x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    (103, "http://example.org/long", make_synthetic_text("long", 50_000)),
    (104, "http://example.org/twice", "same row"),
    (104, "http://example.org/twice", "same row"),
    (None, "http://example.org/0", "same row"),
]


def pages(spark, rows):
    schema = "page_id long, url string, html string, payload string"
    return spark.createDataFrame([(*row, "clash") for row in rows], schema)


def read_archive_bytes(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.mark.parametrize("min_revisit_bytes", [0, 9])
def test_round_trip(spark, as_if_huge, tmp_path, min_revisit_bytes):
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        expected.append(
            metadata
            + (
                ("revisit", first_id_by_payload[payload], None)
                if is_revisit
                else ("response", None, payload)
            )
        )
        first_id_by_payload.setdefault(payload, page_id)

    write_archive(
        pages(spark, PAGES),
        str(tmp_path / "a b%20"),
        min_revisit_bytes=min_revisit_bytes,
        **SMALL_FILE_OPTIONS,
    )
    actual_df = read_archive(spark, str(tmp_path / "a b%20"))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_tuples(actual_df, *columns) == sort_rows(expected)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, tmp_path):
    manifest = sorted(
        write_archive(
            pages(spark, PAGES), str(tmp_path), **SMALL_FILE_OPTIONS
        ).collect()
    )
    files = read_archive_bytes(tmp_path)
    assert [(row.file, row.n_bytes, row.sha256) for row in manifest] == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert len(files) > len({row.shard for row in manifest}) > 1
    assert all(row.n_bytes <= 6000 or row.n_records == 1 for row in manifest)
    url_bounds = [url for row in manifest for url in (row.first_url, row.last_url)]
    assert url_bounds == sorted(url_bounds)

    headers = [
        fields
        for content in files.values()
        for fields, _ in read_records(io.BytesIO(gzip.decompress(content)))
    ]
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in headers}
    assert len(headers_by_id) == len(PAGES) + len(files)
    for revisit in (fields for fields in headers if fields["WARC-Type"] == "revisit"):
        original = headers_by_id[revisit["WARC-Refers-To"]]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_interrupted_write_is_not_published_and_retry_is_byte_identical(
    spark, tmp_path
):
    interrupted_dir = tmp_path / "stopped"
    baseline_dir = tmp_path / "straight"
    with mock.patch.object(
        Folder, "rename", side_effect=OSError("stopped on purpose")
    ), pytest.raises(OSError):
        write_archive(pages(spark, PAGES), str(interrupted_dir), **SMALL_FILE_OPTIONS)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(interrupted_dir))

    write_archive(pages(spark, PAGES), str(interrupted_dir), **SMALL_FILE_OPTIONS)
    write_archive(
        pages(spark, PAGES[::-1]).repartition(3),
        str(baseline_dir),
        **SMALL_FILE_OPTIONS,
    )
    assert read_archive_bytes(interrupted_dir) == read_archive_bytes(
        baseline_dir
    ) and not list(baseline_dir.glob(".draft*"))
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), str(baseline_dir))


def test_empty_archive_round_trip(spark, tmp_path):
    assert write_archive(pages(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "damage",
    [lambda record: record[:-9], lambda record: re.sub(b"hello", b"jello", record)],
)
def test_rejects_corrupt_record(damage):
    capture = Capture(1, "http://example.org/")
    with pytest.raises(ValueError, match="damaged"):
        list(
            read_records(
                io.BytesIO(
                    damage(
                        build_page_record(
                            capture, b"hello there", capture, "2020-01-01T00:00:00Z"
                        )
                    )
                )
            )
        )
