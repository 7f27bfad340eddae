"""Deterministic WARC archives, byte-identical regardless of input partitioning or task retries.

    <path>/part-<shard>-<number>-<checksum>.warc.gz    one gzip member per record, sorted by URL and id
    <path>/manifest/                                   JSON Lines file listing, committed last by a rename

Files have a hidden temporary name until complete. Readers use the manifest, so they never see a partial archive.
"""

import gzip
import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhawk.functions.draws import SeededRandom
from tallyhawk.llm.task_files import AtomicOutputFile, open_for_reading
from tallyhawk.llm.warc_records import (
    Capture,
    page_record_to_row,
    digest,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.slicing import (
    MAX_SLICES,
    SAMPLES_PER_SLICE,
    SLICE,
    Slicing,
    plan_slices_from_sample,
)
from tallyhawk.sources.files import Folder
from tallyhawk.sources.scratch import materialize

MANIFEST = "manifest"
EPOCH = datetime.fromtimestamp(0, UTC)
# By default, each of n shards holds n times this many bytes, so shard count and size both grow with the archive.
SHARD_SAMPLE_UNIT_BYTES = 256 * 2**10
RECORDS_PER_BATCH = 256

_HEADER_BYTES = 512
_SORT_COLUMNS = ("url", "page_id", "payload_hash")
_MANIFEST_SCHEMA = "file string, shard long, n_records long, n_bytes long, sha256 string, first_url string, last_url string"
_PAGES_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "file string"
)


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 10**9,
    n_shards: int | None = None,
    captured_at: datetime = EPOCH,
) -> DataFrame:
    """Write a WARC record for each row (`page_id`, `url`, `html`) and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest id gets a response record and the rest get
    revisit records. Up to `n_shards` tasks each write one sort key range, rolling over to a new file before exceeding
    `max_file_bytes`. Only a single-record file can be larger. Payloads are shuffled once.

    A null `html` becomes an empty payload, and a null or empty `url` becomes "about:blank". Null ids are omitted from
    the header and rank last when choosing the response. Duplicate rows each get a record. Pages are never split across
    records, regardless of size. No other columns are read, and empty input produces an empty manifest.
    Raises `FileExistsError` if the path contains a complete archive; a partial archive is completed.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{path} already holds an archive")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    records = pages.select(
        coalesce(make_valid_utf8("url"), lit("")).alias("url"),
        col("page_id").cast("long"),
        xxhash64(payload).alias("payload_hash"),
        payload.alias("payload"),
    )
    index = materialize(
        records.selectExpr(
            *_SORT_COLUMNS,
            "unhex(sha2(payload, 256)) AS sha",
            "length(payload) AS size",
        )
    )
    slicing = _compute_shard_ranges(index, n_shards)
    rows = slicing.assign(
        records.unionByName(
            _build_revisit_references(index, min_revisit_bytes),
            allowMissingColumns=True,
        )
    )
    shards = rows.repartitionById(len(slicing.cuts) + 1, SLICE)
    sorted_shards = shards.sortWithinPartitions(
        SLICE, *_SORT_COLUMNS, col("payload").isNotNull()
    )
    folder_uri = folder.uri
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(SLICE)
        ):
            manifest_entries = _write_files(
                _iter_gzip_members(shard_rows, date),
                folder_uri,
                shard,
                max_file_bytes,
                date,
            )
            yield pa.RecordBatch.from_pylist(list(manifest_entries))

    with folder.staging() as staging_dir:
        sorted_shards.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.json(
            folder.child(f"{staging_dir}/{MANIFEST}")
        )
        folder.rename(f"{staging_dir}/{MANIFEST}", MANIFEST)
    return read_manifest(pages.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete archive's manifest: each `file` with its `shard`, `n_records`, `n_bytes`, `sha256` and URL range."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(Folder(spark, path).child(MANIFEST))


def read_archive(
    spark: SparkSession, path: str, *, with_payloads: bool = True
) -> DataFrame:
    """Read the page records of a complete archive, validating them against their digests and the manifest.

    The columns are `page_id`, `url` (escaped), `record_type`, `refers_to` (a revisit's original id), `payload_bytes`
    and `payload_digest` (both of the full payload), `file` and, if `with_payloads` is set, `payload` (null for revisits).
    """
    folder_uri = Folder(spark, path).uri
    manifest = read_manifest(spark, path)
    schema = StructType.fromDDL(
        f"{_PAGES_SCHEMA}, payload binary" if with_payloads else _PAGES_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            for rows in batched(
                _read_file(folder_uri, entry["file"], entry["n_records"]),
                RECORDS_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    last_shard = manifest.agg(F.max("shard")).first()[0] or 0
    return manifest.repartitionById(
        last_shard + 1, col("shard").cast("int")
    ).mapInArrow(read_partition, schema)


def _compute_shard_ranges(index: DataFrame, n_shards: int | None) -> Slicing:
    """Compute key ranges of roughly equal byte size. Sampling is hash-based, so they depend only on the pages."""
    weight = col("size") + _HEADER_BYTES
    n_bytes = index.agg(F.sum(weight)).first()[0] or 1
    n_shards = min(
        n_shards or math.ceil(math.sqrt(n_bytes / SHARD_SAMPLE_UNIT_BYTES)), MAX_SLICES
    )
    is_sampled = SeededRandom(0, _SORT_COLUMNS).uniform("range") < weight * (
        n_shards * SAMPLES_PER_SLICE / n_bytes
    )
    return plan_slices_from_sample(
        index.where(is_sampled).select(*_SORT_COLUMNS).distinct(),
        [],
        _SORT_COLUMNS,
        n_shards,
    )


def _build_revisit_references(index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build a reference to the original capture for each record with a duplicated payload.

    Each reference row sorts directly before its record, which avoids shuffling the payloads for a join.
    """
    original = F.min(struct(isnull("page_id"), "page_id", "url"))
    originals = index.where(col("size") >= min_revisit_bytes).groupBy("sha")
    originals = originals.agg(
        original.alias("original"), count("*").alias("n_copies")
    ).where("n_copies > 1")
    references = join_lookup(index, originals, ["sha"], "inner", row_id="page_id")
    return references.selectExpr(
        *_SORT_COLUMNS,
        "original.page_id AS original_id",
        "original.url AS original_url",
    )


def _iter_gzip_members(
    rows: Iterable[dict[str, Any]], date: str
) -> Iterator[tuple[str, bytes]]:
    """Yield the URL and compressed bytes of each record."""
    for (url, page_id, _), group in groupby(rows, itemgetter(*_SORT_COLUMNS)):
        original, occurrence = None, 0
        for row in group:
            if row["payload"] is None:
                original = Capture(row["original_id"], row["original_url"])
            else:
                capture = Capture(page_id, url, occurrence)
                yield url, _gzip(
                    build_page_record(
                        capture, row["payload"], original or capture, date
                    )
                )
                occurrence += 1


def _write_files(
    members: Iterator[tuple[str, bytes]],
    folder_uri: str,
    shard: int,
    max_file_bytes: int,
    date: str,
) -> Iterator[dict[str, Any]]:
    """Write a shard's files and yield their manifest entries. Names include the checksum, so retries are idempotent."""
    file_index, (url, member) = 0, next(members)
    while member:
        warcinfo = _gzip(build_warcinfo_record(digest(member), date))
        file = AtomicOutputFile(folder_uri)
        checksum = hashlib.sha256(warcinfo)
        first_url = url
        n_records = 0
        file.write(warcinfo)
        while member and (n_records == 0 or file.size + len(member) <= max_file_bytes):
            file.write(member)
            checksum.update(member)
            n_records, last_url = n_records + 1, url
            url, member = next(members, (None, None))
        name = f"part-{shard:05d}-{file_index:05d}-{checksum.hexdigest()[:16]}.warc.gz"
        file.publish(name)
        file_stats = {
            "n_records": n_records,
            "n_bytes": file.size,
            "sha256": checksum.hexdigest(),
        }
        yield {
            "file": name,
            "shard": shard,
            **file_stats,
            "first_url": first_url,
            "last_url": last_url,
        }
        file_index += 1


def _read_file(folder_uri: str, name: str, n_records: int) -> Iterator[dict[str, Any]]:
    with open_for_reading(f"{folder_uri}/{name}") as file, gzip.open(file) as stream:
        for headers, block in read_records(stream):
            if headers["WARC-Type"] != "warcinfo":
                n_records -= 1
                yield {**page_record_to_row(headers, block), "file": name}
    if n_records:
        raise ValueError(f"{name} does not have the records that the manifest lists")


def _gzip(record: bytes) -> bytes:
    """Compress a record into a single gzip member with no filename or timestamp in its header."""
    return zlib.compress(record, wbits=16 + zlib.MAX_WBITS)
