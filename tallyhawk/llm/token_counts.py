"""Token counts per document from flat token files that have no index, only an end-of-document id."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, posexplode

from tallyhawk.llm.task_files import open_for_reading
from tallyhawk.operators.ordering import (
    add_running_aggregates,
    running_max,
    running_sum,
)
from tallyhawk.operators.slicing import plan_slices
from tallyhawk.sources.scratch import materialize

_BLOCK_KEYS = ["file", "block_start"]
_SCAN_SCHEMA = "file string, block_start long, ends array<long>, n_ends long, last_end long, file_tokens long"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = 2**23,
) -> DataFrame:
    """Count tokens per document in the files at a path or glob, which contain only ids of the NumPy type `dtype`.

    Files are split into blocks of `block_tokens`, each scanned independently for `separator`. A prefix scan over the
    block summaries then numbers the documents and finds the start of each block's first document, which may be many
    blocks earlier. Every byte is read once and no tokens are shuffled.

    Returns one row per document: `file`, `document` (zero-based index in the file), `start` (token offset in the
    file), `n_tokens` (excluding the separator) and `is_terminated`.

    Consecutive separators produce an empty document. Tokens after a file's last separator form an unterminated
    document. Documents can span any number of blocks but never span files. Trailing bytes that do not form a whole
    token are ignored. An empty file or directory produces no rows.
    """
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"no token of type {dtype} can be {separator}")
    scanned = materialize(
        _scan_blocks(
            _blocks(spark, path, dtype, block_tokens), separator, dtype, block_tokens
        )
    )
    with_offsets = scanned.join(
        _compute_block_offsets(scanned, block_tokens), _BLOCK_KEYS, "left"
    )
    starts = "concat(array(coalesce(earlier_end + 1, 0)), transform(ends, e -> e + 1))"
    spans = expr(
        f"zip_with(slice({starts}, 1, size(ends)), ends, (start, stop) -> struct(start, stop))"
    )
    documents = with_offsets.select(
        "file", "file_tokens", "n_earlier", posexplode(spans).alias("place", "span")
    )
    return documents.selectExpr(
        "file",
        "coalesce(n_earlier, 0) + place AS document",
        "span.start",
        "span.stop - span.start AS n_tokens",
        "span.stop < file_tokens AS is_terminated",
    )


def _blocks(spark: SparkSession, path: str, dtype: str, block_tokens: int) -> DataFrame:
    """Return one row per block, with about `block_tokens` tokens per partition. Reads only the file listing."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.selectExpr(
        "path AS file", f"length DIV {np.dtype(dtype).itemsize} AS file_tokens"
    )
    n_tokens = files.agg(F.sum("file_tokens")).first()[0] or 0
    starts = explode(expr(f"sequence(0L, file_tokens - 1, {block_tokens}L)"))
    blocks = files.filter("file_tokens > 0").withColumn("block_start", starts)
    return blocks.repartition(max(math.ceil(n_tokens / block_tokens), 1), *_BLOCK_KEYS)


def _scan_blocks(
    blocks: DataFrame, separator: int, dtype: str, block_tokens: int
) -> DataFrame:
    """Find the document end offsets in each block. Without a trailing separator, the last document ends at EOF."""
    bytes_per_token = np.dtype(dtype).itemsize

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            start = block["block_start"]
            file_tokens = block["file_tokens"]
            n_tokens = min(block_tokens, file_tokens - start)
            with open_for_reading(block["file"]) as file:
                tokens = np.frombuffer(
                    file.read_at(n_tokens * bytes_per_token, start * bytes_per_token),
                    dtype,
                    n_tokens,
                )
            ends = start + np.flatnonzero(tokens == separator)
            if start + n_tokens == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            result = {
                "ends": ends,
                "n_ends": len(ends),
                "last_end": ends.max(initial=-1),
                "file_tokens": file_tokens,
            }
            yield pa.RecordBatch.from_pylist(
                [{"file": block["file"], "block_start": start, **result}]
            )

    return blocks.mapInArrow(scan_partition, _SCAN_SCHEMA)


def _compute_block_offsets(scanned: DataFrame, block_tokens: int) -> DataFrame:
    """For each block after a file's first, compute the count and last end offset of documents ending before it."""
    summaries = scanned.select(*_BLOCK_KEYS, "n_ends", "last_end")
    aggregates = {
        "n_earlier": running_sum("n_ends"),
        "earlier_end": running_max("last_end"),
    }
    totals = add_running_aggregates(
        summaries, plan_slices(summaries, ["file"], ["block_start"]), aggregates
    )
    return totals.select(
        "file", (col("block_start") + block_tokens).alias("block_start"), *aggregates
    )
