"""Stupid-backoff scoring (Brants et al., "Large language models in machine translation", 2007) implemented as a join.

1. Documents are hash-partitioned into shards. Each shard extracts its n-grams and pre-aggregates their counts.
2. The n-grams are partitioned by order and hash. Each partition aggregates them into its slice of that order's count
   table, and joins the counts back to the n-grams.
3. The joined rows are shuffled back to their shard, which applies backoff per word and sums the scores per document.

Count tables are never pruned, broadcast or collected, and pre-aggregation limits a hot n-gram to one row per shard.

`count_ngrams` and `score_by_counts` run step 2 as a Spark aggregation and a Spark join, so the tables can be stored
and reused across batches. `score_documents` counts and scores in one call without storing a table. In both cases, the
n-grams shuffled between a shard and a partition are packed in columnar form, at six or seven bytes each.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    xxhash64,
)

from tallyhawk.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)
from tallyhawk.llm.columns import clean_text, map_texts, text_slices
from tallyhawk.llm.words import split_words
from tallyhawk.operators.sizing import repartition_if_small

# An n-gram is keyed by its partition and this many bytes of its hash. About one in 10^8 n-grams collides with another.
KEY_BYTES = 6
# Shards are processed in document chunks with this many bytes of text, to keep intermediate arrays small.
CHUNK_BYTES = 2 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LARGE_COUNT = 255
_NGRAMS_SCHEMA = "n int, part int, ngrams binary, counts binary"
_COUNTS_SCHEMA = (
    "shard int, n int, part int, small_counts binary, large_counts array<long>"
)
_LOOKUP_SCHEMA = "shard int, n int, part int, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, n_top_order long, log10_score double"


class _DocumentChunk(NamedTuple):
    """The ids, word counts and word hashes of consecutive documents in a shard."""

    doc_ids: pa.ChunkedArray | None
    lengths: np.ndarray
    words: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's end position and hash. The 0-gram ends at every word, so its count is the corpus size."""
        hashes = np.zeros_like(self.words)
        for _ in range(n):
            hashes = np.roll(hashes, 1) * _HASH_MULTIPLIER + self.words
        ends = np.flatnonzero(segment_positions(self.lengths) >= n - 1)
        return ends, hashes[ends]


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Score each document (`doc_id`, `text`) against the n-gram counts of a corpus's entire `text` column.

    Without a `corpus`, scoring is leave-one-out: each row is scored against all other rows, since including its own
    counts would make every n-gram match.

    Words are split on ASCII whitespace, and A-Z is lowercased. A word's score is the count of the longest matching
    n-gram ending at that word, divided by the count of its context and multiplied by `backoff` for each backoff step.
    The first words of a text start at the highest order their context allows. An out-of-vocabulary word counts as
    `backoff` occurrences.

    Returns `doc_id`, `n_words`, `n_top_order` (words whose highest-order n-gram matches), `log10_score` (summed over
    the words) and `perplexity`. There is one output row per input row, even for null or duplicate ids, and duplicate
    rows contribute to each other's counts. Null or blank text has score 0 and null perplexity, and long text is not
    truncated. Other columns are ignored, and empty input produces an empty result.
    """
    _validate_settings(order, backoff)
    leave_one_out = corpus is None
    shards, n_parts = _shard_documents(documents, shard_bytes)
    if leave_one_out:
        ngrams = _emit_shard_ngrams(
            shards, order, n_parts, is_counted=True, is_scored=True
        )
    else:
        corpus_shards, n_corpus_parts = _shard_documents(
            corpus.withColumn("doc_id", spark_partition_id()), shard_bytes
        )
        n_parts += n_corpus_parts
        corpus_ngrams = _emit_shard_ngrams(
            corpus_shards, order, n_parts, is_counted=True, is_scored=False
        )
        ngrams = corpus_ngrams.union(
            _emit_shard_ngrams(shards, order, n_parts, is_counted=False, is_scored=True)
        )
    joined = ngrams.groupBy("n", "part").applyInArrow(_count_and_join, _COUNTS_SCHEMA)

    def score_shard(shard: pa.Table, counts: pa.Table) -> pa.Table:
        chunks = _runs(shard)
        tables = [
            _corpus_counts(chunks, n, counts, leave_one_out) for n in range(order + 1)
        ]
        return pa.concat_tables(
            _sum_per_document(chunk, tables, backoff, leave_one_out) for chunk in chunks
        )

    return _score_shards(shards, joined, score_shard)


def count_ngrams(
    corpus: DataFrame, *, order: int = 3, shard_bytes: int = 16 * 2**20
) -> DataFrame:
    """Build n-gram count tables from a corpus's `text`, for each `n` from 0 to `order`.

    The 64-bit hashes are range-partitioned into `n_parts` partitions, one per `shard_bytes` of text. Each row holds
    the compressed `ngrams` and `counts` of one `part`. Rare n-grams are not pruned.
    """
    n_parts = _n_shards(corpus, shard_bytes)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _iter_shards(batches, shard_bytes):
            yield from _ngram_rows(chunks, order, n_parts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            keys, counts = _read_ngrams(
                pa.RecordBatch.from_struct_array(row["sent"].flatten())
            )
            sort_indices = np.argsort(keys)
            keys, starts = np.unique(keys[sort_indices], return_index=True)
            yield _partition_ngrams(
                row["n"][0].as_py(),
                keys,
                np.add.reduceat(counts[sort_indices], starts),
                n_parts,
            )

    partials = (
        repartition_if_small(corpus, "text")
        .select(clean_text().alias("text"))
        .mapInArrow(emit_partial_counts, _NGRAMS_SCHEMA)
    )
    tables = _collect_by_key(partials, ["n", "part"], n_parts).mapInArrow(
        merge_counts, _NGRAMS_SCHEMA
    )
    return tables.withColumn("n_parts", lit(n_parts))


def score_by_counts(
    documents: DataFrame,
    counts: DataFrame,
    *,
    are_counted: bool = False,
    order: int = 3,
    backoff: float = 0.4,
    shard_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Score documents like `score_documents`, using stored tables from one `count_ngrams` call of at least this order.

    Set `are_counted` if the tables include the documents themselves, to exclude each document's own counts.
    """
    _validate_settings(order, backoff)
    shards, n_shards = _shard_documents(documents, shard_bytes)
    (n_parts,) = counts.select("n_parts").first() or (1,)

    def extract_ngrams(shard: pa.Table) -> pa.Table:
        ngrams = pa.Table.from_batches(
            _ngram_rows(_runs(shard), order, n_parts)
        ).drop_columns("counts")
        return ngrams.append_column("shard", pa.repeat(shard["shard"][0], len(ngrams)))

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            keys, totals = _read_ngrams(row)
            yield _partition_ngrams(
                row["n"][0].as_py(), keys[totals > 1], totals[totals > 1], n_parts
            )

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_lookup_counts(row, int(are_counted)) for row in _iter_rows(batches))

    def score_shard(shard: pa.Table, shard_counts: pa.Table) -> pa.Table:
        chunks, tables = _runs(shard), []
        for n in range(order + 1):
            totals = shard_counts.filter(pc.equal(shard_counts["n"], n)).sort_by(
                "part"
            )["counts"]
            tables.append((_count_shard_ngrams(chunks, n)[0], _read_counts(totals)))
        return pa.concat_tables(
            _sum_per_document(chunk, tables, backoff, are_counted) for chunk in chunks
        )

    # Most n-grams are singletons. If the tables include the documents, drop them before the join and default to 1.
    lookup = (
        counts.mapInArrow(drop_singletons, _NGRAMS_SCHEMA)
        if are_counted
        else counts.drop("n_parts")
    )
    # Salt the join key with `turn` so that a batch much larger than the corpus does not overload a partition.
    n_salts = math.ceil(n_shards / n_parts)
    join_keys = ["n", "part", "turn"]
    lookup = lookup.withColumn("turn", explode(sequence(lit(0), lit(n_salts - 1))))
    ngrams = shards.groupBy("shard").applyInArrow(
        extract_ngrams, "n int, part int, ngrams binary, shard int"
    )
    requests = _collect_by_key(
        ngrams.withColumn("turn", col("shard") % n_salts), join_keys, n_parts * n_salts
    )
    joined = requests.join(lookup.hint("merge"), join_keys, "left").mapInArrow(
        look_up_counts, _LOOKUP_SCHEMA
    )
    return _score_shards(shards, joined, score_shard)


def _validate_settings(order: int, backoff: float) -> None:
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )


def _score_shards(
    shards: DataFrame,
    joined: DataFrame,
    score_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    scores = (
        shards.groupBy("shard")
        .cogroup(joined.groupBy("shard"))
        .applyInArrow(score_fn, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity", F.pow(lit(10.0), -try_divide("log10_score", "n_words"))
    )


def _collect_by_key(df: DataFrame, keys: Sequence[str], n_partitions: int) -> DataFrame:
    """Group by `keys` and collect the remaining columns into `sent`, an array of structs."""
    collected = collect_list(struct(*(name for name in df.columns if name not in keys)))
    return (
        df.repartition(n_partitions, *keys).groupBy(*keys).agg(collected.alias("sent"))
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[_DocumentChunk]]:
    """Group texts into shards in input order. Counts do not depend on shard assignment, so no shuffle is needed."""
    chunks, n_bytes = [], 0
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in text_slices(batch["text"], CHUNK_BYTES)
    ):
        if chunks and n_bytes + texts.nbytes > shard_bytes:
            yield chunks
            chunks, n_bytes = [], 0
        chunks.append(_DocumentChunk(None, *_hash_words(texts)))
        n_bytes += texts.nbytes
    if chunks:
        yield chunks


def _ngram_rows(
    chunks: Sequence[_DocumentChunk], order: int, n_parts: int
) -> Iterator[pa.RecordBatch]:
    return (
        _partition_ngrams(n, *_count_shard_ngrams(chunks, n), n_parts)
        for n in range(order + 1)
    )


def _partition_ngrams(
    n: int, keys: np.ndarray, counts: np.ndarray, n_parts: int
) -> pa.RecordBatch:
    """Partition sorted n-grams into one row per hash range. Hashes are delta-encoded to save space."""
    parts, starts = np.unique((keys >> 32) * n_parts >> 32, return_index=True)
    deltas = (
        np.diff(part_keys, prepend=np.uint64(0))
        for part_keys in np.split(keys, starts)[1:]
    )
    columns = {
        "ngrams": _compress_arrays(deltas),
        "counts": _compress_arrays(np.split(counts, starts)[1:]),
    }
    return pa.record_batch(
        {
            "n": np.full(len(parts), n, np.int32),
            "part": parts.astype(np.int32),
            **columns,
        }
    )


def _read_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode and concatenate the hashes and counts in rows produced by `_partition_ngrams`."""
    keys = np.concatenate(
        [np.zeros(0, np.uint64), *map(np.cumsum, _decompress_arrays(batch["ngrams"]))]
    )
    return keys, _read_counts(batch["counts"])


def _read_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *_decompress_arrays(column)]).view(
        np.int64
    )


def _lookup_counts(part: pa.RecordBatch, default_count: int) -> pa.RecordBatch:
    """Look up each shard's n-grams (`sent`) in one count table partition, and return the counts in request order."""
    (keys, totals), requests = _read_ngrams(part), part["sent"].flatten()
    # Append the maximum hash as a sentinel so that `searchsorted` always returns a valid index.
    keys, totals = np.append(keys, np.uint64(2**64 - 1)), np.append(
        totals, default_count
    )

    def get_counts(query_keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(keys, query_keys)
        return np.where(keys[indices] == query_keys, totals[indices], default_count)

    counts = _compress_arrays(
        get_counts(np.cumsum(deltas))
        for deltas in _decompress_arrays(requests.field("ngrams"))
    )
    partition_columns = {
        name: pa.repeat(part[name][0], len(requests)) for name in ("n", "part")
    }
    return pa.record_batch(
        {"shard": requests.field("shard"), **partition_columns, "counts": counts}
    )


def _compress_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Compress each integer array into one binary value, split into byte planes because most high bytes are 0."""
    compressor = zstandard.ZstdCompressor(level=1)
    values = []
    for numbers in arrays:
        width = int(numbers.max()).bit_length() // 8 + 1
        byte_planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
        stream = compressor.compressobj(byte_planes.size)
        buffers = [bytes([len(byte_planes)])]
        for plane in byte_planes:
            buffers += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        values.append(b"".join([*buffers, stream.flush()]))
    return pa.array(values, pa.binary())


def _decompress_arrays(values: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for value in values.drop_null().to_pylist():
        byte_planes = np.frombuffer(
            decompressor.decompress(value[1:]), np.uint8
        ).reshape(value[0], -1)
        numbers = np.zeros((byte_planes.shape[1], 8), np.uint8)
        numbers[:, : len(byte_planes)] = byte_planes.T
        yield numbers.view("<u8").ravel()


def _n_shards(documents: DataFrame, shard_bytes: int) -> int:
    n_bytes = (
        documents.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0]
        or 0
    )
    return max(
        math.ceil(n_bytes / shard_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )


def _shard_documents(documents: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Compress texts and shard them deterministically, so that steps 1 and 3 and any retries see the same shards."""

    def compress(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist()
            ),
            pa.binary(),
        )

    n_shards = _n_shards(documents, shard_bytes)
    shard = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int").alias("shard")
    compressed = documents.select(
        shard, col("doc_id").cast("long"), map_texts(compress, "binary").alias("text")
    )
    return compressed.repartition(n_shards, "shard"), n_shards


def _emit_shard_ngrams(
    shards: DataFrame, order: int, n_parts: int, *, is_counted: bool, is_scored: bool
) -> DataFrame:
    """Step 1: emit each shard's distinct n-grams and their counts, grouped by order and partition."""

    def extract_ngrams(shard: pa.Table) -> pa.Table:
        chunks, tables = _runs(shard), []
        for n in range(order + 1):
            keys, counts = _count_shard_ngrams(chunks, n)
            parts, sizes = np.unique((keys >> 32) * n_parts >> 32, return_counts=True)
            offsets = lengths_to_offsets(sizes)
            truncated_keys = (
                keys.astype("<u8", copy=False)
                .view(np.uint8)
                .reshape(-1, 8)[:, :KEY_BYTES]
            )
            columns = {
                "shard": pa.repeat(shard["shard"][0], len(parts)),
                "n": np.full(len(parts), n, np.int32),
                "part": parts.astype(np.int32),
                **_pack_counts(counts, offsets),
                "keys": unflatten_bytes(
                    truncated_keys.ravel(), offsets * KEY_BYTES, pa.binary()
                ),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    ngrams = shards.groupBy("shard").applyInArrow(
        extract_ngrams, f"{_COUNTS_SCHEMA}, keys binary"
    )
    return ngrams.withColumns(
        {"is_counted": lit(is_counted), "is_scored": lit(is_scored)}
    )


def _count_and_join(partition: pa.Table) -> pa.Table:
    """Step 2: return corpus counts for each scored shard's n-grams, in input order, excluding the shard's own counts.

    The aggregation and the merge join share a single sort.
    """
    sizes = pc.binary_length(partition["small_counts"]).to_numpy()
    truncated_keys = flatten_bytes(partition["keys"].combine_chunks())[0].reshape(
        -1, KEY_BYTES
    )
    keys = np.pad(truncated_keys, [(0, 0), (0, 8 - KEY_BYTES)]).view("<i8").ravel()
    counts = _unpack_counts(partition) * np.repeat(
        partition["is_counted"].to_numpy(), sizes
    )

    sort_indices = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[sort_indices], prepend=-1))
    count_table = np.add.reduceat(counts[sort_indices], group_starts)
    totals = np.empty_like(counts)
    totals[sort_indices] = np.repeat(
        count_table, np.diff(group_starts, append=len(keys))
    )

    other_shard_counts = _pack_counts(totals - counts, lengths_to_offsets(sizes))
    joined = pa.table(
        {
            **{name: partition[name] for name in ("shard", "n", "part")},
            **other_shard_counts,
        }
    )
    return joined.filter(partition["is_scored"])


def _corpus_counts(
    chunks: Sequence[_DocumentChunk], n: int, joined: pa.Table, is_counted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted n-grams and their corpus-wide counts.

    Partitions are hash ranges, so sorting by partition aligns the joined counts with the n-grams.
    """
    keys, local_counts = _count_shard_ngrams(chunks, n)
    return (
        keys,
        _unpack_counts(joined.filter(pc.equal(joined["n"], n)).sort_by("part"))
        + local_counts * is_counted,
    )


def _sum_per_document(
    chunk: _DocumentChunk,
    tables: Sequence[tuple[np.ndarray, np.ndarray]],
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    """Step 3: sum word scores per document. Each higher order replaces a word's score on a match, or discounts it."""
    doc_indices = segment_ids(chunk.lengths)
    scores = np.zeros(len(chunk.words))
    for n, (keys, totals) in enumerate(tables):
        ends, hashes = chunk.ngrams(n)
        unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
        counts = totals[np.searchsorted(keys, unique_hashes)][hash_indices]
        if leave_one_out:
            _, pair_indices, doc_counts = np.unique(
                doc_indices[ends] << 32 | hash_indices,
                return_inverse=True,
                return_counts=True,
            )
            counts -= doc_counts[pair_indices]
        matched_ends = ends[counts > 0]
        if n == 0:
            context_counts = np.maximum(counts, 1)
            scores -= np.log10(context_counts)
        else:
            scores[ends] += math.log10(backoff)
            scores[matched_ends] = np.log10(
                counts[counts > 0] / context_counts[matched_ends]
            )
            context_counts[ends] = counts
            context_counts = np.roll(context_counts, 1)
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_words": chunk.lengths,
            "n_top_order": np.bincount(
                doc_indices[matched_ends], minlength=len(chunk.lengths)
            ),
            "log10_score": np.bincount(doc_indices, scores, len(chunk.lengths)).astype(
                float
            ),
        }
    )


def _runs(shard: pa.Table) -> list[_DocumentChunk]:
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, shard["text"].to_pylist()),
        pa.binary(),
    )
    return [
        _DocumentChunk(shard["doc_id"][rows], *_hash_words(texts[rows]))
        for rows in text_slices(texts, CHUNK_BYTES)
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    codes, vocabulary = words.encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return words.per_text, hashes[codes]


def _count_shard_ngrams(
    chunks: Sequence[_DocumentChunk], n: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.concatenate([chunk.ngrams(n)[1] for chunk in chunks]), return_counts=True
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack each count into one byte, with an overflow list for the few that do not fit."""
    overflow_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "small_counts": unflatten_bytes(
            np.minimum(counts, _LARGE_COUNT).astype(np.uint8), offsets, pa.binary()
        ),
        "large_counts": pa.ListArray.from_arrays(
            np.searchsorted(overflow_indices, offsets), counts[overflow_indices]
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = flatten_bytes(table["small_counts"].combine_chunks())[0].astype(np.int64)
    counts[counts == _LARGE_COUNT] = pc.list_flatten(table["large_counts"]).to_numpy()
    return counts
