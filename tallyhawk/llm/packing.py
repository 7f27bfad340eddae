"""Pack documents into fixed-capacity training sequences.

The whole corpus is treated as one bin-packing problem. Only the piece length histogram, at most `capacity` rows, is
collected to the driver. `bin_patterns` converts it into slots, which are joined to pieces by length and rank.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    spark_partition_id,
    struct,
)

from tallyhawk.llm.arrays import lengths_to_offsets, segment_ids, segment_positions
from tallyhawk.llm.bin_patterns import Pattern, plan_bins
from tallyhawk.llm.columns import clean_text
from tallyhawk.llm.tokens import VOCABULARY_BYTES, TextEncoder
from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.sources.scratch import materialize

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 1024,
    keep_ids: bool = False,
    slice_bytes: int = VOCABULARY_BYTES,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and assign each resulting piece to a sequence and offset.

    Only documents longer than `capacity` are split. The first piece holds the remainder and the others are full.
    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32` (checksum of the ids as little-endian 32-bit integers), `sequence_id` (contiguous from 0), `offset`
    (zero-based within the sequence, with no gaps) and, with `keep_ids`, the `ids` required by `assemble_sequences`.

    Null or empty text produces one piece containing `end_id`. Every row is packed, even with a null or duplicate
    `doc_id`. Pieces of equal length are assigned in input order. Long text is tokenized in full, in a single task.
    Other columns are ignored, and empty input produces an empty result. `slice_bytes` is passed to `TextEncoder`.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    encoder = TextEncoder(spark, tokenizer_path, slice_bytes=slice_bytes)
    pieces = materialize(
        _tokenize_and_split(documents, encoder, end_id, capacity, keep_ids)
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    # Small enough to broadcast: a few patterns per length, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = broadcast(_build_slot_table(spark, plan_bins(histogram, capacity)))

    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assigned = _rank_within_length(pieces).join(slots, join_condition)
    return assigned.select(
        *("doc_id", "piece", "start", "length", "ids_crc32"),
        expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
        *(["ids"] if keep_ids else []),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _tokenize_and_split(
    documents: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int,
    keep_ids: bool,
) -> DataFrame:
    """Tokenize and split documents, ranking pieces per task and length to avoid sorting the many full-length ones."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch, ids, text_offsets in encoder.encode(batches):
            ids = np.insert(ids, text_offsets[1:], end_id).astype("<i4", copy=False)
            sizes = np.diff(text_offsets) + 1
            n_pieces = -(-sizes // capacity)
            doc_indices = segment_ids(n_pieces)
            piece_indices = segment_positions(n_pieces)
            ends = (
                sizes[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            offsets = lengths_to_offsets(lengths)

            counts = np.bincount(lengths, minlength=capacity + 1)
            ranks = running_counts[lengths]
            ranks[np.argsort(lengths, kind="stable")] += segment_positions(counts)
            running_counts += counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                    "rank_in_task": ranks,
                    **(
                        {"ids": pa.ListArray.from_arrays(offsets, ids)}
                        if keep_ids
                        else {}
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, rank_in_task long"
    texts = repartition_if_small(documents, "doc_id").select(
        col("doc_id").cast("long"), clean_text().alias("text")
    )
    pieces = texts.mapInArrow(
        split_batches, f"{schema}, ids array<int>" if keep_ids else schema
    )
    return pieces.withColumn("task", spark_partition_id())


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add each piece's zero-based `rank` among all pieces of the same length."""
    cumulative_window = Window.partitionBy("length").orderBy("task")
    counts = pieces.groupBy("length", "task").count()
    rank_offsets = counts.select(
        "length",
        "task",
        (F.sum("count").over(cumulative_window) - col("count")).alias("earlier"),
    )
    joined = join_lookup(
        pieces, rank_offsets, ["length", "task"], "inner", row_id="rank_in_task"
    )
    return joined.withColumn("rank", col("earlier") + col("rank_in_task"))


def _build_slot_table(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Build one row per run in each pattern, with the rank range of the pieces assigned to it."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            end_rank = next_rank[length] + n_pieces * pattern.repeats
            slots.append(
                (length, next_rank[length], end_rank, sequence_id, n_pieces, offset)
            )
            next_rank[length] = end_rank
            offset += length * n_pieces
        sequence_id += pattern.repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))
