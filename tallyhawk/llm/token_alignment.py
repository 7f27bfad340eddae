"""Token alignment between two tokenizers on the same texts, for transferring labels or logits between them.

Documents are deduplicated by a shuffle on their full text, so each distinct text is tokenised and aligned only once.
Its links are materialized, weighted by its number of copies, and scored against corpus-wide pair counts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, inline, sha2

from tallyhawk.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)
from tallyhawk.llm.columns import clean_text, text_slices
from tallyhawk.llm.spelled_tokens import TokenizerAdapter, TokenCodec
from tallyhawk.operators.joins import join_lookup
from tallyhawk.sources.scratch import materialize

# Repeated words are tokenised once per batch of this size. Alignment uses much smaller batches to save memory.
TOKENIZE_BATCH_BYTES = 2 * 2**20
ALIGN_BATCH_BYTES = 2**18
# If a group exceeds this many tokens (e.g. a long run of one character), duplicate tokens are aggregated before linking.
LONG_GROUP_THRESHOLD = 32
# At most this many of the most frequent id pairs are broadcast. The remaining pairs use a shuffle join.
MAX_BROADCAST_PAIRS = 2**20

_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED_SCHEMA = """digest string, copies long, n_a long, n_b long, n_groups long, n_links long, n_pairs long, groups string,
    links array<struct<a: int, b: int, n: long>>"""


@dataclass(frozen=True)
class TokenAlignment:
    """The materialized token alignment of a corpus.

    `texts` has one row per distinct text that has tokens, with its `digest`, `copies`, size columns, `details` and
    `links` (each id pair `a`, `b` and its link count `n`). `pairs` has one row per linked pair, with its frequencies
    `n_documents` and `n_texts`, and `is_best`, which is true if no pair with the same `a` occurs in more documents.
    """

    documents: DataFrame
    texts: DataFrame
    pairs: DataFrame
    details: tuple[str, ...]

    def per_document(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and the details per input row.

        `n_best` counts the links whose pair has `is_best` set, and `count_sum` sums `n_documents` over all links.
        Texts without tokens get zero counts and null details.
        """
        metrics = self.texts.select("digest", *_SIZE_COLUMNS, *self.details).join(
            self._weigh(max_broadcast_pairs), "digest"
        )
        doc_digests = materialize(
            self.documents.select("doc_id", sha2(clean_text(), 256).alias("digest"))
        )
        count_cols = (*_SIZE_COLUMNS, "n_best", "count_sum")
        joined = join_lookup(doc_digests, metrics, ["digest"], row_id="doc_id")
        return joined.fillna(0, count_cols).select("doc_id", *count_cols, *self.details)

    def _weigh(self, max_broadcast_pairs: int) -> DataFrame:
        """Compute `n_best` and `count_sum` per text, broadcasting frequent pairs to avoid join skew.

        At most `max_broadcast_pairs` pairs can exceed the frequency cutoff, and the rest are too rare to be hot keys.
        """
        n_entries = self.texts.agg(F.sum("n_pairs")).first()[0] or 0
        is_frequent = col("n_texts") > n_entries / max_broadcast_pairs
        links = self.texts.select("digest", inline("links"))
        frequent_pairs = broadcast(self.pairs.filter(is_frequent))
        rare_links = links.join(frequent_pairs, ["a", "b"], "left_anti").join(
            self.pairs.filter(~is_frequent), ["a", "b"]
        )
        links_with_counts = links.join(frequent_pairs, ["a", "b"]).unionByName(
            rare_links
        )
        agg_exprs = (
            "sum(if(is_best, n, 0)) AS n_best",
            "sum(n * n_documents) AS count_sum",
        )
        return links_with_counts.groupBy("digest").agg(*map(expr, agg_exprs))


def align_tokenizers(
    documents: DataFrame,
    a_tokenizer: TokenizerAdapter,
    b_tokenizer: TokenizerAdapter,
    details: Mapping[str, Column] | None = None,
) -> TokenAlignment:
    """Align two tokenizers, A and B, on each document (`doc_id`, `text`), prefixing the text with a space.

    Each text is split into groups at the byte offsets where both tokenizers end a token. Within a group, every A token
    is linked to every B token. The `groups` column serializes the ids, as in `a1,a2|b1;a3|b2,b3`. It is several times
    longer than the text, so only the `details` derived from it are stored. By default, that is the full column.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte for byte. Special
    token strings are treated as plain text. Long texts are aligned whole in a single task, and links in long groups are
    counted without being enumerated. Null and duplicate ids pass through, and each duplicate row counts as a document.
    Pairs tied for the top count all have `is_best` set. No other columns are read, and empty input gives empty output.
    """
    details = {"groups": col("groups")} if details is None else details
    distinct_texts = (
        documents.select(clean_text().alias("text"))
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = None
        for batch in batches:
            tokenizers = tokenizers or (
                _TaskTokenizer(a_tokenizer.load(), "|"),
                _TaskTokenizer(b_tokenizer.load(), ";"),
            )
            for row_slice in text_slices(batch["text"], TOKENIZE_BATCH_BYTES):
                yield from _iter_aligned_batches(batch[row_slice], *tokenizers)

    aligned = distinct_texts.withColumn("digest", sha2("text", 256)).mapInArrow(
        align_partition, _ALIGNED_SCHEMA
    )
    detail_cols = (detail.alias(name) for name, detail in details.items())
    texts = materialize(
        aligned.select(
            "digest", "copies", *_SIZE_COLUMNS, "n_pairs", "links", *detail_cols
        )
    )
    return TokenAlignment(documents, texts, _count_pairs(texts), tuple(details))


def _count_pairs(texts: DataFrame) -> DataFrame:
    by_pair = texts.select("copies", inline("links")).groupBy("a", "b")
    pairs = materialize(
        by_pair.agg(F.sum("copies").alias("n_documents"), count("*").alias("n_texts"))
    )
    # Safe to broadcast: at most one row per token in A's vocabulary.
    max_counts = broadcast(
        pairs.groupBy("a").agg(F.max("n_documents").alias("highest"))
    )
    return pairs.join(max_counts, "a").selectExpr(
        *pairs.columns, "n_documents = highest AS is_best"
    )


class _TaskTokenizer:
    """A task-local tokenizer with two labels per id: one for mid-group, and one that ends its side of a group."""

    def __init__(self, codec: TokenCodec, terminator: str):
        self.encode, self.token_bytes = codec
        self.lengths = pc.binary_length(self.token_bytes).to_numpy()
        self.labels = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(len(self.lengths))
                for sep in (",", terminator)
            ]
        )

    def spells(self, ids: pa.LargeListArray, texts: pa.Array) -> np.ndarray:
        """Return a mask of the rows whose tokens decode to the exact bytes of their text."""
        data, offsets = flatten_bytes(self.token_bytes.take(ids.flatten()))
        decoded = unflatten_bytes(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().to_numpy())],
            pa.binary(),
        )
        return np.asarray(pc.equal(decoded, texts.cast(pa.binary())))


def _iter_aligned_batches(
    batch: pa.RecordBatch, a_tokenizer: _TaskTokenizer, b_tokenizer: _TaskTokenizer
) -> Iterator[pa.RecordBatch]:
    batch = batch.filter(pc.not_equal(batch["text"], ""))
    texts = pc.binary_join_element_wise(" ", batch["text"].cast(pa.string()), "")
    a_ids = a_tokenizer.encode(texts)
    b_ids = b_tokenizer.encode(texts)
    for row_slice in text_slices(texts, ALIGN_BATCH_BYTES):
        is_lossless = a_tokenizer.spells(
            a_ids[row_slice], texts[row_slice]
        ) & b_tokenizer.spells(b_ids[row_slice], texts[row_slice])
        if is_lossless.any():
            valid_rows = batch[row_slice].filter(is_lossless)
            alignment = _align(
                a_tokenizer,
                a_ids[row_slice].filter(is_lossless),
                b_tokenizer,
                b_ids[row_slice].filter(is_lossless),
            )
            yield pa.record_batch(
                {
                    "digest": valid_rows["digest"],
                    "copies": valid_rows["copies"],
                    **alignment,
                }
            )


def _align(
    a_tokenizer: _TaskTokenizer,
    a_ids: pa.LargeListArray,
    b_tokenizer: _TaskTokenizer,
    b_ids: pa.LargeListArray,
) -> dict:
    """Align the concatenated texts. Both sides decode to the same bytes, so every text ends on a group boundary."""
    a = a_ids.flatten().to_numpy()
    b = b_ids.flatten().to_numpy()
    n_a = a_ids.value_lengths().to_numpy()
    n_b = b_ids.value_lengths().to_numpy()
    a_ends = np.cumsum(a_tokenizer.lengths[a])
    b_ends = np.cumsum(b_tokenizer.lengths[b])
    end_counts = np.zeros(a_ends[-1] + 1, np.int8)
    end_counts[a_ends] = 1
    end_counts[b_ends] += 1
    a_is_group_end = end_counts[a_ends] == 2
    b_is_group_end = end_counts[b_ends] == 2
    a_offsets, b_offsets = (
        np.append(0, np.flatnonzero(mask) + 1)
        for mask in (a_is_group_end, b_is_group_end)
    )
    a_sizes = np.diff(a_offsets)
    b_sizes = np.diff(b_offsets)

    text_group_offsets = np.searchsorted(a_offsets, lengths_to_offsets(n_a))
    links = _count_distinct_links(
        text_group_offsets,
        _count_group_tokens(a, a_sizes),
        _count_group_tokens(b, b_sizes),
    )

    label_indices = np.empty(len(a) + len(b), np.int32)
    label_indices[np.arange(len(a)) + np.repeat(b_offsets[:-1], a_sizes)] = (
        2 * a + a_is_group_end
    )
    label_indices[np.arange(len(b)) + np.repeat(a_offsets[1:], b_sizes)] = (
        len(a_tokenizer.labels) + 2 * b + b_is_group_end
    )
    data, offsets = flatten_bytes(
        pa.concat_arrays([a_tokenizer.labels, b_tokenizer.labels]).take(label_indices)
    )
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.diff(text_group_offsets),
        "n_links": np.add.reduceat(a_sizes * b_sizes, text_group_offsets[:-1]),
        "n_pairs": links.value_lengths().cast(pa.int64()),
        "groups": pc.ascii_rtrim(
            unflatten_bytes(data, offsets[lengths_to_offsets(n_a + n_b)], pa.string()),
            ";",
        ),
        "links": links,
    }


class _GroupTokenCounts(NamedTuple):
    """One tokenizer's `ids` and their counts (`copies`) for consecutive groups, with `sizes` entries per group."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray


def _count_group_tokens(ids: np.ndarray, sizes: np.ndarray) -> _GroupTokenCounts:
    if sizes.max() <= LONG_GROUP_THRESHOLD:
        return _GroupTokenCounts(ids, np.ones(len(ids), np.int8), sizes)
    keys, counts = np.unique(segment_ids(sizes) << 32 | ids, return_counts=True)
    return _GroupTokenCounts(keys.astype(np.int32), counts, np.bincount(keys >> 32))


def _count_distinct_links(
    text_group_offsets: np.ndarray,
    a_groups: _GroupTokenCounts,
    b_groups: _GroupTokenCounts,
) -> pa.ListArray:
    """Count the links per distinct id pair in each text. `text_group_offsets` marks the group where each text starts."""
    fanout = np.repeat(b_groups.sizes, a_groups.sizes)
    b_starts = np.repeat(lengths_to_offsets(b_groups.sizes)[:-1], a_groups.sizes)
    b_indices = np.repeat(b_starts, fanout) + segment_positions(fanout)
    text_indices = segment_ids(
        np.add.reduceat(a_groups.sizes * b_groups.sizes, text_group_offsets[:-1])
    )
    a_bits = int(a_groups.ids.max()).bit_length()
    b_bits = int(b_groups.ids.max()).bit_length()
    packed_links = (
        text_indices << a_bits | np.repeat(a_groups.ids, fanout)
    ) << b_bits | b_groups.ids[b_indices]

    keys, counts = np.unique(packed_links, return_counts=True)
    weights = np.repeat(a_groups.copies, fanout) * b_groups.copies[b_indices]
    repeated_indices = np.flatnonzero(weights > 1)
    np.add.at(
        counts,
        np.searchsorted(keys, packed_links[repeated_indices]),
        weights[repeated_indices] - 1,
    )
    a = (keys >> b_bits & (2**a_bits - 1)).astype(np.int32)
    b = (keys & (2**b_bits - 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays([a, b, counts], ["a", "b", "n"])
    return pa.ListArray.from_arrays(
        np.searchsorted(keys, np.arange(len(text_group_offsets)) << a_bits + b_bits),
        entries,
    )
