"""Near-duplicate detection using SimHash and covering locality-sensitive hashing, which has no false negatives.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002, and Pagh, "Locality-sensitive
hashing without false negatives", 2016.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    count,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)

from tallyhawk.llm.buckets import PairwiseMatcher, find_spanning_edges
from tallyhawk.llm.columns import map_texts, unique_column_name
from tallyhawk.llm.components import label_components, assign_component_ids
from tallyhawk.llm.words import split_words
from tallyhawk.operators.joins import join_lookup
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
# Each additional bit of Hamming distance doubles the number of hash tables.
MAX_DISTANCE = 8
SHINGLES_AT_ONCE = 50_000
# Maximum number of dropped-row keys (32 bytes each) to broadcast. Above this, the documents are shuffled once.
MAX_BROADCAST_KEYS = 1_000_000


def simhash_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) transitively by fingerprints within a Hamming distance of `max_distance`.

    The result has one row per input row: `doc_id`, `fingerprint` (16 hex digits) and `component_id`, the smallest
    `doc_id` in its group.

    Null and blank texts have fingerprint zero and are matched normally. Duplicate rows are preserved, and sharing an
    id does not link two texts. Rows with null ids are matched but never supply the `component_id`, so it is null for a
    group with only null ids. Long texts are not truncated. No other columns are read. Empty input gives empty output.
    """
    fingerprints = materialize(
        repartition_if_small(documents, "doc_id").select(
            "doc_id", fingerprint(shingle_words).alias("node")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = assign_component_ids(
        nodes, _label_fingerprints(nodes, max_distance, tile_rows)
    )
    joined = join_lookup(
        fingerprints, components.drop("first_id"), ["node"], "inner", row_id="doc_id"
    )
    return joined.select(
        "doc_id",
        lower(lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1024,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row per `simhash_groups` group: the one with the smallest id.

    Null ids sort last, and ties on id are broken by a hash of the text. Any remaining ties are broken arbitrarily.
    All other columns pass through, regardless of name. Empty input gives empty output.
    """
    key = unique_column_name(documents, "_key")
    key_expr = struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )
    repartitioned = repartition_if_small(documents, "doc_id")
    fingerprints = materialize(
        repartitioned.select(
            key_expr.alias(key), fingerprint(shingle_words).alias("node")
        )
    )
    nodes = materialize(fingerprints.groupBy("node").agg(F.min(key).alias(key)))
    labelled = nodes.join(
        _label_fingerprints(nodes, max_distance, tile_rows), "node", "left"
    )
    retained_keys = (
        labelled.groupBy(coalesce("component", "node"))
        .agg(F.min(key).alias(key))
        .select(key)
    )
    # Find the keys with at least one row to drop, and flag whether one of their rows is retained.
    by_key = (
        fingerprints.select(key, lit(1).alias("n"))
        .unionByName(retained_keys, allowMissingColumns=True)
        .groupBy(key)
    )
    key_stats = by_key.agg(
        count("n").alias("n_rows"), bool_or(isnull("n")).alias("is_kept")
    )
    affected_keys = materialize(key_stats.filter("NOT is_kept OR n_rows > 1"))
    n_affected, n_duplicated = affected_keys.agg(
        count("*"), count_if("is_kept")
    ).first()

    def broadcast_join(keys: DataFrame, how: str) -> DataFrame:
        return keyed.join(broadcast(keys.select(key)), key, how)

    keyed = documents.withColumn(key, key_expr)
    if n_affected > MAX_BROADCAST_KEYS:
        distinct = keyed.dropDuplicates([key]) if n_duplicated else keyed
        return distinct.join(
            affected_keys.filter("NOT is_kept").select(key), key, "left_anti"
        ).drop(key)
    deduplicated = broadcast_join(affected_keys, "left_anti")
    if n_duplicated:
        deduplicated = deduplicated.unionByName(
            broadcast_join(affected_keys.filter("is_kept"), "left_semi").dropDuplicates(
                [key]
            )
        )
    return deduplicated.drop(key)


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of `text` as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words, or all words if
    there are fewer, is joined by spaces and hashed with XXH64. A bit is set if it is set in over half of the hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def covering_masks(max_distance: int) -> list[int]:
    """Return unsigned masks with about half their bits set, at least one of which clears any given `max_distance` bits.

    Each bit is assigned a non-zero vector over GF(2) of length `max_distance + 1`, and each such vector v defines the
    mask of the bits whose vector has an odd dot product with v. The vectors of `max_distance` bits cannot span the
    space, so some v is orthogonal to all of them.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the bit distance must be from 0 to {MAX_DISTANCE}")
    n_masks = 2 ** (max_distance + 1) - 1
    vectors = np.resize(
        np.random.default_rng(0).permutation(n_masks) + 1, BITS
    ).tolist()
    return [
        sum(((vector & v).bit_count() % 2) << bit for bit, vector in enumerate(vectors))
        for v in range(1, n_masks + 1)
    ]


def _label_fingerprints(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Label connected components over distinct fingerprints, so that exact duplicates add no comparisons."""
    masks = np.array(covering_masks(max_distance), np.uint64).view(np.int64).tolist()
    node_masks = nodes.select(
        "node",
        explode(array(*(lit(mask).cast("long") for mask in masks))).alias("mask"),
    )
    members = node_masks.selectExpr(
        "xxhash64(mask, node & mask) AS bucket",
        "node",
        "node AS value",
        "true AS is_open",
    )
    hamming_matcher = PairwiseMatcher(
        prepare=lambda values: values.to_numpy().view(np.uint64),
        match=lambda left, right: np.bitwise_count(left[:, None] ^ right)
        <= max_distance,
        tile_rows=tile_rows,
    )
    return label_components(find_spanning_edges(members, hamming_matcher))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts)
    text_bytes = words.joined.tobytes()
    is_set = np.zeros((len(texts), BITS), bool)
    for row in np.flatnonzero(words.per_text):
        bounds = words.bounds[words.firsts[row] : words.firsts[row + 1] + 1]
        width = min(shingle_words, len(bounds) - 1)
        starts, ends = bounds[:-width], bounds[width:] - 1
        batches = (
            slice(first, first + SHINGLES_AT_ONCE)
            for first in range(0, len(starts), SHINGLES_AT_ONCE)
        )
        is_set[row] = 2 * sum(
            _count_set_bits(text_bytes, starts[batch], ends[batch]) for batch in batches
        ) > len(starts)
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _count_set_bits(
    text_bytes: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each bit position, count the shingle hashes that have that bit set."""
    shingles = [
        text_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return bits.sum(axis=0, dtype=np.uint16).astype(np.int64)
