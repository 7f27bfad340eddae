"""Phrase counts computed from a weighted de Bruijn graph of each language's texts.

Only the highest-order n-grams are counted directly. Each is an edge from its (n-1)-word prefix to its (n-1)-word
suffix. Every occurrence of a shorter phrase is either followed by another word or ends a text segment, so its count is
its outgoing edge weight plus its end-of-segment count.

Most edges occur once. Infrequent edges and nodes are pruned and their weight is assigned to their prefix, as if the
segment had ended there. This keeps the graph small without changing any count that meets the minimum.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    split,
    substring_index,
    when,
    xxhash64,
)

from tallyhawk.llm.arrays import (
    unflatten_bytes,
    extract_spans,
    flatten_bytes,
    segment_ids,
)
from tallyhawk.llm.columns import (
    UNDETERMINED,
    clean_text,
    total_text_bytes,
    text_slices,
)
from tallyhawk.llm.words import SPACE, split_words
from tallyhawk.operators.joins import MAX_HOT_KEYS
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.sources.scratch import materialize

# Segment delimiters. Phrases never span a segment boundary.
PIECE_MARKS = b".,;:!?\n\v\f\r"
# Edge counts are pre-aggregated over this many bytes of text before the shuffle.
SLICE_BYTES = 3 * 2**19
SHARDS_PER_TASK = 4
SAMPLED_BYTES_PER_SHARD = 8 * 2**10
# Maximum rows buffered in memory for pruning. Larger shards pass through to the final aggregation unchanged.
MAX_FOLDED_ROWS = 1_000_000

_STEPS = "lang string, phrase string, weight long"


@dataclass(frozen=True)
class PhraseGraph:
    """A compacted de Bruijn graph whose edges have `edge_words` words and occur at least `min_count` times.

    Each row of `paths` (`lang`, `words`, `weight`) is a maximal chain of edges that no occurrence enters or leaves
    midway, i.e. a passage that always occurs in full. `ends` (`lang`, `phrase`, `n_words`, `weight`) counts the
    occurrences of shorter phrases that have no extension in the graph.
    """

    paths: DataFrame
    ends: DataFrame
    edge_words: int
    min_count: int

    def counts(self) -> DataFrame:
        """Return exact counts (`lang`, `phrase`, `n_words`, `weight`) of phrases occurring at least `min_count` times.

        The empty phrase is always included, and its weight is the language's total word count.
        """
        path_ngrams = self.paths.select(
            "lang", posexplode(word_ngrams("words", self.edge_words)), "weight"
        )
        edges = path_ngrams.selectExpr(
            "lang", "col AS phrase", f"{self.edge_words} AS n_words", "weight", "pos"
        )
        # Interior nodes have the same weight as their path, so only start nodes need an aggregation.
        inner_nodes = _weights_by_prefix(edges.filter("pos > 0"))
        levels = [
            edges.drop("pos"),
            self._flow(edges.filter("pos = 0"), self.edge_words - 1).union(inner_nodes),
        ]
        for n_words in reversed(range(self.edge_words - 1)):
            levels.append(self._flow(levels[-1], n_words))
        return reduce(DataFrame.union, levels).filter(
            f"weight >= {self.min_count} OR n_words = 0"
        )

    def _flow(self, extensions: DataFrame, n_words: int) -> DataFrame:
        """Count phrases of length `n_words` by summing the weights of their one-word extensions and their `ends`."""
        terms = _weights_by_prefix(extensions).union(
            self.ends.filter(f"n_words = {n_words}")
        )
        return terms.groupBy("lang", "phrase", "n_words").agg(
            F.sum("weight").alias("weight")
        )


def build_phrase_graph(
    documents: DataFrame,
    *,
    edge_words: int = 4,
    min_count: int = 30,
    shard_bytes: int = 2 * 2**20,
) -> PhraseGraph:
    """Build the phrase graph per `lang` from each document's full `text`. Both tables are backed by materialized data.

    Texts are split into segments at `PIECE_MARKS`, then into words at spaces and tabs, with A-Z lowercased. Edges are
    pruned in shards that each correspond to about `shard_bytes` of text.
    """
    if edge_words < 2 or min_count < 1:
        raise ValueError(
            "an edge needs at least two words, and the least count must be positive"
        )
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED))
    texts = repartition_if_small(documents.select("lang", "text"), "text").select(
        lang.alias("lang"), clean_text().alias("text")
    )
    totals = _aggregate_and_prune_edges(
        texts, edge_words, min_count, shard_bytes
    ).groupBy("lang", "phrase")
    totals = totals.agg(F.sum("weight").alias("weight"))
    totals = materialize(
        totals.selectExpr(
            "lang", "phrase", "size(split(phrase, ' ')) AS n_words", "weight"
        )
    )

    edges = totals.filter(f"n_words = {edge_words}")
    is_rare = col("weight") < min_count
    ends = totals.filter(f"n_words < {edge_words}").union(
        _weights_by_prefix(edges.filter(is_rare))
    )
    paths = _compact_paths(
        edges.filter(~is_rare), ends.filter(f"n_words = {edge_words - 1}")
    )
    return PhraseGraph(materialize(paths), ends, edge_words, min_count)


def word_ngrams(words_col: str, n_words: int) -> Column:
    """Return the space-joined n-grams of length `n_words` from an array column of words."""
    ngrams = f"transform(sequence(1, size({words_col}) - {n_words - 1}), i -> array_join(slice({words_col}, i, {n_words}), ' '))"
    return expr(f"if(size({words_col}) < {n_words}, array(), {ngrams})")


def _weights_by_prefix(phrases: DataFrame) -> DataFrame:
    """Re-key each weight to its phrase's prefix by dropping the last word."""
    prefix_expr = "substring_index(phrase, ' ', n_words - 1) AS phrase"
    return phrases.selectExpr("lang", prefix_expr, "n_words - 1 AS n_words", "weight")


def _aggregate_and_prune_edges(
    texts: DataFrame, edge_words: int, min_count: int, shard_bytes: int
) -> DataFrame:
    """Compute partial counts of edges and segment ends, merging infrequent phrases into their prefixes.

    Phrases are sharded by their leading bigram, so each shard has the complete counts for its bigrams. Phrases with
    a skewed bigram are instead spread across negative shard ids, which are not pruned.
    """
    n_bytes = total_text_bytes(texts)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(math.ceil(n_bytes / shard_bytes / SHARDS_PER_TASK), n_partitions)
    n_shards = n_tasks * SHARDS_PER_TASK
    bigram_hash = xxhash64("lang", substring_index("phrase", " ", 2))
    is_hot = bigram_hash.isin(
        _find_skewed_pairs(texts, bigram_hash, edge_words, n_bytes / n_shards)
    )
    shard = when(is_hot, -1 - pmod(xxhash64("phrase"), lit(n_shards))).otherwise(
        pmod(bigram_hash, lit(n_shards))
    )

    def prune_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_rows = [], 0
        for batch in batches:
            buffered.append(batch)
            n_rows += len(batch)
            if n_rows > MAX_FOLDED_ROWS or batch["shard"][0].as_py() < 0:
                yield from (
                    unpruned.drop_columns("shard")
                    for unpruned in chain(buffered, batches)
                )
                return
        counts = pa.concat_batches(buffered)
        phrases = _truncate_to_frequent_prefixes(
            counts["phrase"], counts["weight"].to_numpy(), min_count
        )
        yield from _sum_phrase_weights(counts["lang"], phrases, counts["weight"])

    # Recomputing the shard id after the shuffle is cheaper than shuffling an extra column.
    sharded = (
        _emit_partial_counts(texts, edge_words)
        .repartition(n_tasks, shard)
        .withColumn("shard", shard)
    )
    return sharded.groupBy("shard").applyInArrow(prune_shard, _STEPS)


def _find_skewed_pairs(
    texts: DataFrame, bigram_hash: Column, edge_words: int, shard_bytes: float
) -> list[int]:
    """Return hashes of sampled bigrams whose edges alone would fill a shard. Missing one only affects performance."""
    fraction = min(1.0, SAMPLED_BYTES_PER_SHARD / max(shard_bytes, 1))
    sizes = _emit_partial_counts(texts.sample(fraction, seed=0), edge_words).groupBy(
        bigram_hash.alias("pair")
    )
    sizes = sizes.agg(F.sum(octet_length("phrase")).alias("size")).filter(
        col("size") > fraction * shard_bytes
    )
    return [row.pair for row in sizes.orderBy(desc("size"), "pair").take(MAX_HOT_KEYS)]


def _emit_partial_counts(texts: DataFrame, edge_words: int) -> DataFrame:
    """Count the n-grams starting at each word, truncated at segment boundaries and pre-aggregated per text slice."""

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], SLICE_BYTES):
                text_indices, phrases = _longest_phrases(
                    batch["text"][rows], edge_words
                )
                yield from _sum_phrase_weights(
                    batch["lang"][rows].take(text_indices),
                    phrases,
                    np.ones(len(text_indices), np.int64),
                )

    return texts.mapInArrow(count_phrases, _STEPS)


def _longest_phrases(texts: pa.Array, edge_words: int) -> tuple[np.ndarray, pa.Array]:
    """Return each word's text index and the phrase of up to `edge_words` words that it starts within its segment."""
    data, offsets = flatten_bytes(texts)
    is_delimiter = np.isin(np.arange(256), list(PIECE_MARKS))[data]
    words = split_words(
        unflatten_bytes(
            np.where(is_delimiter, np.uint8(SPACE), data), offsets, pa.string()
        )
    )
    text_indices = segment_ids(words.per_text)
    segment_bounds = np.searchsorted(
        offsets[text_indices] + words.origins,
        np.union1d(np.flatnonzero(is_delimiter), offsets),
    )
    stops = np.minimum(
        np.arange(len(text_indices)) + edge_words,
        np.repeat(segment_bounds[1:], np.diff(segment_bounds)),
    )
    # Phrases that start `edge_words` apart do not overlap, so each strided group can be extracted in one call.
    strided_starts = [
        np.arange(first, len(text_indices), edge_words) for first in range(edge_words)
    ]
    phrases = [
        extract_spans(
            words.joined, words.bounds[starts], words.bounds[stops[starts]] - 1
        )
        for starts in strided_starts
    ]
    return text_indices[np.concatenate(strided_starts)], pa.concat_arrays(phrases)


def _truncate_to_frequent_prefixes(
    phrases: pa.Array, weights: np.ndarray, min_count: int
) -> pa.Array:
    """Truncate each phrase to its longest prefix whose total weight reaches `min_count`, keeping at least one word."""
    data, offsets = flatten_bytes(phrases)
    word_ends = np.sort(
        np.concatenate([np.flatnonzero(data == SPACE), offsets[1:]]), kind="stable"
    )
    last_word_idx = np.searchsorted(word_ends, offsets[:-1], "right")
    active_rows = np.arange(len(phrases))
    while len(
        active_rows := active_rows[
            word_ends[last_word_idx[active_rows]] < offsets[active_rows + 1]
        ]
    ):
        prefixes = extract_spans(
            data, offsets[active_rows], word_ends[last_word_idx[active_rows] + 1]
        )
        prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
        active_rows = active_rows[
            np.bincount(prefix_ids, weights[active_rows])[prefix_ids] >= min_count
        ]
        last_word_idx[active_rows] += 1
    return extract_spans(data, offsets[:-1], word_ends[last_word_idx])


def _sum_phrase_weights(
    langs: pa.Array, phrases: pa.Array, weights: pa.Array | np.ndarray
) -> list[pa.RecordBatch]:
    """Sum weights per language and phrase. Sorting by language, weight and length improves shuffle compression."""
    counts = pa.table({"lang": langs, "phrase": phrases, "weight": weights})
    sums = counts.group_by(["lang", "phrase"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    sort_keys = (
        pc.binary_length(sums["phrase"]),
        sums["weight_sum"],
        pc.index_in(sums["lang"], sums["lang"].unique()),
    )
    return (
        sums.rename_columns({"weight_sum": "weight"})
        .take(np.lexsort(sort_keys))
        .to_batches()
    )


def _compact_paths(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """Merge edges at nodes that have one incoming edge, one outgoing edge of equal weight, and no row in `ends`."""
    incoming = edges.selectExpr(
        "lang", "substring_index(phrase, ' ', 1 - n_words)", "phrase", "NULL", "weight"
    )
    outgoing = edges.selectExpr(
        "lang", "substring_index(phrase, ' ', n_words - 1)", "NULL", "phrase", "-weight"
    )
    terminals = ends.selectExpr("lang", "phrase", "NULL", "NULL", "NULL")
    nodes = (
        incoming.union(outgoing)
        .union(terminals)
        .toDF("lang", "node", "way_in", "way_out", "flow")
    )
    is_unary = "count(*) = 2 AND count(way_in) = 1 AND count(way_out) = 1 AND sum(flow) = 0 AS is_unary"
    nodes = nodes.groupBy("lang", "node").agg(
        *map(expr, ("max(way_out) AS phrase", "max(way_in) AS head", is_unary))
    )
    successors = _resolve_path_heads(
        nodes.filter("is_unary").selectExpr("lang", "phrase", "head", "1L AS place")
    )

    path_edges = edges.join(successors, ["lang", "phrase"], "left").withColumn(
        "head", coalesce("head", "phrase")
    )
    last_word = "if(place IS NULL, NULL, struct(place, substring_index(phrase, ' ', -1) AS word))"
    words = concat(
        split("head", " "), sort_array(collect_list(expr(last_word)))["word"]
    )
    return (
        path_edges.groupBy("lang", "head", "weight")
        .agg(words.alias("words"))
        .select("lang", "words", "weight")
    )


def _resolve_path_heads(successors: DataFrame) -> DataFrame:
    """Resolve each edge's `head` to the first edge of its path by pointer jumping. `place` is the distance to it."""
    successors = materialize(successors.withColumn("has_moved", lit(True)))
    while not successors.filter("has_moved").isEmpty():
        heads = successors.selectExpr(
            "lang", "phrase AS head", "head AS further", "place AS more"
        )
        updated = successors.join(heads, ["lang", "head"], "left").selectExpr(
            "lang",
            "phrase",
            "coalesce(further, head) AS head",
            "place + coalesce(more, 0) AS place",
            "further IS NOT NULL AS has_moved",
        )
        successors = materialize(updated)
    return successors.drop("has_moved")
