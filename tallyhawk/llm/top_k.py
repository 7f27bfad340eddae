"""Exact top-k search by inner product: a ball tree per shard, searched by blocks of queries.

Neither side is broadcast. Shards are searched in rounds of increasing size. Each query's kth best score so far is the
threshold for the next round, which prunes the trees and filters out most hits before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhawk.llm.arrays import to_padded_matrix, max_vector_length
from tallyhawk.llm.ball_tree import HIGHEST, LOWEST, TopKSearch, build_ball_tree
from tallyhawk.llm.columns import is_finite_vector
from tallyhawk.operators.ordering import get_top_n_rows
from tallyhawk.sources.scratch import materialize

# The total number of shards searched grows by this factor each round, so a round adds about 7 * k hits per query.
ROUND_GROWTH_FACTOR = 8

_HIT_COLUMNS = ("query_id", "vec_id", "score")


def quantize_vector(vector_col: str, scale: float = 256.0) -> Column:
    """Quantize each component to floor(scale * x) as a long.

    Returns null if the vector is null or has a null or non-finite component.
    """
    return when(
        is_finite_vector(vector_col),
        transform(vector_col, lambda x: floor(x.cast("double") * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    *,
    k: int = 5,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top `k` candidates per query: `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Ties go to the smaller id, and a query never matches its own
    id. Each task processes about `shard_rows` candidates and `block_rows` queries.

    Rows with a null id, vector or component are dropped, and duplicates are removed. Different vectors sharing an id
    are separate candidates, but share one ranking as queries. Shorter vectors are zero-padded. Scores are clamped to
    the range of a long. A query with fewer than `k` candidates returns them all, and one with none returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _distinct_valid_vectors(queries)
    candidates = _distinct_valid_vectors(candidates)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_shards = max(
        math.ceil(candidates.count() / shard_rows), math.ceil(n_cores / n_blocks)
    )
    queries = queries.select(
        col("vec_id").alias("query_id"),
        "vector",
        _hash_partition_id(n_blocks).alias("block"),
    )
    candidates = candidates.withColumn("shard", _hash_partition_id(n_shards))

    top_hits = candidates.limit(0).selectExpr(
        "vec_id AS query_id", "vec_id", "0L AS score", "0 AS rank"
    )
    shard_ids = range(1)
    while shard_ids:
        thresholds = top_hits.filter(col("rank") == k).selectExpr(
            "query_id", "score AS floor_score", "vec_id AS floor_id"
        )
        round_queries = queries.join(thresholds, "query_id", "left").withColumn(
            "shard", _explode_range(shard_ids)
        )
        round_candidates = candidates.filter(
            col("shard").between(shard_ids[0], shard_ids[-1])
        )
        hits = _search(
            round_queries,
            round_candidates.withColumn("block", _explode_range(range(n_blocks))),
            k,
        )
        top_hits = materialize(
            get_top_n_rows(
                hits.union(top_hits.select(*_HIT_COLUMNS)),
                ["query_id"],
                [expr("~score"), "vec_id"],
                k,
            )
        )
        shard_ids = range(
            shard_ids.stop, min(shard_ids.stop * ROUND_GROWTH_FACTOR, n_shards)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _distinct_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return materialize(
        typed.filter(col("vec_id").isNotNull() & is_finite_vector("vector")).distinct()
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]), lit(values[-1])))


def _search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return pa.table(dict.fromkeys(_HIT_COLUMNS, np.zeros(0, np.int64)))
        n_dims = max_vector_length(block["vector"], shard["vector"])
        tree = build_ball_tree(
            shard["vec_id"].to_numpy(),
            to_padded_matrix(shard["vector"], n_dims, np.int64),
        )
        thresholds = (
            block["floor_score"].fill_null(LOWEST).to_numpy(),
            block["floor_id"].fill_null(HIGHEST).to_numpy(),
        )
        query_matrix = to_padded_matrix(block["vector"], n_dims, np.int64)
        return pa.table(
            TopKSearch(block["query_id"].to_numpy(), query_matrix, *thresholds, k).run(
                tree
            )
        )

    cogrouped = queries.groupBy("shard", "block").cogroup(
        candidates.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
