"""Near-duplicate detection for embeddings: lattice LSH finds candidates, verified by double-precision cosine similarity.

A large component of near-duplicates has quadratically many links. They are counted without being materialized, and in
tight clusters without computing pairwise similarities. A component too large for one tile is partitioned into clusters
(the `patch` column), and only clusters that share an LSH bucket are compared, so the cost of a long chain of
near-duplicates is linear in its length.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhawk.llm.arrays import max_vector_length, scaled_rows
from tallyhawk.llm.buckets import PairwiseMatcher, count_matches, find_spanning_edges
from tallyhawk.llm.cell_sieve import find_candidate_cells
from tallyhawk.llm.columns import is_finite_vector
from tallyhawk.llm.components import label_components, assign_component_ids
from tallyhawk.llm.lattice import calibrate_hash
from tallyhawk.operators.joins import join_lookup
from tallyhawk.sources.scratch import materialize

# Prevents floating-point error from wrongly placing a vector in a cluster's core.
_MARGIN = 1e-9
# If more clusters than this share a bucket, they are merged to avoid enumerating their pairs.
PATCHES_PER_CELL = 32


def embedding_groups(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.999,
    seed: int = 42,
    tile_rows: int = 1024
) -> DataFrame:
    """Group rows (`vec_id`, `embedding`) into connected components linked by cosine similarity >= `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows directly linked to it), `component_id`
    (the smallest id in its component) and `kept` (whether `vec_id` equals `component_id`).

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability `recall`, and
    more similar pairs with higher probability. Link counts are exact within components of up to `tile_rows` distinct
    vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Shorter vectors are
    zero-padded. Duplicate rows link to each other. Rows with a null id are matched, but never supply a component id
    and are not kept. No other columns are read, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    is_valid = is_finite_vector("embedding") & exists("embedding", lambda x: x != 0)
    vectors = embeddings.select(
        col("vec_id").cast("long"), when(is_valid, col("embedding")).alias("value")
    )
    distinct = vectors.dropna(subset="value").groupBy("value")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    matcher = PairwiseMatcher(
        scaled_rows,
        lambda left, right: _pairwise_cosine_similarity(left, right) >= threshold,
        tile_rows,
    )
    candidates = _find_candidate_buckets(nodes, threshold, recall, seed)
    links = materialize(_find_verified_edges(nodes, candidates, threshold, matcher))
    labels = label_components(links)
    clusters, cluster_pairs = _partition_components(
        labels, links, candidates, tile_rows
    )
    members = materialize(clusters.join(nodes, "node"))
    counts = _count_intra_cluster_links(members, threshold, matcher)
    if cluster_pairs is not None:
        counts = (
            counts.union(_count_cross_cluster_links(members, cluster_pairs, matcher))
            .groupBy("node")
            .agg(expr("sum(n_links) n_links"))
        )
    labeled = assign_component_ids(nodes, labels).join(counts, "node", "left")
    labeled = labeled.select(
        "value", "component_id", coalesce("n_links", col("copies") - 1).alias("n_links")
    )

    component_id = coalesce("component_id", "vec_id")
    return join_lookup(vectors, labeled, ["value"], row_id="vec_id").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def _find_candidate_buckets(
    nodes: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Return each `node` with every `bucket` it hashes to or probes, excluding those where it is the `pivot`.

    A bucket's pivot is the smallest node that hashes to it.
    """
    n_nodes = nodes.count()
    cells = materialize(
        find_candidate_cells(
            nodes, n_nodes, calibrate_hash(threshold, recall, n_nodes, seed)
        )
    )
    pivots = (
        cells.filter("is_home")
        .groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("n_homes"))
    )
    candidates = join_lookup(
        cells.drop("is_home"), pivots, ["bucket"], "inner", row_id="node"
    )
    return materialize(candidates.filter("node != pivot"))


def _find_verified_edges(
    nodes: DataFrame, candidates: DataFrame, threshold: float, matcher: PairwiseMatcher
) -> DataFrame:
    """Return enough edges to connect every similar pair that shares a bucket.

    Each node is first compared with the bucket's pivot. Nodes that match are connected through the pivot, so only the
    unmatched ones are compared with the rest of the bucket. A bucket of near-duplicates costs one comparison per node.
    """
    vectors = nodes.select("node", "value")
    pairs = materialize(
        candidates.select("node", "pivot").distinct().join(vectors, "node")
    )
    pairs = join_lookup(
        pairs, vectors.toDF("pivot", "pivot_value"), ["pivot"], "inner", row_id="node"
    )
    pairs = materialize(
        pairs.select(
            "node",
            "pivot",
            (_cosine_similarity("value", "pivot_value") < threshold).alias("is_open"),
        )
    )

    members = materialize(
        candidates.filter("n_homes > 1")
        .join(pairs, ["node", "pivot"])
        .drop("pivot", "n_homes")
    )
    unresolved = members.filter("is_open").select("bucket").distinct()
    members = materialize(
        join_lookup(members, unresolved, ["bucket"], "left_semi", row_id="node").join(
            vectors, "node"
        )
    )
    return (
        pairs.filter("NOT is_open")
        .selectExpr("pivot AS a", "node AS b")
        .union(find_spanning_edges(members, matcher))
    )


def _partition_components(
    labels: DataFrame, links: DataFrame, candidates: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cluster (`patch`) of each linked `node`, and cluster pairs (`patch` < `neighbour`) sharing a bucket.

    A small component is a single cluster. In a large one, each node is assigned by its smallest known neighbour, or by
    its own id if that is smaller. The pairs are None if no component is large.
    """
    large_components = (
        labels.groupBy("component").count().filter(col("count") > tile_rows)
    )
    if large_components.isEmpty():
        return labels.withColumnRenamed("component", "patch"), None
    min_neighbours = links.groupBy(greatest("a", "b").alias("node")).agg(
        F.min(least("a", "b")).alias("first")
    )
    with_sizes = join_lookup(
        labels.join(min_neighbours, "node", "left"),
        large_components,
        ["component"],
        row_id="node",
    )
    assignments = materialize(
        with_sizes.withColumn(
            "patch", expr("if(count IS NULL, component, coalesce(first, node))")
        )
    )

    bucket_nodes = candidates.select(
        "bucket", explode(array("node", "pivot")).alias("node")
    )
    partitioned = join_lookup(
        bucket_nodes,
        assignments.filter("count IS NOT NULL"),
        ["node"],
        "inner",
        row_id="bucket",
    )
    cell_clusters = materialize(
        partitioned.select(
            xxhash64("bucket", "component").alias("cell"), "patch"
        ).distinct()
    )
    cell_stats = (
        cell_clusters.groupBy("cell")
        .agg(F.min("patch").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    shared_cells = materialize(
        join_lookup(cell_clusters, cell_stats, ["cell"], "inner", row_id="patch")
    )
    merges = label_components(
        shared_cells.filter(col("n") > PATCHES_PER_CELL).selectExpr(
            "first AS a", "patch AS b"
        )
    )

    def apply_merges(df: DataFrame, other: str) -> DataFrame:
        joined = join_lookup(
            df.select(other, "patch"),
            merges.toDF("patch", "into"),
            ["patch"],
            row_id=other,
        )
        return joined.selectExpr(other, "coalesce(into, patch) AS patch")

    sparse_cells = apply_merges(
        shared_cells.filter(col("n") <= PATCHES_PER_CELL), "cell"
    )
    cluster_pairs = (
        sparse_cells.join(sparse_cells.toDF("cell", "neighbour"), "cell")
        .filter("patch < neighbour")
        .drop("cell")
    )
    return apply_merges(assignments, "node"), materialize(cluster_pairs.distinct())


def _count_cross_cluster_links(
    members: DataFrame, cluster_pairs: DataFrame, matcher: PairwiseMatcher
) -> DataFrame:
    """Count each `node`'s links to other clusters.

    Nodes are replicated only to neighbouring clusters with a smaller id, so each pair is compared once.
    """
    local = join_lookup(
        members,
        cluster_pairs.select("patch").distinct(),
        ["patch"],
        "left_semi",
        row_id="node",
    )
    neighbours = members.withColumnRenamed("patch", "neighbour")
    replicated = join_lookup(
        neighbours, cluster_pairs, ["neighbour"], "inner", row_id="node"
    )
    combined = (
        local.withColumn("is_open", lit(True))
        .unionByName(replicated, allowMissingColumns=True)
        .fillna(False)
    )
    return count_matches(
        combined.selectExpr("patch AS bucket", "node", "value", "copies", "is_open"),
        matcher,
        across=True,
    )


def _count_intra_cluster_links(
    members: DataFrame, threshold: float, matcher: PairwiseMatcher
) -> DataFrame:
    """Return each `node`'s exact `n_links` within its cluster.

    Vectors within half the threshold angle of the centroid form the cluster's core and are all linked to each other.
    Similarities are computed only for pairs with a vector outside the core.
    """
    dim_sums = (
        members.select("patch", posexplode("value"))
        .groupBy("patch", "pos")
        .agg(F.sum("col").alias("x"))
    )
    centroids = dim_sums.groupBy("patch").agg(
        sort_array(collect_list(struct("pos", "x")))["x"].alias("centre")
    )
    is_outside_core = (
        _cosine_similarity("value", "centre") < math.sqrt((1 + threshold) / 2) + _MARGIN
    )
    flagged = join_lookup(
        members, centroids, ["patch"], "inner", row_id="node"
    ).withColumn("is_open", is_outside_core)
    flagged = materialize(
        flagged.selectExpr("patch AS bucket", "node", "value", "copies", "is_open")
    )

    core_sizes = (
        flagged.filter("NOT is_open")
        .groupBy("bucket")
        .agg(F.sum("copies").alias("core_rows"))
    )
    counts = join_lookup(flagged, core_sizes, ["bucket"], row_id="node").join(
        count_matches(flagged, matcher), "node", "left"
    )
    return counts.selectExpr(
        "node", "IF(is_open, copies, core_rows) - 1 + coalesce(n_matches, 0) AS n_links"
    )


def _pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _cosine_similarity(column: str, other: str) -> Column:
    """Return the cosine similarity of two vector columns, or 0 where it is undefined."""

    def cosine(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left, right = (
            scaled_rows(vectors, max_vector_length(left_batch, right_batch))
            for vectors in (left_batch, right_batch)
        )
        with np.errstate(all="ignore"):
            norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            return pa.array(np.nan_to_num(np.vecdot(left, right) / norm_products))

    return arrow_udf(cosine, "double")(column, other)
