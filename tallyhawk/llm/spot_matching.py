"""Exact grouping of documents by spot signature similarity, using only built-in Spark functions.

The inverted index is partitioned by set size and uses prefix filtering: each set is indexed only under its rarest
signatures, since any two matching sets must share one of them. Each bucket's members are first compared with a single
pivot, which resolves a cluster of near-duplicates with one comparison per member. Only members that remain in
different groups are then compared pairwise.

Two sets that first co-occur in a bucket share no rarer signature. Members with the same size and the same suffix from
that bucket's signature onward are therefore equivalent there: only one representative is compared with the other
members, and its matches apply to the whole equivalence class.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    unhex,
)

from tallyhawk.llm.components import label_components, assign_component_ids
from tallyhawk.llm.spot_signatures import SpotSignatureConfig, length_partition
from tallyhawk.operators.joins import join_lookup, join_skewed
from tallyhawk.operators.sizing import repartition_if_small
from tallyhawk.session import SHUFFLE_CLEANUP_CONF, overridden
from tallyhawk.sources.scratch import materialize, new_scratch_path, scratch_scope

TILE_ROWS = 256

_ROUNDING = 1e-9


def spot_groups(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Group documents (`doc_id`, `text`) transitively where their signatures' Jaccard similarity reaches `threshold`.

    The result has one row per input row: `doc_id` and `component_id`, the smallest id in its group. There are no false
    negatives, and the threshold is inclusive.

    Null and blank texts form one group, and long texts are not truncated. Duplicate rows are preserved. Rows with null
    ids are matched but never supply the `component_id`. No other columns are read. Empty input gives empty output.
    """
    spark = documents.sparkSession
    result_path = new_scratch_path(spark, "groups")
    with scratch_scope(spark), overridden(spark, SHUFFLE_CLEANUP_CONF):
        doc_signatures = repartition_if_small(documents, "doc_id").select(
            "doc_id", spots.signatures().alias("signatures")
        )
        doc_signatures = materialize(
            doc_signatures.withColumn(
                "digest", unhex(md5(col("signatures").cast("string")))
            )
        )
        distinct = doc_signatures.groupBy("digest", "signatures").agg(
            F.min("doc_id").alias("first_id")
        )
        nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))
        labels = _label_signature_sets(nodes.select("node", "signatures"), threshold)
        components = assign_component_ids(nodes.drop("signatures"), labels).select(
            "digest", "component_id"
        )
        groups = join_lookup(
            doc_signatures.drop("signatures"),
            components,
            ["digest"],
            "inner",
            row_id="doc_id",
        ).drop("digest")
        groups.write.parquet(result_path)
    return spark.read.schema(groups.schema).parquet(result_path)


def _label_signature_sets(nodes: DataFrame, threshold: float) -> DataFrame:
    sets = materialize(_filter_shared_signatures(nodes, threshold))
    prefix_index = _build_prefix_index(sets, threshold)
    buckets = prefix_index.groupBy("bucket").agg(
        expr("min(struct(oddness, node)).node AS pivot"), expr("count(*) AS n")
    )
    members = materialize(
        join_lookup(
            prefix_index, buckets.filter("n > 1"), ["bucket"], "inner", row_id="node"
        )
    )

    pivot_pairs = members.filter("node != pivot").selectExpr("node AS a", "pivot AS b")
    labels = label_components(
        _verify_candidates(pivot_pairs, sets, threshold).select("a", "b")
    )
    members = members.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    cross_edges = materialize(
        _find_cross_group_edges(
            materialize(members.drop("oddness", "pivot", "n")), sets, threshold
        )
    )
    return (
        labels
        if cross_edges.isEmpty()
        else label_components(cross_edges.union(labels.select("node", "component")))
    )


def _filter_shared_signatures(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each set's `size`, `partition` and shared `signatures` (rarest first), if it shares enough to match.

    `oddness` is an outlier score: the number of signatures at most half as frequent as the set's median shared one,
    minus the number of others. It is lowest at a cluster's center, for the set with exactly the majority's signatures.
    """
    postings = nodes.select(
        "node",
        F.size("signatures").alias("size"),
        explode("signatures").alias("signature"),
    )
    shared = postings.groupBy("signature").count().filter("count > 1")
    by_node = join_lookup(
        postings, shared, ["signature"], "inner", row_id="node"
    ).groupBy("node", "size")
    ranked = by_node.agg(
        sort_array(collect_list(struct("count", "signature"))).alias("ranked")
    )
    n_frequent = "size(filter(ranked, one -> 2 * one.count > ranked[int(size(ranked) / 2)].count))"
    sets = ranked.selectExpr(
        "node",
        "size",
        "ranked.signature AS signatures",
        f"size - 2 * {n_frequent} AS oddness",
    )
    can_match = F.size("signatures") >= threshold * col("size") - _ROUNDING
    return sets.filter(can_match).withColumn(
        "partition", length_partition(col("size"), threshold)
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each `node` to a `bucket` per prefix signature, in both its own length partition and the next.

    `n_left` is the suffix length from that signature on, which bounds the overlap of sets that first co-occur there.
    """
    n_shared = F.size("signatures")
    prefix = F.slice(
        "signatures",
        1,
        (n_shared + 1 - ceil(threshold * col("size") - _ROUNDING)).cast("int"),
    )
    postings = sets.select(
        "node",
        "size",
        "oddness",
        "partition",
        n_shared.alias("n_shared"),
        posexplode(prefix),
    )
    bucket_expr = "explode(array(xxhash64(col, partition), xxhash64(col, partition + 1))) AS bucket"
    return postings.selectExpr(
        "node", "size", "oddness", "n_shared - pos AS n_left", bucket_expr
    )


def _find_cross_group_edges(
    members: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all groups with matching members in a common bucket."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(component) < max(component) AS is_split"))
        .filter("is_split")
    )
    members = materialize(
        join_lookup(
            members, mixed_buckets.select("bucket"), ["bucket"], "inner", row_id="node"
        )
    )
    members = materialize(
        members.join(_hash_suffixes(sets, members), ["node", "n_left"])
    )
    # An equivalence class spanning several groups must be compared with every other member, so give it an unused label.
    component = expr(
        "if(min(component) = max(component), min(component), -1 - min(node)) AS component"
    )
    class_keys = ["bucket", "size", "n_left", "tail"]
    representatives = materialize(
        members.groupBy(*class_keys).agg(F.min("node").alias("node"), component)
    )

    edges = materialize(
        _verify_candidates(
            _candidates_across_groups(representatives, threshold), sets, threshold
        )
    )
    endpoints = edges.selectExpr("stack(2, a, a_left, b, b_left) AS (leader, n_enough)")
    min_suffix_lengths = endpoints.groupBy("leader").agg(
        F.min("n_enough").alias("n_enough")
    )
    mixed_classes = representatives.filter("component < 0").selectExpr(
        *class_keys, "node AS leader"
    )
    class_members = materialize(
        join_lookup(members, mixed_classes, class_keys, "inner", row_id="node").filter(
            "node != leader"
        )
    )
    required_length = least(
        "n_enough", _min_required_overlap(col("size"), col("size"), threshold)
    )
    matched_members = join_lookup(
        class_members, min_suffix_lengths, ["leader"], row_id="node"
    ).filter(col("n_left") >= required_length)
    return edges.select("a", "b").union(matched_members.select("node", "leader"))


def _hash_suffixes(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Compute `tail`, a hash of the last `n_left` signatures, for each `node` in `members`."""
    min_suffix_lengths = members.groupBy("node").agg(F.min("n_left").alias("n_last"))
    base_hash = "aggregate(slice(signatures, -n_last, n_last), 0L, (so_far, one) -> so_far ^ one)"
    terms_expr = f"posexplode(array_prepend(reverse(slice(signatures, 1, size(signatures) - n_last)), {base_hash}))"
    hash_terms = sets.join(min_suffix_lengths, "node").selectExpr(
        "node", "n_last", terms_expr
    )
    suffix_hash = "bit_xor(col) OVER (PARTITION BY node ORDER BY pos) AS tail"
    return hash_terms.selectExpr("node", "n_last + pos AS n_left", suffix_hash)


def _candidates_across_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Return cross-group pairs (`a`, `b`) that share a bucket and have suffixes long enough for the required overlap.

    Large buckets are joined as a grid of tiles, with all members as rows and those outside the largest group as columns.
    """
    group_sizes = members.groupBy("bucket", "component").count()
    grids = group_sizes.groupBy("bucket").agg(
        expr("max(struct(count, component)).component AS largest"),
        expr(f"ceil(sum(count) / {TILE_ROWS}) AS height"),
        expr(f"ceil((sum(count) - max(count)) / {TILE_ROWS}) AS width"),
    )
    grid_members = join_lookup(
        members, grids.filter("width > 0"), ["bucket"], "inner", row_id="node"
    )
    entry = "struct(node, component, size, n_left, component = largest AS is_inside)"
    tile_row = "pmod(hash(node), height) AS y"
    tile_col = "pmod(hash(node), width) AS x"
    left = grid_members.selectExpr(
        "bucket", tile_row, "explode(sequence(0, width - 1)) AS x", f"{entry} AS a"
    )
    right = grid_members.selectExpr(
        "bucket", "explode(sequence(0, height - 1)) AS y", tile_col, f"{entry} AS b"
    )
    can_overlap = least("a.n_left", "b.n_left") >= _min_required_overlap(
        col("a.size"), col("b.size"), threshold
    )
    pairs = left.join(
        right.filter("NOT b.is_inside").hint("merge"), ["bucket", "y", "x"]
    ).filter(can_overlap)
    return pairs.filter("a.is_inside OR a.component < b.component").selectExpr(
        "a.node AS a", "b.node AS b"
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct candidate pairs (`a`, `b`) whose Jaccard similarity reaches the threshold.

    `a_left` and `b_left` are the lengths of each set's shortest suffix that contains the required overlap.
    """
    joined = pairs = materialize(candidates.distinct())
    for side, other in ("ab", "ba"):
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS {side}_size", f"signatures AS {side}_set"
        )
        joined = join_skewed(
            joined, side_sets, [side], "inner", row_id=other, same_keys=pairs
        )
    min_overlap = _min_required_overlap(col("a_size"), col("b_size"), threshold)
    overlap = array_intersect("a_set", "b_set")
    cutoff_signature = try_element_at(
        overlap, -greatest(ceil(min_overlap), lit(1)).cast("int")
    )
    suffix_lengths = {
        f"{side}_left": F.size(f"{side}_set")
        + 1
        - array_position(f"{side}_set", cutoff_signature)
        for side in "ab"
    }
    return (
        joined.filter(F.size(overlap) >= min_overlap)
        .withColumns(suffix_lengths)
        .select("a", "b", *suffix_lengths)
    )


def _min_required_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    """Return the number of signatures two sets must share for their Jaccard similarity to reach the threshold."""
    return threshold / (1 + threshold) * (size + other_size) - _ROUNDING
