"""Connected components by iterative graph contraction, materializing each intermediate graph in a shared table.

See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhawk.operators.joins import join_lookup, join_skewed
from tallyhawk.sources.scratch import materialize


def label_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its `component`, a representative node.

    Each iteration merges every node into the minimum of itself and its neighbours. The ordering alternates between
    node id, which contracts a star in one step, and a reseeded hash, which shrinks any graph by a constant fraction.
    """
    mappings: list[DataFrame] = []
    edges = _normalize_edges(input_edges)
    while not edges.isEmpty():
        mappings.append(_select_merge_targets(edges, len(mappings)))
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mappings[-1], edges),
                "b",
                mappings[-1],
                edges,
            )
        )
    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "component", labels, mapping))
    return labels


def assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `component_id` to each `node`: the minimum `first_id` in its component."""
    min_ids = (
        labels.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest_id"))
    )
    node_min_ids = join_lookup(
        labels, min_ids, ["component"], "inner", row_id="node"
    ).select("node", "smallest_id")
    component_id = coalesce("smallest_id", "first_id").alias("component_id")
    return nodes.join(node_min_ids, "node", "left").select(*nodes.columns, component_id)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(node_col: str):
        return xxhash64(node_col, lit(iteration)) if iteration % 2 else col(node_col)

    min_endpoint = when(sort_key("a") <= sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return materialize(
        candidates.groupBy("node").agg(
            min_by("offer", sort_key("offer")).alias("component")
        )
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, materialized_df: DataFrame
) -> DataFrame:
    """Replace the nodes in `node_col` with their merge targets. Skewed keys are detected from `materialized_df`."""
    lookup = mapping.select(
        col("node").alias(node_col), col("component").alias("merged")
    )
    (other_col,) = set(df.columns) - {node_col}
    joined = join_skewed(
        df, lookup, [node_col], row_id=other_col, same_keys=materialized_df
    )
    return joined.withColumn(node_col, coalesce("merged", node_col)).select(*df.columns)
