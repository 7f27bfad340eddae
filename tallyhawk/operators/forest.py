"""Distributed isolation forest training and scoring.

A forest's size is bounded by its parameters (at most `n_trees * (2 * max_samples - 1)` nodes), regardless of data
volume. The forest is checked against `MAX_NODES` and broadcast, so scoring needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, expr, lit, row_number, when

from tallyhawk.functions.draws import SeededRandom
from tallyhawk.operators.scaling import Scaler, count_and_fit_scaler
from tallyhawk.operators.trees import LeafIndex, grow_tree
from tallyhawk.schemas import TREE_NODES, to_ddl

MAX_NODES = 2_000_000
# Leaf index size is quadratic in the node count, so forests are indexed in chunks of about this many nodes.
NODES_PER_INDEX = 30_000
# Together with `MAX_NODES`, bounds the broadcast size per scoring step and the index memory per task.
MAX_FORESTS_AT_ONCE = 8


@dataclass(frozen=True)
class ForestParams:
    """Isolation forest hyperparameters. `contamination` is the fraction of training rows the threshold should flag."""

    n_trees: int = 200
    max_samples: int = 256
    contamination: float = 0.03
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_trees < 1 or self.max_samples < 2 or self.seed < 0:
            raise ValueError(
                "a forest needs at least one tree, two rows per tree and a seed that is not negative"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")
        if self.n_trees * (2 * self.max_samples - 1) > MAX_NODES:
            raise ValueError(
                f"so many trees and rows per tree could give more than {MAX_NODES} nodes"
            )


@dataclass(frozen=True)
class Forest:
    """A fitted forest: its tree nodes (see `schemas.TREE_NODES`) and the scaler their split thresholds assume."""

    scaler: Scaler
    nodes: pa.Table
    max_samples: int

    def __post_init__(self) -> None:
        if not 0 < len(self.nodes) <= MAX_NODES:
            raise ValueError(f"a forest must have between 1 and {MAX_NODES} nodes")

    @property
    def n_trees(self) -> int:
        """The number of distinct trees."""
        return pc.count_distinct(self.nodes["tree_no"]).as_py()

    def trees(self, start: int, stop: int) -> "Forest":
        """Return a forest containing only the trees with `start <= tree_no < stop`."""
        return replace(
            self,
            nodes=self.nodes.filter(
                (pc.field("tree_no") >= start) & (pc.field("tree_no") < stop)
            ),
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame."""
        return spark.createDataFrame(self.nodes.combine_chunks(), to_ddl(TREE_NODES))


def fit_forest(
    df: DataFrame,
    feature_cols: Sequence[str],
    params: ForestParams = ForestParams(),
    key_cols: Sequence[str] = ("invoice_id",),
    measured: tuple[int, Scaler] | None = None,
) -> Forest:
    """Fit trees with `grow_trees` and collect them into a `Forest` for scoring."""
    nodes, scaler = grow_trees(df, feature_cols, params, key_cols, measured)
    arrow_nodes = nodes.toArrow()
    return Forest(
        scaler, arrow_nodes, max_samples=pc.max(arrow_nodes["n_samples"]).as_py()
    )


def grow_trees(
    df: DataFrame,
    feature_cols: Sequence[str],
    params: ForestParams = ForestParams(),
    key_cols: Sequence[str] = ("invoice_id",),
    measured: tuple[int, Scaler] | None = None,
) -> tuple[DataFrame, Scaler]:
    """Scale the features and fit each tree on its own uniform sample on the executors. Return the nodes and scaler.

    `key_cols` must uniquely identify a row. The same data and seed give the same trees under any partitioning, and a
    smaller forest is a prefix of a larger one. `df` is scanned more than once, so it should be materialized.
    Pass `measured` to reuse a precomputed row count and scaler.
    """
    n_rows, scaler = measured or count_and_fit_scaler(df, feature_cols)
    if n_rows < 2:
        raise ValueError(f"an isolation forest needs at least two rows, not {n_rows}")
    seed, node_columns = params.seed, list(TREE_NODES)

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_no = sample["tree_no"][0].as_py()
        values = np.column_stack([sample[name].to_numpy() for name in feature_cols])
        node_no, feature, threshold, n_samples = zip(
            *grow_tree(values, np.random.default_rng([seed, tree_no])), strict=True
        )
        arrays = [
            [tree_no] * len(node_no),
            node_no,
            pa.array(feature, pa.int32()),
            threshold,
            pa.array(n_samples, pa.int32()),
        ]
        return pa.table(arrays, names=node_columns)

    samples = sample_per_tree(
        df.select(*key_cols, *feature_cols), n_rows, params, key_cols
    )
    return (
        scaler.transform(samples.drop(*key_cols))
        .groupBy("tree_no")
        .applyInArrow(fit_tree, to_ddl(TREE_NODES)),
        scaler,
    )


def sample_per_tree(
    df: DataFrame, n_rows: int, params: ForestParams, key_cols: Sequence[str]
) -> DataFrame:
    """Sample rows for each `tree_no`. Shuffle volume scales with the sample size rather than the table size.

    Rows are randomly assigned to pools sized to hold a full sample (the probability of falling short is below
    1e-25). Tree t samples from pool `t % n_pools`, so most pools are unused on a large table.
    """
    n_pools = max(n_rows // max(2 * params.max_samples, params.max_samples + 256), 1)
    pooled = df.withColumn(
        "pool", SeededRandom(params.seed, key_cols).index("pool", n_pools)
    ).filter(f"pool < {params.n_trees}")
    candidates = pooled.withColumn(
        "tree_no", expr(f"explode(sequence(pool, {params.n_trees - 1}L, {n_pools}L))")
    )
    random_order_window = Window.partitionBy("tree_no").orderBy(
        SeededRandom(params.seed, ["tree_no", *key_cols]).bits("sample"), *key_cols
    )
    # An explicit partition count stops AQE from coalescing these small but compute-heavy groups into one task.
    n_partitions = min(params.n_trees, df.sparkSession.sparkContext.defaultParallelism)
    ranked = candidates.repartition(n_partitions, "tree_no").withColumn(
        "draw_no", row_number().over(random_order_window)
    )
    return ranked.filter(f"draw_no <= {params.max_samples}").drop("pool", "draw_no")


def collect_nodes(nodes: DataFrame) -> pa.Table:
    """Collect at most `MAX_NODES + 1` tree nodes, so an oversized table can be detected without loading all of it."""
    return nodes.limit(MAX_NODES + 1).toArrow()


def raw_score(path_length: Column) -> Column:
    """Convert a mean path length to an isolation score from 0 to 1. Higher is more anomalous; 0.5 is neutral."""
    return F.pow(lit(2.0), -path_length)


def mean_path_length(
    spark: SparkSession, forest: Forest, vector: Column | None = None
) -> Column:
    """Return each row's mean path length, normalized by the expected path length.

    `vector` holds the unscaled features and defaults to an array of the scaler's columns.
    """
    vector = array(*forest.scaler.columns) if vector is None else vector
    return mean_path_length_by_choice(spark, [forest], lit(0), vector)


def mean_path_length_by_choice(
    spark: SparkSession, forests: Sequence[Forest], selector: Column, vector: Column
) -> Column:
    """Return the mean path length of each row's unscaled feature vector in `forests[selector]`.

    The vector length must match that forest's feature count. Missing values are imputed with the mean, and a null
    selector yields null. All such columns in one projection share a single round trip to the Python worker.
    """
    if len(forests) > MAX_FORESTS_AT_ONCE:
        raise ValueError(
            f"one step can choose among {MAX_FORESTS_AT_ONCE} forests at most"
        )
    broadcasts = [
        spark.sparkContext.broadcast(
            (
                _partition_nodes(forest.nodes),
                forest.scaler.mean,
                forest.scaler.scale,
                forest.max_samples,
                forest.n_trees,
            )
        )
        for forest in forests
    ]
    # Each task gets its own copy of this cache and builds a forest's leaf indexes on first use.
    index_cache: dict[int, list[LeafIndex]] = {}

    def compute_path_lengths(forest_id: int, vectors: pa.Array) -> np.ndarray:
        chunks, mean, scale, max_samples, n_trees = broadcasts[forest_id].value
        if forest_id not in index_cache:
            index_cache[forest_id] = [
                LeafIndex(chunk, len(mean), max_samples) for chunk in chunks
            ]
        values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean))
        with np.errstate(over="ignore"):
            scaled = np.nan_to_num((values - mean) / scale)
        return (
            sum(index.total_path_length(scaled) for index in index_cache[forest_id])
            / n_trees
        )

    @arrow_udf("double")
    def path_length(selectors: pa.Array, vectors: pa.Array) -> pa.Array:
        forest_ids = selectors.fill_null(-1).to_numpy()
        lengths = np.zeros(len(forest_ids))
        for forest_id in np.unique(forest_ids[forest_ids >= 0]):
            row_mask = forest_ids == forest_id
            lengths[row_mask] = compute_path_lengths(
                forest_id, vectors.filter(row_mask)
            )
        return pa.array(lengths, mask=forest_ids < 0)

    return path_length(
        selector.cast("int"), when(selector.isNotNull(), vector.cast("array<double>"))
    )


def _partition_nodes(nodes: pa.Table) -> list[pa.Table]:
    """Split the nodes into chunks of about `NODES_PER_INDEX` nodes, each holding complete, consecutive trees."""
    _, node_to_tree, tree_sizes = np.unique(
        nodes["tree_no"].to_numpy(), return_inverse=True, return_counts=True
    )
    node_to_chunk = ((np.cumsum(tree_sizes) - tree_sizes) // NODES_PER_INDEX)[
        node_to_tree
    ]
    return [
        nodes.filter(node_to_chunk == chunk_id).combine_chunks()
        for chunk_id in np.unique(node_to_chunk)
    ]
