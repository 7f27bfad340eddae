"""Tests for isolation tree construction and for leaf index consistency with tree traversal."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhawk.operators.attribution import compute_feature_contributions
from tallyhawk.operators.forest import Forest, ForestParams, fit_forest, sample_per_tree
from tallyhawk.operators.scaling import Scaler, fit_scaler
from tallyhawk.operators.scoring import add_raw_score
from tallyhawk.operators.training import fit_detector
from tallyhawk.operators.trees import LEAF, LeafIndex, grow_tree
from tallyhawk.schemas import TREE_NODES
from tests.support import collect_column, get_physical_plan, collect_records, table

XY_SCHEMA = {"invoice_id": "string", "x": "double", "y": "double"}


def points(spark, values):
    return table(
        spark,
        XY_SCHEMA,
        [
            {"invoice_id": f"I{i:04d}", "x": x, "y": y}
            for i, (x, y) in enumerate(values)
        ],
    )


def node_table(nodes):
    return pa.Table.from_pylist(
        [dict(zip(TREE_NODES, node, strict=True)) for node in nodes]
    )


def sorted_nodes(forest):
    return sorted(tuple(node.values()) for node in forest.nodes.to_pylist())


def average_path_length(n):
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def test_single_tree_scores_match_hand_computed_values(spark):
    nodes = [
        (0, 1, 0, 0.0, 8),
        (0, 2, LEAF, 0.0, 5),
        (0, 3, 1, 1.0, 3),
        (0, 6, LEAF, 0.0, 2),
        (0, 7, LEAF, 0.0, 1),
    ]
    forest = Forest(
        Scaler(("x", "y"), (10.0, 0.0), (2.0, 3.0)), node_table(nodes), max_samples=8
    )
    scored_df = add_raw_score(
        points(spark, [(10.0, 9.0), (None, 9.0), (10.1, 3.0), (10.1, 3.1)]), forest
    )
    path_lengths = [1 + average_path_length(5), 1 + average_path_length(5), 2 + 1, 2]
    assert collect_column(scored_df, "raw_score") == pytest.approx(
        [2 ** (-length / average_path_length(8)) for length in path_lengths]
    )
    assert "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize("sample_size", [2, 3, 256, 1500])
def test_leaf_index_matches_tree_traversal(sample_size):
    rng = np.random.default_rng(sample_size)

    def generate_sample(n):
        return np.column_stack(
            [rng.random(n), rng.normal(size=n), rng.integers(0, 3, n), np.zeros(n)]
        )

    trees = [
        {node[0]: node[1:] for node in grow_tree(generate_sample(sample_size), rng)}
        for _ in range(7)
    ]
    nodes = node_table(
        (3 * t, node_no, *fields)
        for t, tree in enumerate(trees)
        for node_no, fields in tree.items()
    )
    boundary_rows = np.repeat(nodes["cut"].to_numpy()[:300, None], 4, axis=1)
    rows = np.vstack(
        [
            generate_sample(300),
            boundary_rows,
            np.full((1, 4), 1e300),
            np.full((1, 4), -1e300),
        ]
    )

    def compute_path_length(tree, row, node_no=1):
        feature, threshold, size = tree[node_no]
        return (
            average_path_length(size)
            if feature == LEAF
            else 1
            + compute_path_length(tree, row, 2 * node_no + (row[feature] > threshold))
        )

    expected = [
        sum(compute_path_length(tree, row) for tree in trees)
        / average_path_length(sample_size)
        for row in rows
    ]
    assert LeafIndex(nodes, 4, sample_size).total_path_length(rows) == pytest.approx(
        expected, rel=1e-12
    )


def test_tree_splits_until_max_depth_or_identical_rows():
    rng = np.random.default_rng(5)
    sample = np.column_stack(
        [
            rng.integers(0, 4, 200),
            np.ones(200),
            rng.choice([1.0, np.nextafter(1.0, 2), 7.0], 200),
        ]
    )
    rows_by_node = {1: sample}
    for node_no, feature, threshold, size in sorted(grow_tree(sample, rng)):
        rows = rows_by_node.pop(node_no)
        assert size == len(rows) > 0
        assert (feature == LEAF) == (node_no >= 256 or (rows == rows[0]).all())
        if feature != LEAF:
            rows_by_node[2 * node_no], rows_by_node[2 * node_no + 1] = (
                rows[rows[:, feature] <= threshold],
                rows[rows[:, feature] > threshold],
            )
    assert not rows_by_node


def test_trees_depend_on_seed_but_not_partitioning(spark):
    points_df = points(
        spark, np.random.default_rng(0).lognormal(size=(1200, 2)).tolist()
    )
    forest = fit_forest(points_df, ["x", "y"], ForestParams(n_trees=12))
    repartitioned_df = points_df.orderBy("y").repartition(5, "x")
    assert sorted_nodes(
        fit_forest(repartitioned_df, ["x", "y"], ForestParams(n_trees=12))
    ) == sorted_nodes(forest)
    assert sorted_nodes(
        fit_forest(points_df, ["x", "y"], ForestParams(n_trees=5))
    ) == sorted_nodes(forest.trees(0, 5))
    assert sorted_nodes(
        fit_forest(points_df, ["x", "y"], ForestParams(n_trees=12, seed=1))
    ) != sorted_nodes(forest)


@pytest.mark.parametrize("n_rows", [300, 5_000, 400_000])
def test_every_tree_gets_a_full_uniform_sample(spark, n_rows):
    sampled_rows = collect_records(
        sample_per_tree(spark.range(n_rows), n_rows, ForestParams(), ["id"])
    )
    distinct_pairs = {(row["tree_no"], row["id"]) for row in sampled_rows}
    assert Counter(tree_no for tree_no, _ in distinct_pairs) == dict.fromkeys(
        range(200), 256
    )
    decile_counts = Counter(10 * row["id"] // n_rows for row in sampled_rows)
    assert list(decile_counts.values()) == pytest.approx(
        [len(sampled_rows) / 10] * 10, rel=0.06
    )


def test_isolating_feature_has_largest_contribution(spark):
    training_points = np.random.default_rng(1).normal(size=(500, 2)).tolist()
    forest = fit_forest(
        points(spark, training_points), ["x", "y"], ForestParams(n_trees=30)
    )
    scored_df = add_raw_score(
        points(spark, [(9.0, 0.1), (-0.1, -9.0), (None, 9.0)]), forest
    )
    contributions = {
        (row.invoice_id, row.feature): row.contribution
        for row in compute_feature_contributions(scored_df, forest).collect()
    }
    assert contributions["I0000", "x"] > 0.1 > abs(contributions["I0000", "y"])
    assert contributions["I0001", "y"] > 0.1 > abs(contributions["I0001", "x"])
    assert contributions["I0002", "x"] == 0


def test_identical_rows_score_one_half_and_are_not_flagged(spark):
    detector = fit_detector(points(spark, [(0.1, None)] * 40), ["x", "y"])
    assert {(row.raw_score, row.is_flagged) for row in detector.scores.collect()} == {
        (0.5, 0)
    }


def test_scaler_uses_population_stddev_and_ignores_nulls(spark):
    assert fit_scaler(
        points(spark, [(1.0, 0.1), (5.0, 0.1), (None, 0.1)]), ["x", "y"]
    ) == Scaler(("x", "y"), mean=(3.0, 0.1), scale=(2.0, 1.0))


def test_fit_forest_rejects_fewer_than_two_rows(spark):
    with pytest.raises(ValueError, match="two rows"):
        fit_forest(points(spark, [(1.0, 1.0)]), ["x", "y"])


@pytest.mark.parametrize(
    "params",
    [{"n_trees": 0}, {"max_samples": 1}, {"contamination": 0.6}, {"n_trees": 10**6}],
)
def test_invalid_parameters_are_rejected(params):
    with pytest.raises(ValueError):
        ForestParams(**params)
