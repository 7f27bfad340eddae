"""Tests for lattice decoding, LSH recall, and embedding deduplication against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyhawk.llm import embedding_dedup
from tallyhawk.llm.cell_sieve import find_candidate_cells
from tallyhawk.llm.embedding_dedup import embedding_groups
from tallyhawk.llm.lattice import (
    calibrate_hash,
    nearest_lattice_points,
    shortest_vectors,
)
from tests.event_log import recorded_work
from tests.llm.support import sort_rows, reference_component_ids, collect_sorted_tuples

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, value string, kept string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    neighbor_offsets = shortest_vectors()
    samples = np.random.default_rng(0).uniform(-5, 5, (2000, 8))
    points = nearest_lattice_points(samples)
    assert (
        len(neighbor_offsets) == 240
        and (points.sum(axis=1) % 2 == 0).all()
        and (np.ptp(points % 1, axis=1) == 0).all()
    )
    assert ((samples - points) @ neighbor_offsets.T <= 1 + 1e-9).all()


@pytest.mark.parametrize(
    ("threshold", "n_vectors"), [(0.95, 500), (0.95, 10**7), (0.8, 10**5)]
)
def test_hash_has_high_recall_at_similarity_threshold(threshold, n_vectors):
    rng = np.random.default_rng(1)
    lattice = calibrate_hash(threshold, 0.99, n_vectors, seed=5)
    vectors = normalize_vectors(rng.standard_normal((600, 48)))
    tables = zip(
        lattice.cells(vectors), lattice.cells(rotate_to_cosine(vectors, threshold, rng))
    )
    has_collision = np.any(
        [((a == b[:, :1]) | (b == a[:, :1])).any(axis=1) for a, b in tables], axis=0
    )
    assert has_collision.mean() >= 0.97


def test_candidates_include_all_shared_cells_with_few_false_positives(spark):
    rng = np.random.default_rng(3)
    lattice = calibrate_hash(0.95, 0.99, 900, seed=5)
    base_vectors = normalize_vectors(rng.standard_normal((700, 32)))
    cluster = rotate_to_cosine(np.tile(base_vectors[0], (120, 1)), 0.999, rng)
    vectors = np.vstack(
        [base_vectors, rotate_to_cosine(base_vectors[:80], 0.95, rng), cluster]
    )
    entries = [
        (key, node, probe == 0)
        for keys in lattice.cells(vectors)
        for (node, probe), key in np.ndenumerate(keys)
    ]
    home_cells = {key for key, _, is_home in entries if is_home}
    cell_counts = Counter(key for key, _, _ in entries)
    expected = {
        entry
        for entry in entries
        if entry[0] in home_cells and cell_counts[entry[0]] > 1
    }

    nodes_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "node long, value array<double>"
    )
    candidates = {
        tuple(row)
        for row in find_candidate_cells(nodes_df, len(vectors), lattice).collect()
    }
    assert (
        expected <= candidates <= set(entries)
        and len(candidates - expected) < len(entries) / 100
    )


@pytest.mark.parametrize("patches_per_cell", [embedding_dedup.PATCHES_PER_CELL, 2])
def test_groups_match_brute_force_for_clusters_duplicates_chains_and_near_misses(
    spark, monkeypatch, patches_per_cell
):
    monkeypatch.setattr(embedding_dedup, "PATCHES_PER_CELL", patches_per_cell)
    rng = np.random.default_rng(2)
    seeds = normalize_vectors(rng.standard_normal((40, 32)))
    chain = [seeds[0]]
    for _ in range(8):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    cluster_specs = [(seeds[1], 50, 0.997), (seeds[1], 9, 0.96), (seeds[2], 30, 0.975)]
    clusters = [
        rotate_to_cosine(np.tile(center, (size, 1)), cosine, rng)
        for center, size, cosine in cluster_specs
    ]
    near_misses = rotate_to_cosine(seeds[10:], 0.9499, rng)
    vectors = np.vstack(
        [
            seeds,
            chain,
            *clusters,
            clusters[2][:4],
            np.tile(seeds[3], (60, 1)),
            7 * seeds[4:6],
            near_misses,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    groups = reference_component_ids(ids, lambda i, j: adjacency[i, j])
    expected = [
        (i, int(row.sum()) - 1, group, i == group)
        for i, row, group in zip(ids, adjacency, groups)
    ]
    result_df = embedding_groups(
        embeddings(spark, zip(ids, vectors.tolist())), tile_rows=8
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(expected)


def test_shuffled_rows_scale_linearly_with_chain_length(spark):
    def count_shuffled_rows(length):
        rng = np.random.default_rng(4)
        chain = [normalize_vectors(rng.standard_normal((1, 32)))[0]]
        for _ in range(length - 1):
            chain.append(rotate_to_cosine(chain[-1], 0.985, rng))
        with recorded_work(spark) as metrics:
            rows = embedding_groups(
                embeddings(spark, enumerate(np.array(chain).tolist())), tile_rows=4
            ).collect()
        n_links = (np.array(chain) @ np.array(chain).T >= 0.95).sum() - length
        assert {row.component_id for row in rows} == {0} and 0.999 <= sum(
            row.n_links for row in rows
        ) / n_links <= 1
        return metrics.shuffled_rows

    assert count_shuffled_rows(2000) < 6 * count_shuffled_rows(500)


def test_handles_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    at_threshold = [(10, [1.0]), (11, [19.0, 5.0, 3.0, 2.0, 1.0])]
    extreme = [(20, [0.0, -1e300]), (21, [0.0, -1e-300]), (None, [0.0, -1.0])]
    duplicates = [(30, [0.0, 0.0, 1.0])] * 2
    result_df = embedding_groups(
        embeddings(spark, [*enumerate(invalid), *at_threshold, *extreme, *duplicates])
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sort_rows(
        [(i, 0, i, True) for i in range(len(invalid))]
        + [
            (10, 1, 10, True),
            (11, 1, 10, False),
            (20, 2, 20, True),
            (21, 2, 20, False),
            (None, 2, 20, False),
        ]
        + [(30, 1, 30, True)] * 2
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(embeddings(spark, [])).collect() == []
