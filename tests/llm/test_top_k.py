"""Test top-k search against a brute-force reference."""

import numpy as np
import pytest

from tallyhawk.llm.ball_tree import HIGHEST, LOWEST, TopKSearch, build_ball_tree
from tallyhawk.llm.top_k import quantize_vector, top_inner_products
from tests.llm.support import sort_rows, collect_sorted_tuples

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "clash") for row in rows],
        "vec_id long, vector array<long>, score string",
    )


def brute_force_top_k(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        products = (
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-max(min(score, HIGHEST), LOWEST), vec_id)
            for score, vec_id in products
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(hits)


def search(ids, points, k, floor=LOWEST):
    return TopKSearch(
        ids, points, np.full(len(ids), floor), np.full(len(ids), HIGHEST), k
    )


def test_sharded_search_matches_brute_force_with_ties_and_duplicates(spark):
    points = np.random.default_rng(1).integers(-2, 3, (300, 4))
    points[::3] = 2
    rows = list(enumerate(points.tolist(), -50))
    actual_df = top_inner_products(
        create_vectors_df(spark, rows[::10]),
        create_vectors_df(spark, rows),
        shard_rows=25,
        block_rows=12,
    )
    assert collect_sorted_tuples(actual_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows[::10], rows, 5
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**53 + 1, 0, 5]),
        (5, [-(2**62), 1]),
    ]
    df = create_vectors_df(
        spark, [*valid_rows, valid_rows[0], (6, None), (7, [1, None]), (None, [9, 9])]
    )
    assert collect_sorted_tuples(
        top_inner_products(df, df, k=7), *RESULT_COLUMNS
    ) == brute_force_top_k(valid_rows, valid_rows, 7)


def test_empty_input_returns_no_hits(spark):
    assert (
        top_inner_products(
            create_vectors_df(spark, []), create_vectors_df(spark, [])
        ).collect()
        == []
    )


def test_quantization_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 1.0],),
        ([float("nan")],),
        ([float("-inf")],),
        ([1.0, None],),
        (None,),
    ]
    actual = (
        spark.createDataFrame(rows, "v array<float>")
        .select(quantize_vector("v"))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1, 256], None, None, None, None]


@pytest.mark.parametrize("spread", [1, 200])
def test_deep_ball_tree_matches_brute_force(spread):
    ids = np.arange(200)
    points = np.random.default_rng(2).integers(-spread, spread + 1, (200, 3))
    hits = search(ids[:40], points[:40], 3).run(
        build_ball_tree(ids, points, leaf_rows=4)
    )
    rows = list(enumerate(points.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:40], rows, 3)
    ]
    assert sorted(zip(*(column.tolist() for column in hits.values()))) == sorted(
        expected
    )


def test_bounds_prune_clustered_vectors_and_score_floor_prunes_further():
    rng = np.random.default_rng(3)
    ids = np.arange(4000)
    points = rng.integers(-200, 200, (20, 16))[ids % 20] + rng.integers(
        -3, 4, (4000, 16)
    )
    tree = build_ball_tree(ids, points, leaf_rows=32)
    baseline_search = search(ids[:20], points[:20], 5)
    search_with_floor = search(ids[:20], points[:20], 5, floor=10**7)
    baseline_search.run(tree)
    assert baseline_search.n_scored < 0.3 * 20 * 4000
    assert len(search_with_floor.run(tree)["score"]) == search_with_floor.n_scored == 0
