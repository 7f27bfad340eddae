"""Exact maximum inner product search in one shard of integer vectors.

See Ram and Gray, "Maximum inner-product search using cone trees", 2012.
"""

from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 256
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
# Relative padding for each radius, well above any floating-point rounding error.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Ball:
    """A ball tree node whose vectors lie within `radius` of `centre`.

    Internal nodes have two `children`. Leaves store the `ids` and `points`.
    """

    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    def upper_bounds(self, queries: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any vector in this node."""
        return np.maximum(queries @ self.centre + query_norms * self.radius, LOWEST)


def build_ball_tree(
    ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> Ball:
    """Build a ball tree by recursively splitting at the median along the axis between two distant points."""
    float_points = points.astype(float)
    centre = float_points.mean(axis=0)
    distances = np.linalg.norm(float_points - centre, axis=1)
    radius = distances.max() * (1 + _MARGIN) + np.linalg.norm(centre) * _MARGIN
    if len(ids) <= leaf_rows:
        return Ball(centre, radius, ids=ids, points=points)
    pivot_a = float_points[distances.argmax()]
    pivot_b = float_points[np.linalg.norm(float_points - pivot_a, axis=1).argmax()]
    halves = np.array_split(np.lexsort([ids, float_points @ (pivot_b - pivot_a)]), 2)
    return Ball(
        centre,
        radius,
        tuple(build_ball_tree(ids[half], points[half], leaf_rows) for half in halves),
    )


class TopKSearch:
    """Branch-and-bound top-k search for a batch of queries, ranking hits by score descending, then id ascending.

    Each query's results are initialised with `k` copies of its floor (its kth best hit from other shards), so only
    hits that outrank the floor are accepted.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        k: int,
    ):
        self._query_ids, self._queries = ids, queries
        self._places = queries.astype(float)
        self._lengths = np.linalg.norm(self._places, axis=1)
        self._floor_scores = floor_scores[:, None]
        self._floor_ids = floor_ids[:, None]
        self._scores, self._ids = self._floor_scores.repeat(
            k, axis=1
        ), self._floor_ids.repeat(k, axis=1)
        self.n_scored = 0

    def run(self, tree: Ball) -> dict[str, np.ndarray]:
        """Search a tree and return the `query_id`, `vec_id` and `score` of the top hits above each query's floor."""
        self._visit(
            tree,
            np.arange(len(self._queries)),
            tree.upper_bounds(self._places, self._lengths),
        )
        is_new = (self._scores != self._floor_scores) | (self._ids != self._floor_ids)
        query_ids = self._query_ids[is_new.nonzero()[0]]
        return {
            "query_id": query_ids,
            "vec_id": self._ids[is_new],
            "score": self._scores[is_new],
        }

    def _visit(self, node: Ball, rows: np.ndarray, bounds: np.ndarray) -> None:
        """Search a subtree, pruning queries whose upper bound is below their kth best score.

        Each query visits the child with the higher bound first.
        """
        rows = rows[bounds >= self._scores[rows, -1]]
        if not len(rows):
            return
        if not node.children:
            self._offer(rows, node.ids, self._products(node, rows))
            return
        left, right = node.children
        l_bounds, r_bounds = (
            child.upper_bounds(self._places[rows], self._lengths[rows])
            for child in node.children
        )
        left_first = l_bounds >= r_bounds
        self._visit(left, rows[left_first], l_bounds[left_first])
        self._visit(right, rows, r_bounds)
        self._visit(left, rows[~left_first], l_bounds[~left_first])

    def _products(self, leaf: Ball, rows: np.ndarray) -> np.ndarray:
        """Compute the inner products of the selected queries with a leaf's vectors.

        Float64 is only exact below 2^53, so larger products use Python integers and are clamped to the int64 range.
        """
        self.n_scored += len(rows) * len(leaf.ids)
        if (
            self._lengths[rows].max() * (np.linalg.norm(leaf.centre) + leaf.radius)
            < 2**52
        ):
            return (self._places[rows] @ leaf.points.T.astype(float)).astype(np.int64)
        exact_products = self._queries[rows].astype(object) @ leaf.points.T.astype(
            object
        )
        return exact_products.clip(LOWEST, HIGHEST).astype(np.int64)

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_scores = self._scores[rows, -1:]
        kth_ids = self._ids[rows, -1:]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        hit_rows, hit_columns = np.nonzero(
            is_better & (ids != self._query_ids[rows, None])
        )
        k = self._scores.shape[1]
        updated_rows = rows[np.unique(hit_rows)]
        all_rows = np.concatenate([updated_rows.repeat(k), rows[hit_rows]])
        all_scores = np.concatenate(
            [self._scores[updated_rows].ravel(), scores[hit_rows, hit_columns]]
        )
        all_ids = np.concatenate([self._ids[updated_rows].ravel(), ids[hit_columns]])
        order = np.lexsort([all_ids, ~all_scores, all_rows])
        top_k = order[
            np.searchsorted(all_rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self._scores[updated_rows], self._ids[updated_rows] = (
            all_scores[top_k],
            all_ids[top_k],
        )
