"""Executor-side isolation tree routines: build a tree from a sample, and look up the leaves for a batch of rows.

Follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). The root is node 1, and the children of
node k are 2k (values at or below the split threshold) and 2k + 1.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1
EULER_GAMMA = 0.5772156649
WORD_BITS = 64
# Small enough for a batch's bitsets to stay in the CPU cache.
ROWS_PER_STEP = 256
MAX_SHARED_BIT_SETS = 400


def expected_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the average number of additional splits needed to isolate one of `n_rows` rows."""
    n = np.maximum(n_rows, 2)
    return np.where(
        np.less_equal(n_rows, 2),
        n_rows - 1.0,
        2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n,
    )


def grow_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, int, float, int]]:
    """Yield `(node_no, feature_pos, cut, n_samples)` for each tree node. The result is independent of row order."""
    max_depth = (len(sample) - 1).bit_length()
    stack = [(1, sample)]
    while stack:
        node_no, rows = stack.pop()
        split = (
            _draw_split(rows, rng) if len(rows) > 1 and node_no < 2**max_depth else None
        )
        if split is None:
            yield node_no, LEAF, 0.0, len(rows)
            continue
        feature, threshold = split
        yield node_no, feature, threshold, len(rows)
        left_mask = rows[:, feature] <= threshold
        stack += [(2 * node_no + 1, rows[~left_mask]), (2 * node_no, rows[left_mask])]


def _draw_split(rows: np.ndarray, rng: np.random.Generator) -> tuple[int, float] | None:
    mins = rows.min(axis=0).tolist()
    maxs = rows.max(axis=0).tolist()
    splittable_features = [
        feature for feature, low in enumerate(mins) if low < maxs[feature]
    ]
    if not splittable_features:
        return None
    feature = splittable_features[int(rng.random() * len(splittable_features))]
    low, high = mins[feature], maxs[feature]
    sampled = low + rng.random() * (high - low)
    # The low-order bits of a mean depend on summation order. Rounding to float32 keeps them out of the threshold.
    return feature, next(
        value
        for value in (float(np.float32(sampled)), sampled, low)
        if low <= value < high
    )


class LeafIndex:
    """Bitset index that finds a row's leaf in every tree without traversing the trees.

    Each leaf is a bounding box with one interval per feature. For each feature and each bin between adjacent split
    thresholds, a bitset marks the leaves that cover the bin. ANDing a row's bitsets leaves exactly one bit per tree.
    """

    def __init__(self, nodes: pa.Table, n_features: int, max_samples: int):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree, node, feature, threshold = (
            nodes[col].to_numpy()
            for col in ("tree_no", "node_no", "feature_pos", "cut")
        )
        _, tree = np.unique(tree, return_inverse=True)
        leaves = np.flatnonzero(feature == LEAF)
        lower, upper = _leaf_boxes(tree, node, feature, threshold, n_features)

        # Trees are word-aligned, so at most one bit per word survives the AND. Position 64 means no bit is set.
        bit = (
            np.arange(len(leaves)) - np.searchsorted(tree[leaves], tree[leaves])
        ) % WORD_BITS
        word = np.cumsum(bit == 0) - 1
        mask = np.uint64(1) << bit.astype(np.uint64)
        path_length = np.floor(np.log2(node[leaves])) + expected_path_length(
            nodes["n_samples"].to_numpy()[leaves]
        )
        self._lengths = np.zeros((word[-1] + 1, WORD_BITS + 1))
        self._lengths[word, bit] = path_length / expected_path_length(max_samples)

        self._cuts, self._covering = [], []
        for feature_idx in range(n_features):
            edges = np.unique(
                np.concatenate([[-np.inf, np.inf], threshold[feature == feature_idx]])
            )
            toggles = np.zeros((len(edges), len(self._lengths)), np.uint64)
            np.bitwise_xor.at(
                toggles, (np.searchsorted(edges, lower[feature_idx]), word), mask
            )
            np.bitwise_xor.at(
                toggles, (np.searchsorted(edges, upper[feature_idx]), word), mask
            )
            self._cuts.append(edges[1:-1])
            self._covering.append(
                np.bitwise_xor.accumulate(toggles, axis=0, out=toggles)
            )

    def total_path_length(self, scaled: np.ndarray) -> np.ndarray:
        """Sum each row's path lengths over all trees, normalized by the expected path length of a full sample."""
        (first_bitsets, first_idx), *other_tables = self._bit_sets(scaled)
        word_offsets = np.arange(len(self._lengths)) * (WORD_BITS + 1)
        totals = np.empty(len(scaled))
        for start in range(0, len(scaled), ROWS_PER_STEP):
            batch = slice(start, start + ROWS_PER_STEP)
            leaf_mask = first_bitsets.take(first_idx[batch], axis=0)
            for bitsets, idx in other_tables:
                leaf_mask &= bitsets.take(idx[batch], axis=0)
            bit = np.bitwise_count(leaf_mask - np.uint64(1))
            totals[batch] = self._lengths.take(word_offsets + bit).sum(axis=1)
        return totals

    def _bit_sets(self, scaled: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bitset tables, each with the rows' indices into it. Low-cardinality features share one table."""
        shared_bitsets = ~np.zeros((1, len(self._lengths)), np.uint64)
        shared_idx = np.zeros(len(scaled), np.intp)
        for thresholds, bitsets, values in zip(
            self._cuts, self._covering, scaled.T, strict=True
        ):
            bin_idx = np.searchsorted(thresholds, values)
            is_occupied = np.bincount(bin_idx) > 0
            if len(shared_bitsets) * is_occupied.sum() > MAX_SHARED_BIT_SETS:
                yield bitsets, bin_idx
                continue
            shared_bitsets = np.vstack(
                shared_bitsets[:, None] & bitsets[np.flatnonzero(is_occupied)]
            )
            shared_idx = (
                shared_idx * is_occupied.sum() + (np.cumsum(is_occupied) - 1)[bin_idx]
            )
        yield shared_bitsets, shared_idx


def _leaf_boxes(
    tree: np.ndarray,
    node: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive lower and inclusive upper bounds per feature and leaf. Nodes must be sorted."""
    stride = node.max() + 1
    node_key = tree * stride + node
    parent = np.searchsorted(node_key, tree * stride + node // 2)
    current = np.flatnonzero(feature == LEAF)
    leaf = np.arange(len(current))
    lower = np.full((n_features, len(leaf)), -np.inf)
    upper = np.full((n_features, len(leaf)), np.inf)
    while (has_parent := node[current] > 1).any():
        current = current[has_parent]
        leaf = leaf[has_parent]
        is_right = node[current] % 2 == 1
        current = parent[current]
        bound_idx = feature[current], leaf
        lower[bound_idx] = np.maximum(
            lower[bound_idx], np.where(is_right, threshold[current], -np.inf)
        )
        upper[bound_idx] = np.minimum(
            upper[bound_idx], np.where(is_right, np.inf, threshold[current])
        )
    return lower, np.maximum(lower, upper)
