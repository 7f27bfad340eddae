"""Executor-side nearest-neighbour search: find the k-d tree cells within a radius, and search a single cell."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances that agree to this many decimals are ties.
DECIMALS = 9
DISTANCE_BATCH_SIZE = 2**18
# Up to this many points or probe-point pairs, a brute-force comparison is cheaper than another split.
SMALL_POINT_COUNT = 64
SMALL_PAIR_COUNT = 2**13


@dataclass(frozen=True)
class Cells:
    """A k-d tree whose leaves (cells) partition the space.

    Node k routes values up to `cuts[k]` on `axes[k]` to child `lower[k]`, and all others to child `lower[k] + 1`.
    The root is node 0, and a leaf's `lower` is 0. Differences along each axis are divided by its entry in `scales`.
    """

    scales: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    lower: np.ndarray

    @classmethod
    def of_sample(
        cls, sample: np.ndarray, scales: np.ndarray, leaf_size: int
    ) -> "Cells":
        """Build a tree by splitting a sample until each leaf has at most `leaf_size` vectors or cannot be split."""
        nodes, pending = [], {0: sample}
        while pending:
            next_node_id = len(nodes) + len(pending)
            points = pending.pop(len(nodes))
            axis, threshold = (
                _find_best_split(points, scales)
                if len(points) > leaf_size
                else (0, np.inf)
            )
            is_above = points[:, axis] > threshold
            is_split = 0 < is_above.sum() < len(points)
            nodes.append((axis, threshold, next_node_id if is_split else 0))
            if is_split:
                pending[next_node_id], pending[next_node_id + 1] = (
                    points[~is_above],
                    points[is_above],
                )
        return cls(scales, *map(np.array, zip(*nodes)))

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert a column of non-null vectors to a matrix with one vector per row."""
        return np.asarray(pc.list_flatten(vectors)).reshape(-1, len(self.scales))

    def home(self, vectors: pa.Array) -> pa.Array:
        """Return the ID of the cell that contains each vector."""
        points = self.matrix(vectors)
        cell_ids = np.zeros(len(vectors), np.int64)
        while len(rows := np.flatnonzero(self.lower[cell_ids])):
            nodes = cell_ids[rows]
            cell_ids[rows] = self.lower[nodes] + (
                points[rows, self.axes[nodes]] > self.cuts[nodes]
            )
        return pa.array(cell_ids)

    def boxes(self, extents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Compute each node's bounding box from the `low` and `high` corners of every non-empty `cell`."""
        lows, highs = (
            np.full((len(self.cuts), len(self.scales)), fill_value)
            for fill_value in (np.inf, -np.inf)
        )
        cell_ids = extents["cell"].to_numpy()
        lows[cell_ids], highs[cell_ids] = self.matrix(extents["low"]), self.matrix(
            extents["high"]
        )
        for node in np.flatnonzero(self.lower)[::-1]:
            children = slice(self.lower[node], self.lower[node] + 2)
            lows[node], highs[node] = lows[children].min(axis=0), highs[children].max(
                axis=0
            )
        return lows, highs

    def within(
        self, vectors: pa.Array, radii: pa.Array, lows: np.ndarray, highs: np.ndarray
    ) -> pa.Array:
        """For each vector, return all cells whose bounding box (see `boxes`) is within its search radius."""
        points = self.matrix(vectors)
        max_distances = radii.to_numpy()
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            in_range = self._reaches(
                points[rows], max_distances[rows], lows[nodes], highs[nodes]
            )
            rows, nodes = rows[in_range], nodes[in_range]
            is_leaf = self.lower[nodes] == 0
            matches.append((rows[is_leaf], nodes[is_leaf]))
            rows = np.repeat(rows[~is_leaf], 2)
            nodes = (self.lower[nodes[~is_leaf], None] + [0, 1]).ravel()
        rows, nodes = map(np.concatenate, zip(*matches))
        offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(points))))
        return pa.ListArray.from_arrays(offsets, nodes[np.argsort(rows, kind="stable")])

    def nearest(self, probes: pa.Table, points: pa.Table, k: int) -> pa.Table:
        """Return candidates that include each probe's `k` nearest neighbours within its `radius`, plus all ties.

        Points with the probe's own invoice ID are excluded.
        """
        probe_coords = self.matrix(probes["vector"])
        point_coords = self.matrix(points["vector"]).T.copy()
        ids = points["invoice_id"].combine_chunks()
        radii = probes["radius"].to_numpy().copy()
        point_codes = pc.index_in(ids, ids).to_numpy()
        probe_codes = pc.index_in(probes["invoice_id"], ids).fill_null(-1).to_numpy()

        def search_block(
            probe_idx: np.ndarray, point_idx: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            axes = zip(
                probe_coords[probe_idx].T,
                point_coords.take(point_idx, axis=1),
                self.scales,
            )
            distances = np.sqrt(
                sum(((x[:, None] - y) / scale) ** 2 for x, y, scale in axes)
            )
            rounded = distances.round(DECIMALS)
            rounded[probe_codes[probe_idx, None] == point_codes[point_idx]] = np.nan
            if len(point_idx) >= k:
                radii[probe_idx] = np.fmin(
                    np.partition(rounded, k - 1, axis=1)[:, k - 1], radii[probe_idx]
                )
            matches = np.nonzero(rounded <= radii[probe_idx, None])
            return (
                probe_idx[matches[0]],
                point_idx[matches[1]],
                distances[matches],
                rounded[matches],
            )

        candidates = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0))]
        with np.errstate(over="ignore"):
            # The first pass searches near each probe, only to shrink its search radius.
            for block in self._blocks(probe_coords, point_coords, radii, enough=k):
                search_block(*block)
            candidates += (
                search_block(*block)
                for block in self._blocks(
                    probe_coords, point_coords, radii, enough=len(points)
                )
            )
        probe_idx, point_idx, distances, rounded = map(np.concatenate, zip(*candidates))
        pairs = {
            "probe": probes["probe"].take(probe_idx),
            "invoice_id": ids.take(point_idx),
        }
        return pa.table({**pairs, "distance": distances, "rounded": rounded}).filter(
            rounded <= radii[probe_idx]
        )

    def _blocks(
        self,
        probe_coords: np.ndarray,
        point_coords: np.ndarray,
        radii: np.ndarray,
        enough: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Split the points into small blocks, and yield the indices of each block's in-range probes and its points.

        A probe skips the far side of a split if its own side has more than `enough` points. The caller may shrink
        `radii` during iteration.
        """
        stack = [(np.arange(len(probe_coords)), np.arange(point_coords.shape[1]))]
        while stack:
            probe_idx, point_idx = stack.pop()
            if not len(probe_idx) or not len(point_idx):
                continue
            block_coords = point_coords.take(point_idx, axis=1)
            low = block_coords.min(axis=1)
            high = block_coords.max(axis=1)
            probe_idx = probe_idx[
                self._reaches(probe_coords[probe_idx], radii[probe_idx], low, high)
            ]
            axis = ((high - low) / self.scales).argmax()
            threshold = low[axis] / 2 + high[axis] / 2
            is_above = block_coords[axis] > threshold
            if (
                len(point_idx) > SMALL_POINT_COUNT
                and len(probe_idx) * len(point_idx) > SMALL_PAIR_COUNT
                and 0 < is_above.sum() < len(point_idx)
            ):
                for side in (False, True):
                    child_point_idx = point_idx[is_above == side]
                    must_cross = len(point_idx) - len(child_point_idx) <= enough
                    stack.append(
                        (
                            probe_idx[
                                must_cross
                                | ((probe_coords[probe_idx, axis] > threshold) == side)
                            ],
                            child_point_idx,
                        )
                    )
            else:
                step = DISTANCE_BATCH_SIZE // len(point_idx) + 1
                yield from (
                    (probe_idx[start : start + step], point_idx)
                    for start in range(0, len(probe_idx), step)
                )

    def _reaches(
        self, points: np.ndarray, radii: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Check whether each bounding box is within its point's search radius, with a tolerance for rounding."""
        with np.errstate(over="ignore", invalid="ignore"):
            axis_distances = (
                np.fmax(np.fmax(low - points, points - high), 0) / self.scales
            )
            return (
                np.sqrt((axis_distances**2).sum(axis=1))
                <= radii * (1 + 1e-9) + 10.0**-DECIMALS
            )


def _find_best_split(points: np.ndarray, scales: np.ndarray) -> tuple[int, float]:
    """Return the axis and threshold that maximise variance reduction, with at least two vectors on each side.

    Unlike a median split, this isolates small, distant clusters, which is where outlier probes search.
    """
    values = np.sort(points, axis=0)
    n_below = np.arange(2, len(points) - 1)[:, None]
    with np.errstate(over="ignore", invalid="ignore"):
        sums = np.cumsum((values - values.mean(axis=0)) / scales, axis=0)[1:-2]
        gains = np.nan_to_num(np.abs(sums) / np.sqrt(n_below * (len(points) - n_below)))
    below, above = values[1:-2], values[2:-1]
    split_idx, axis = np.unravel_index(
        np.where(below < above, gains, -1).argmax(), gains.shape
    )
    return axis, below[split_idx, axis] / 2 + above[split_idx, axis] / 2
