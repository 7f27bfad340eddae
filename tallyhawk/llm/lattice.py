"""Locality-sensitive hashing (LSH) with the E8 lattice, the best known quantizer in eight dimensions.

See Conway and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes", 1982, and Jégou et
al., "Query adaptative locality sensitive hashing", 2008.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

# Projections are scaled so that two vectors at the threshold differ by this much per coordinate, on average.
THRESHOLD_STEP = 0.16
PROBES = 3
MIN_BLOCKS = 2
# Key length grows with the dataset until random collisions are this rare, provided MAX_TABLES is not exceeded.
EXPECTED_RANDOM_COLLISIONS = 0.01
MAX_TABLES = 128
CALIBRATION_PAIRS = 4000


def shortest_vectors() -> np.ndarray:
    """Return the 240 offsets from a lattice point to the neighbours whose Voronoi cells share a face with its own."""
    offsets = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return offsets[((offsets**2).sum(axis=1) == 2) & (offsets.sum(axis=1) % 2 == 0)]


_NEIGHBOUR_OFFSETS = shortest_vectors()
# For short rows, a dot product with ones is several times faster than `sum`.
_ONES = np.ones(8)


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point along the last axis: all integers or all half-integers, with an even sum."""
    blocks = points.reshape(-1, 8)
    integers = _nearest_even_sum(blocks)
    half_integers = _nearest_even_sum(blocks - 0.5) + 0.5
    is_integer_closer = (blocks - integers) ** 2 @ _ONES <= (
        blocks - half_integers
    ) ** 2 @ _ONES
    return np.where(is_integer_closer[:, None], integers, half_integers).reshape(
        points.shape
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH that randomly projects unit vectors onto `n_blocks` E8 lattices in each of `n_tables` tables."""

    scale: float
    n_blocks: int
    n_tables: int
    seed: int

    def cells(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each table's keys, one row per vector: its own cell, then the `PROBES` nearest neighbouring cells."""
        for table in range(self.n_tables):
            rng = np.random.default_rng([self.seed, table])
            multipliers = _random_multipliers(rng, self.n_blocks)
            shift = rng.uniform(0, 2, 8 * self.n_blocks)
            # Sampled last and in row-major order, so that zero-padding a vector does not change its cells.
            projection = rng.standard_normal((unit_vectors.shape[1], 8 * self.n_blocks))
            yield _cell_keys(
                unit_vectors @ projection * self.scale + shift, multipliers
            ) + table


def calibrate_hash(
    threshold: float, recall: float, n_vectors: int, seed: int
) -> LatticeHash:
    """Return a hash under which a pair with cosine similarity `threshold` collides with probability at least `recall`.

    The projections of a pair differ by Gaussian noise that depends only on their distance, so the per-table collision
    probability can be estimated from simulated noise, without reading the data.
    """
    rng = np.random.default_rng(seed)
    scale = THRESHOLD_STEP / max(math.sqrt(2 - 2 * threshold), 1e-6)
    cells_per_block = (1 + 4 * math.pi * scale**2) ** 4

    def estimate_table_count(n_blocks: int) -> int:
        multipliers = _random_multipliers(rng, n_blocks)
        points = rng.uniform(0, 2, (CALIBRATION_PAIRS, 8 * n_blocks))
        left = _cell_keys(points, multipliers)
        right = _cell_keys(rng.normal(points, THRESHOLD_STEP), multipliers)
        collision_rate = (
            ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).mean()
        )
        return math.ceil(math.log(1 - recall) / math.log(1 - collision_rate))

    n_blocks, n_tables = MIN_BLOCKS, estimate_table_count(MIN_BLOCKS)
    while n_vectors > EXPECTED_RANDOM_COLLISIONS * cells_per_block**n_blocks:
        if (next_n_tables := estimate_table_count(n_blocks + 1)) > MAX_TABLES:
            break
        n_blocks, n_tables = n_blocks + 1, next_n_tables
    return LatticeHash(scale, n_blocks, n_tables, seed)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the coordinate with the largest error in the opposite direction."""
    rounded = np.rint(points)
    errors = points - rounded
    odd_rows = np.flatnonzero((rounded @ _ONES).astype(np.int64) & 1)
    max_error_dims = np.abs(errors[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        errors[odd_rows, max_error_dims] < 0, -1, 1
    )
    return rounded


def _random_multipliers(rng: np.random.Generator, n_blocks: int) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, (n_blocks, 8))


def _cell_keys(points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the hash keys of each point's cell and its `PROBES` nearest neighbouring cells.

    A key is linear in the lattice point, so moving to a neighbouring cell adds a constant to it.
    """
    blocks = points.reshape(-1, 8)
    quantized = nearest_lattice_points(blocks)
    base_keys = (2 * quantized).astype(np.int64).reshape(
        len(points), -1
    ) @ multipliers.reshape(-1, 1)
    key_offsets = (multipliers @ (2 * _NEIGHBOUR_OFFSETS).astype(np.int64).T).ravel()
    scores = (
        (blocks - quantized).astype(np.float32)
        @ _NEIGHBOUR_OFFSETS.T.astype(np.float32)
    ).reshape(len(points), -1)
    keys = [base_keys]
    for _ in range(PROBES):
        nearest = scores.argmax(axis=1, keepdims=True)
        keys.append(base_keys + key_offsets[nearest])
        np.put_along_axis(scores, nearest, -np.inf, axis=1)
    return np.hstack(keys)
