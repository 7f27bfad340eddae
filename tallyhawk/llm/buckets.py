"""Pairwise comparison within hash buckets, using tiles of bounded size instead of emitting candidate pairs.

The members DataFrame has `bucket`, `node`, `value` and `is_open`. Two members of a bucket are compared if at least one
is open; pairs of closed members are skipped. Large buckets are split into tiles that are distributed across tasks, so
no bucket is truncated or has to fit in a single task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, count_if, explode, expr, greatest, lit

from tallyhawk.operators.joins import join_lookup

_TILE_KEYS = ("bucket", "tile")


@dataclass(frozen=True)
class PairwiseMatcher:
    """Callbacks and tile size for a pairwise comparison.

    `prepare` converts a column of values to a NumPy array, and `match` returns the boolean match matrix for the rows
    of two such arrays. Each tile has about `tile_rows` members per side.
    """

    prepare: Callable[[pa.Array], np.ndarray]
    match: Callable[[np.ndarray, np.ndarray], np.ndarray]
    tile_rows: int


def find_spanning_edges(members: DataFrame, matcher: PairwiseMatcher) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full match graph.

    Each tile emits fewer edges than it has members.
    """

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            nodes = batch["node"].to_numpy()
            roots = nodes.copy()
            for tile, left, right, matches in _compare_tiles(batch, offsets, matcher):
                rows, columns = np.nonzero(matches)
                roots[tile] = nodes[tile][
                    _local_connected_components(
                        tile.stop - tile.start, left[rows], right[columns]
                    )
                ]
            yield pa.record_batch({"a": roots, "b": nodes}).filter(roots != nodes)

    return _assign_tiles(members, matcher.tile_rows).mapInArrow(
        emit_edges, "a long, b long"
    )


def count_matches(
    members: DataFrame, matcher: PairwiseMatcher, *, across: bool = False
) -> DataFrame:
    """Return `n_matches` for each matched `node`: the sum of `copies` over the other members it matches.

    If `across` is set, open members are compared only with closed members.
    """

    def count_per_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            copies = batch["copies"].to_numpy()
            # Avoid double counting: open pairs are compared in both directions, but closed members are left-side only.
            closed_copies = np.where(np.asarray(batch["is_open"]), 0, copies)
            totals = np.zeros(len(batch), np.int64)
            for tile, left, right, matches in _compare_tiles(batch, offsets, matcher):
                totals[tile][left] += matches @ copies[tile][right]
                totals[tile][right] += closed_copies[tile][left] @ matches
            yield pa.record_batch({"node": batch["node"], "n_matches": totals}).filter(
                totals > 0
            )

    tiles = _assign_tiles(members, matcher.tile_rows)
    if across:
        tiles = tiles.withColumn("is_left", expr("is_left AND NOT is_open"))
    partial_counts = tiles.mapInArrow(count_per_tile, "node long, n_matches long")
    return partial_counts.groupBy("node").agg(F.sum("n_matches").alias("n_matches"))


def _assign_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate members to their tiles, then repartition and sort by tile.

    Each bucket is a grid of tiles, with all members hashed to rows and open members also hashed to columns.
    """
    grid_sizes = members.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("height"),
        greatest(ceil(count_if("is_open") / tile_rows), lit(1)).alias("width"),
    )
    with_grid = join_lookup(
        members, grid_sizes.filter("height > 1"), ["bucket"], row_id="node"
    )
    with_grid = with_grid.fillna(1, ["height", "width"]).withColumns(
        {
            "own_row": expr("pmod(xxhash64(node), height)"),
            "own_column": expr("pmod(xxhash64(node, 1), width)"),
        }
    )
    row_tiles = "sequence(own_row * width, own_row * width + width - 1)"
    column_tiles = "sequence(own_column, height * width - 1, width)"
    tile_ids = expr(
        f"IF(is_open AND height > 1, array_union({row_tiles}, {column_tiles}), {row_tiles})"
    )
    replicated = with_grid.withColumn("tile", explode(tile_ids)).selectExpr(
        *members.columns,
        "tile",
        "tile DIV width = own_row AS is_left",
        "is_open AND tile % width = own_column AS is_right",
    )
    return replicated.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "node")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, and yield each batch with its tile offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bucket, tile = (rows[name].to_numpy() for name in _TILE_KEYS)
        offsets = np.flatnonzero(
            np.concatenate(
                [[True], (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])]
            )
        )
        pending = rows[offsets[-1] :]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def _compare_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, matcher: PairwiseMatcher
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row slice, tile-relative left and right indices, and match matrix of each tile that has a match."""
    values = matcher.prepare(batch["value"])
    is_left = np.asarray(batch["is_left"])
    is_right = np.asarray(batch["is_right"])
    for tile_idx in np.flatnonzero(np.diff(offsets) > 1):
        tile = slice(offsets[tile_idx], offsets[tile_idx + 1])
        left = is_left[tile].nonzero()[0]
        right = is_right[tile].nonzero()[0]
        matches = matcher.match(values[tile][left], values[tile][right]) & (
            left[:, None] != right
        )
        if matches.any():
            yield tile, left, right, matches


def _local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node of a small in-memory graph with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots
