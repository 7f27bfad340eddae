"""Find the lattice cells where vectors collide, without emitting rows for the far more numerous collision-free cells.

1. Each shard of vectors emits a four-byte tag (a key fingerprint) for each cell it probes, partitioned by cell key.
2. Each partition returns the tags that occur more than once and belong to some vector's home cell.
3. Each shard recomputes its cell keys and keeps those whose tags were returned.

Equal keys have equal tags, so there are no false negatives. Tag collisions give a false positive rate of about 0.1%.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyhawk.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    scaled_rows,
)
from tallyhawk.llm.lattice import PROBES, LatticeHash

KEYS_PER_SHARD = 2**21
VECTORS_PER_BATCH = 512

_TAG_BYTES = 4
_TAGS_SCHEMA = "shard int, part int, tags binary"


def find_candidate_cells(
    nodes: DataFrame, n_nodes: int, lattice: LatticeHash
) -> DataFrame:
    """Return `bucket`, `node` and `is_home` for each probe of a cell that is a vector's home and is probed by another.

    Every node must have a valid vector in `value`. Each shard emits a tag at most twice, so hot cells do not cause
    partition skew.
    """
    n_keys = n_nodes * lattice.n_tables * (PROBES + 1)
    n_shards = max(
        math.ceil(n_keys / KEYS_PER_SHARD),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    shard_col = pmod(xxhash64("node"), lit(n_shards)).cast("int").alias("shard")
    shards = nodes.select(shard_col, "node", "value").repartition(n_shards, "shard")

    def emit_tags(shard: pa.Table) -> pa.Table:
        tags = np.sort(
            _encode_partitioned_tags(
                _compute_probe_keys(shard["value"], lattice), n_shards
            ),
            axis=None,
        )
        tags = np.concatenate([tags[:2], tags[2:][tags[2:] != tags[:-2]]])
        parts, sizes = np.unique(tags >> 32, return_counts=True)
        shard_ids = pa.repeat(shard["shard"][0], len(parts))
        return pa.table(
            {
                "shard": shard_ids,
                "part": parts.astype(np.int32),
                "tags": _pack_tags(tags, lengths_to_offsets(sizes)),
            }
        )

    def emit_candidate_probes(shard: pa.Table, shared_tags: pa.Table) -> pa.Table:
        keys, (tags, offsets) = _compute_probe_keys(
            shard["value"], lattice
        ), _unpack_tags(shared_tags)
        encoded_tags = (
            np.repeat(
                shared_tags["part"].to_numpy().astype(np.uint64), np.diff(offsets)
            )
            << 32
            | tags
        )
        rows, tables, probes = np.nonzero(
            _is_in(_encode_partitioned_tags(keys, n_shards), encoded_tags)
        )
        node_ids = shard["node"].to_numpy()[rows]
        return pa.table(
            {
                "bucket": keys[rows, tables, probes],
                "node": node_ids,
                "is_home": probes == 0,
            }
        )

    shard_tags = shards.groupBy("shard").applyInArrow(emit_tags, _TAGS_SCHEMA)
    shared_tags = shard_tags.groupBy("part").applyInArrow(
        _find_shared_tags, _TAGS_SCHEMA
    )
    cogrouped = shards.groupBy("shard").cogroup(shared_tags.groupBy("shard"))
    return cogrouped.applyInArrow(
        emit_candidate_probes, "bucket long, node long, is_home boolean"
    )


def _find_shared_tags(partition: pa.Table) -> pa.Table:
    """Keep the tags of home cells that are probed more than once.

    After sorting, such a cell's home tag directly follows another tag for the same cell.
    """
    tags, offsets = _unpack_tags(partition)
    sorted_tags = np.sort(tags)
    shared_idx = np.flatnonzero(
        _is_in(tags | 1, sorted_tags[1:][sorted_tags[1:] == sorted_tags[:-1] | 1])
    )
    offsets = np.searchsorted(shared_idx, offsets)
    shared_tags = partition.drop_columns("tags").append_column(
        "tags", _pack_tags(tags[shared_idx], offsets)
    )
    return shared_tags.filter(np.diff(offsets) > 0)


def _compute_probe_keys(vectors: pa.ChunkedArray, lattice: LatticeHash) -> np.ndarray:
    """Return cell keys indexed by (vector, table, probe). Probe 0 is the home cell."""
    keys = np.empty((len(vectors), lattice.n_tables, PROBES + 1), np.int64)
    for start in range(0, len(vectors), VECTORS_PER_BATCH):
        rows = slice(start, start + VECTORS_PER_BATCH)
        scaled = scaled_rows(vectors[rows])
        keys[rows] = np.stack(
            list(lattice.cells(scaled / np.linalg.norm(scaled, axis=1, keepdims=True))),
            axis=1,
        )
    return keys


def _encode_partitioned_tags(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Encode each key as a partition id (high 32 bits) and a tag (low 32 bits: 31 key bits plus a home cell flag)."""
    bits = keys.view(np.uint64)
    encoded_tags = ((bits >> 32) * n_partitions >> 32 << 32) | (bits & 0xFFFFFFFE)
    encoded_tags[..., 0] |= 1
    return encoded_tags


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(values.ravel(), pa.array(value_set))).reshape(
        values.shape
    )


def _pack_tags(tags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return unflatten_bytes(
        tags.astype("<u4").view(np.uint8), offsets * _TAG_BYTES, pa.binary()
    )


def _unpack_tags(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(table["tags"].combine_chunks())
    return data.view("<u4"), offsets // _TAG_BYTES
