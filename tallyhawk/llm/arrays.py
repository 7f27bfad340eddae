"""Moving between Arrow columns and flat NumPy arrays inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, its place in its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Stretches of consecutive runs that have at most `limit` elements together, or else are a single run."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and each value's offset in them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of `flat_bytes`, as a column of a string or binary type."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        kind
    )


def extract_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Stretches of UTF-8 bytes, in order and not overlapping, as a column of strings."""
    with_gaps = unflatten_bytes(
        data, np.append(np.stack([starts, stops], axis=1), len(data)), pa.large_binary()
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2)).cast(pa.string())


def max_vector_length(*columns: pa.Array | pa.ChunkedArray) -> int:
    """The greatest length in some list columns, and at least 1."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 1 for vectors in columns
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """A list column without nulls as a matrix, shorter vectors padded with zeros."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
        np.asarray(pc.list_flatten(vectors))
    )
    return matrix


def scaled_rows(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Doubles, each row scaled by a power of two, which changes no cosine and keeps its squares in range."""
    matrix = to_padded_matrix(vectors, width or max_vector_length(vectors), float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
