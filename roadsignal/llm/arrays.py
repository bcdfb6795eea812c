"""Executor-side helpers for ragged arrays, stored as a flat NumPy array plus ``n_rows + 1`` row offsets."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each exceeding ``target_size`` by at most the size of its last item."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer that spreads unsigned 64-bit integers across all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary column into ``dtype`` values and row offsets. The column must not contain nulls."""
    column = combine_chunks(column.cast(pa.large_binary()))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and row offsets. Inverse of ``flatten_binary_column``."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_column(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and row offsets. Inverse of ``list_column``."""
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has at most roughly ``limit`` bytes in ``column``."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def spool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consume all batches before yielding them, buffering in a temporary file rather than in memory."""
    with tempfile.TemporaryFile() as spool_file:
        batch_metadata = [
            (spool_file.write(batch.serialize()), batch.schema) for batch in batches
        ]
        spool_file.seek(0)
        for size, schema in batch_metadata:
            yield pa.ipc.read_record_batch(spool_file.read(size), schema)
