"""Vectorized operations on ragged arrays, stored as a flat data array plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten(values: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes as ``dtype``, plus offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and offsets; the inverse of :func:`flatten`."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(data: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from flat data and offsets, or from matrix rows without offsets."""
    if offsets is None:
        offsets = np.arange(len(data) + 1) * data.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(data.ravel())
    )


def extract_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each value's maximal runs where ``mask`` is true, and offsets grouping them by value."""
    is_run_start = np.append(mask, False)
    mask_at_offsets = is_run_start[offsets]
    is_run_start[1:] &= ~mask
    is_run_start[offsets] = mask_at_offsets
    run_data = data[mask]
    run_offsets = np.append(np.flatnonzero(is_run_start[:-1][mask]), len(run_data))
    return to_binary_array(run_data, run_offsets), np.searchsorted(
        np.flatnonzero(is_run_start), offsets
    )


def iter_chunks(
    batches: Iterable[Rows], max_bytes: int, column: str | None = None
) -> Iterator[Rows]:
    """Yield a task's rows in chunks whose text size exceeds ``max_bytes`` by at most one row.

    Each batch is a text array or holds its text in ``column``. Unused memory is released during
    iteration, as the allocators would otherwise retain their peak allocation for the worker's
    lifetime, even while it is idle.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column] if column else batch).fill_null(0).to_numpy()
        )
        chunk_starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        ).tolist()
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
