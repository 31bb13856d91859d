"""Conversions between Arrow batches and flat NumPy arrays inside a task."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waymeter.functions.vertices import differs_from_previous


def byte_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match ``pattern``."""
    return np.array(
        [bool(re.match(pattern.encode(), bytes([byte]))) for byte in range(256)]
    )


IS_ASCII_SPACE = byte_class(r"[\x20\x09-\x0D]")


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split rows into slices that exceed ``target_bytes`` by less than their last text's size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // target_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def iter_text_slices(
    batches: Iterable[pa.Array], target_bytes: int
) -> Iterator[pa.Array]:
    """Yield a task's texts split by ``slices_by_size``, releasing unused memory between slices."""
    for batch in batches:
        for row_slice in slices_by_size(batch, target_bytes):
            release_memory()
            yield batch[row_slice]


def release_memory() -> None:
    """Release memory cached by Arrow and the C allocator, as workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(differs_from_previous(values))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last."""
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``unpack_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def gathered(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each of the named list columns into a NumPy array."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, each row's index into them, and each array's sums by key.

    Sums of 64-bit integers wrap around on overflow.
    """
    order = np.argsort(keys)
    is_start = differs_from_previous(keys[order])
    starts = np.flatnonzero(is_start)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_start) - 1
    return (
        keys[order[starts]],
        inverse,
        *(np.add.reduceat(arr[order], starts) for arr in values),
    )
