"""Batches of lines as flat NumPy arrays, with vertices as complex numbers ``lon + 1j * lat``."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate slice size that keeps the working set in the CPU cache.
_VERTICES_PER_SLICE = 20_000


def apply_in_slices(func: Callable[[pa.Array], pa.Array], lines: pa.Array) -> pa.Array:
    """Apply ``func`` to slices of whole lines, limiting the working set for any batch size."""
    ends = np.cumsum(lines.value_lengths().fill_null(0).to_numpy())
    slice_starts = np.flatnonzero(differs_from_previous(ends // _VERTICES_PER_SLICE))
    bounds = pairwise([0, *slice_starts[1:].tolist(), len(lines)])
    return pa.concat_arrays([func(lines[start:end]) for start, end in bounds])


def unpack_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened vertices of a batch and the vertex count of each line."""
    flat = lines.flatten()
    lon, lat = (
        flat.field(name).to_numpy(zero_copy_only=False) for name in ("lon", "lat")
    )
    return lon + 1j * lat, lines.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def pack_lists(items: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Group consecutive items into lists of the given sizes. A size of 0 produces null."""
    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    return pa.ListArray.from_arrays(offsets, items, mask=pa.array(sizes == 0))


def pack_lines(vertices: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Group flattened vertices into lines. This is the inverse of ``unpack_lines``."""
    coordinates = [pa.array(vertices.real), pa.array(vertices.imag)]
    return pack_lists(pa.StructArray.from_arrays(coordinates, ["lon", "lat"]), sizes)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning each element's range index and value."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (np.cumsum(sizes) - sizes))[range_idx],
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
