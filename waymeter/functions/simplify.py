"""Line simplification (Douglas and Peucker, 1973) in unprojected degrees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waymeter.functions.vertices import (
    expand_ranges,
    apply_in_slices,
    pack_lines,
    unpack_lines,
)
from waymeter.schemas import LINE_TYPE


def simplify_line(line: str, tolerance_deg: float) -> Column:
    """Simplify a valid line, returning null if it collapses to a single point."""

    @F.arrow_udf(LINE_TYPE)
    def simplify(lines: pa.Array) -> pa.Array:
        return simplify_batch(lines, tolerance_deg)

    return simplify(line)


def simplify_batch(lines: pa.Array, tolerance_deg: float) -> pa.Array:
    return apply_in_slices(lambda chunk: _simplify_slice(chunk, tolerance_deg), lines)


def _simplify_slice(lines: pa.Array, tolerance_deg: float) -> pa.Array:
    """Simplify all lines at once, iteratively splitting each span at its farthest vertex."""
    vertices, sizes = unpack_lines(lines)
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    keep_mask = np.zeros(len(vertices), bool)
    first, last = starts, ends
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        counts = last - first - 1
        span_idx, interior_idx = expand_ranges(first + 1, counts)
        chord = (vertices[last] - vertices[first])[span_idx]
        offset = vertices[interior_idx] - vertices[first][span_idx]
        fraction = (offset / np.where(chord == 0, 1, chord)).real
        distance = np.abs(offset - np.clip(fraction, 0, 1) * chord)
        span_starts = np.cumsum(counts) - counts
        max_distance = np.maximum.reduceat(distance, span_starts)
        candidates = np.where(
            distance == max_distance[span_idx], interior_idx, len(vertices)
        )
        needs_split = max_distance > tolerance_deg
        farthest = np.minimum.reduceat(candidates, span_starts)[needs_split]
        keep_mask[farthest] = True
        first = np.r_[first[needs_split], farthest]
        last = np.r_[farthest, last[needs_split]]
    interior_counts = np.add.reduceat(keep_mask.astype(np.int64), starts)
    is_valid = (interior_counts > 0) | (vertices[starts] != vertices[ends])
    keep_mask[starts[is_valid]] = keep_mask[ends[is_valid]] = True
    return pack_lines(vertices[keep_mask], interior_counts + 2 * is_valid)
