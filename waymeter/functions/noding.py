"""Line noding: split a line at its self-intersections, treating lon/lat as planar coordinates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waymeter.functions.vertices import (
    differs_from_previous,
    expand_ranges,
    apply_in_slices,
    pack_lines,
    pack_lists,
    unpack_lines,
)
from waymeter.schemas import LINE_TYPE

# Tolerances for floating-point error in decimal coordinates. A vertex this close to an edge is
# treated as lying on it, and computed intersections this close together snap to one point.
_ON_EDGE_TOLERANCE_DEG = 1e-11
_SNAP_TOLERANCE_DEG = 1e-10

# An edge continues forward from the previous one if their dot product exceeds this fraction of
# their summed squared lengths. The threshold is well above rounding error.
_FORWARD_TOLERANCE = 1e-9

# Edges are compared in chunks of about this many pairs, which bounds a task's memory.
_PAIRS_PER_CHUNK = 200_000


def noded_parts(line: str) -> Column:
    """Split a valid line at its self-intersections and deduplicate retraced segments."""
    return F.arrow_udf(node_batch, f"array<{LINE_TYPE}>")(line)


def node_batch(lines: pa.Array) -> pa.Array:
    return apply_in_slices(_node_slice, lines)


def _node_slice(lines: pa.Array) -> pa.Array:
    vertices, sizes = unpack_lines(lines)
    line = np.repeat(np.arange(len(sizes)), sizes)
    is_new = differs_from_previous(vertices) | differs_from_previous(line)
    vertices, line = vertices[is_new], line[is_new]

    # Merge the original vertices with the intersection points and sort them along each line.
    original = (
        np.arange(len(vertices)),
        np.zeros(len(vertices)),
        vertices,
        np.ones(len(line), bool),
    )
    edge, fraction, points, is_vertex = map(
        np.concatenate, zip(original, *_find_self_intersections(vertices, line))
    )
    order = _argsort_by_two_keys(edge, fraction)
    node_ids, coords = _assign_node_ids(
        points[order], line[edge[order]], is_vertex[order]
    )
    is_new = differs_from_previous(node_ids)
    node_ids = node_ids[is_new]
    line = line[edge[order]][is_new]

    # Keep the first traversal of each segment, and split at nodes visited more than once.
    segments = np.flatnonzero(line[1:] == line[:-1])
    low, high = _sort_pairs(node_ids[segments], node_ids[segments + 1])
    segments = segments[
        np.sort(np.unique(low * len(coords) + high, return_index=True)[1])
    ]
    is_part_start = (np.bincount(node_ids)[node_ids] > 1) | differs_from_previous(line)
    part_starts = np.flatnonzero(is_part_start[segments])
    part_sizes = np.diff(np.r_[part_starts, len(segments)]) + 1
    _, point_idx = expand_ranges(segments[part_starts], part_sizes)
    parts = pack_lines(coords[node_ids[point_idx]], part_sizes)
    return pack_lists(
        parts, np.bincount(line[segments[part_starts]], minlength=len(sizes))
    )


def _find_self_intersections(
    vertices: np.ndarray, line: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find the points where a line touches or crosses the interior of one of its own edges.

    Yields arrays of edge indices, fractions along those edges, intersection points, and flags
    that are true for original vertices and false for computed crossings.
    """
    for edge_a, edge_b in _edges_with_overlapping_boxes(vertices, line):
        edge = np.stack([edge_a, edge_a, edge_b, edge_b])
        points = vertices[np.stack([edge_b, edge_b + 1, edge_a, edge_a + 1])]
        start, end = vertices[edge], vertices[edge + 1]
        relative = (points - start) / (end - start)
        fraction = relative.real
        side = relative.imag * np.abs(end - start)
        side[np.abs(side) <= _ON_EDGE_TOLERANCE_DEG] = 0
        touches = (side == 0) & (fraction > 0) & (fraction < 1) & (points != end)
        yield edge[touches], fraction[touches], points[touches], np.ones(
            touches.sum(), bool
        )

        crosses = (side[0] * side[1] < 0) & (side[2] * side[3] < 0)
        edge_a = edge_a[crosses]
        edge_b = edge_b[crosses]
        side = side[:, crosses]
        fraction_a = side[2] / (side[2] - side[3])
        fraction_b = side[0] / (side[0] - side[1])
        crossing = vertices[edge_a] + fraction_a * (
            vertices[edge_a + 1] - vertices[edge_a]
        )
        yield edge_a, fraction_a, crossing, np.zeros(len(edge_a), bool)
        yield edge_b, fraction_b, crossing, np.zeros(len(edge_a), bool)


def _edges_with_overlapping_boxes(
    vertices: np.ndarray, line: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edge pairs with overlapping bounding boxes, sweeping each line on its dominant axis.

    Edges are identified by the index of their start vertex. Consecutive edges that continue
    forward are skipped, since they intersect only at their shared vertex.
    """
    edges, delta = np.flatnonzero(line[1:] == line[:-1]), np.diff(vertices)
    len_sq = (delta * delta.conj()).real
    is_forward = (delta[:-1] * delta[1:].conj()).real > _FORWARD_TOLERANCE * (
        len_sq[:-1] + len_sq[1:]
    )
    line_ids, vectors = line[edges], delta[edges]
    is_vertical = (
        np.bincount(line_ids, np.abs(vectors.imag) - np.abs(vectors.real))[line_ids] > 0
    )
    start, end = (
        np.where(is_vertical, p * 1j, p) for p in (vertices[edges], vertices[edges + 1])
    )
    # Offset the lines by 1,000 degrees each, so that a single sweep handles the whole batch.
    west, east = (
        bound + 1000.0 * line_ids for bound in _sort_pairs(start.real, end.real)
    )
    order = np.argsort(west, kind="stable")
    edges, west, east = edges[order], west[order], east[order]
    south, north = (bound[order] for bound in _sort_pairs(start.imag, end.imag))
    rank = np.arange(len(edges))
    pair_counts = np.searchsorted(west, east, "right") - rank - 1
    chunk_starts = np.flatnonzero(
        differs_from_previous(np.cumsum(pair_counts) // _PAIRS_PER_CHUNK)
    )
    for chunk in np.split(rank, chunk_starts[1:]):
        idx_in_chunk, edge_b = expand_ranges(chunk + 1, pair_counts[chunk])
        edge_a = chunk[idx_in_chunk]
        overlap = (south[edge_a] <= north[edge_b]) & (south[edge_b] <= north[edge_a])
        edge_a = edges[edge_a[overlap]]
        edge_b = edges[edge_b[overlap]]
        may_intersect = (np.abs(edge_a - edge_b) > 1) | ~is_forward[
            np.minimum(edge_a, edge_b)
        ]
        yield edge_a[may_intersect], edge_b[may_intersect]


def _sort_pairs(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum(one, other), np.maximum(one, other)


def _argsort_by_two_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Argsort by two keys in one stable sort, which is faster when ``first`` is nearly sorted."""
    return np.argsort(first + 1j * second, kind="stable")


def _assign_node_ids(
    points: np.ndarray, line: np.ndarray, is_vertex: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign one node id to coincident points of a line. Return the ids and node coordinates."""
    by_lon = np.argsort(points.real)
    # Downcast because NumPy sorts small integer types in linear time.
    line_ids = line.astype(np.min_scalar_type(line.max(initial=0)))
    by_lon = by_lon[np.argsort(line_ids[by_lon], kind="stable")]
    has_gap = np.diff(points.real[by_lon], prepend=-np.inf) > _SNAP_TOLERANCE_DEG
    lon_group = np.empty(len(points), np.int64)
    lon_group[by_lon] = np.cumsum(has_gap | differs_from_previous(line[by_lon]))

    order = _argsort_by_two_keys(lon_group, points.imag)
    points = points[order]
    is_vertex = is_vertex[order]
    has_gap = np.diff(points.imag, prepend=-np.inf) > _SNAP_TOLERANCE_DEG
    is_distinct_vertex = (
        is_vertex & np.roll(is_vertex, 1) & differs_from_previous(points)
    )
    is_new = has_gap | is_distinct_vertex | differs_from_previous(lon_group[order])
    node_ids = np.empty(len(points), np.int64)
    node_ids[order] = np.cumsum(is_new) - 1
    coords = points[is_new]
    coords[node_ids[order][is_vertex]] = points[is_vertex]
    return node_ids, coords
