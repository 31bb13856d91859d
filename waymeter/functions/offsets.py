"""How far one line strays from another, on the sphere."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waymeter.functions.geodesy import SPHERE
from waymeter.functions.vertices import expand_ranges, unpack_lines

# An edge this short stays within 0.2 m of the straight chord between its ends.
CHORD_DEG = 0.02

_RADIUS_M = SPHERE.radius_m
_PAIRS_PER_CHUNK = 200_000


def max_offset_m(line: str, other: str) -> Column:
    """The greatest distance from a vertex of ``line`` to the edges of ``other``; both usable."""
    # A UDF sees every row, whatever condition surrounds it, so equal lines send just one edge.
    is_same = F.expr(f"{line} = {other}")
    lines = (
        F.when(is_same, F.slice(each, 1, 2)).otherwise(F.col(each))
        for each in (line, other)
    )
    return F.when(is_same, 0.0).otherwise(F.arrow_udf(offset_batch, "double")(*lines))


def offset_batch(lines: pa.Array, others: pa.Array) -> pa.Array:
    vertices, sizes = unpack_lines(lines)
    probes = np.split(_to_cartesian(vertices), np.cumsum(sizes)[:-1])
    chords = np.array(
        [
            _max_distance_to_line(*pair)
            for pair in zip(probes, _densify_to_chords(others))
        ]
    )
    return pa.array(2 * _RADIUS_M * np.arcsin(np.minimum(chords / (2 * _RADIUS_M), 1)))


def _densify_to_chords(lines: pa.Array) -> list[np.ndarray]:
    """Each line in space, with enough vertices for chords to follow its edges."""
    vertices, sizes = unpack_lines(lines)
    lasts = np.cumsum(sizes) - 1
    steps = np.roll(vertices, -1) - vertices
    steps[lasts] = 0
    pieces = (np.abs(steps) / CHORD_DEG).astype(np.int64) + 1
    edge, piece = expand_ranges(np.zeros_like(pieces), pieces)
    dense = _to_cartesian(vertices[edge] + piece / pieces[edge] * steps[edge])
    return np.split(dense, np.cumsum(pieces)[lasts[:-1]])


def _to_cartesian(vertices: np.ndarray) -> np.ndarray:
    lon = np.radians(vertices.real)
    lat = np.radians(vertices.imag)
    unit = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return _RADIUS_M * np.column_stack(unit)


def _max_distance_to_line(points: np.ndarray, line: np.ndarray) -> float:
    points = points - line[0]
    starts = line[:-1] - line[0]
    steps = line[1:] - line[:-1]
    lengths = np.maximum((steps * steps).sum(axis=1), 1e-12)
    farthest = 0.0
    chunk_size = _PAIRS_PER_CHUNK // len(steps) + 1
    for first in range(0, len(points), chunk_size):
        chunk = points[first : first + chunk_size]
        along = chunk @ steps.T - (starts * steps).sum(axis=1)
        share = (along / lengths).clip(0, 1)
        squared = (starts * starts).sum(axis=1) - 2 * chunk @ starts.T
        squared += share * (share * lengths - 2 * along)
        farthest = max(
            farthest, (squared.min(axis=1) + (chunk * chunk).sum(axis=1)).max()
        )
    return farthest**0.5
