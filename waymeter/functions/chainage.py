"""Compute chainage (cumulative distance along a route) and detect retraced edges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waymeter.functions.vertices import differs_from_previous, unpack_lines

_CHAINAGE_SCHEMA = """struct<marks: array<double>, fractions: array<double>, ground_m: double,
    passes: array<struct<from_m: double, to_m: double, offset_m: double, direction: double>>>"""


def chainage(line: str, edge_lengths: str) -> Column:
    """Compute the chainage of a line from its edge lengths in metres.

    The line must be valid and have no consecutive duplicate vertices.

    ``marks`` and ``fractions`` give each vertex's position in metres and as a fraction of the
    planar length in degrees. ``ground_m`` is the total length of the distinct edges. ``passes``
    map each section to its first traversal: between ``from_m`` and ``to_m``, the point at chainage
    m was first reached at ``offset_m + direction * m``. A line with no retraced edges has a single
    pass with the identity mapping.
    """
    return F.arrow_udf(chainage_batch, _CHAINAGE_SCHEMA)(line, edge_lengths)


def chainage_batch(lines: pa.Array, edge_lengths: pa.Array) -> pa.Array:
    vertices, sizes = unpack_lines(lines)
    routes = zip(np.split(vertices, np.cumsum(sizes)[:-1]), edge_lengths)
    return pa.array(
        [_compute_chainage(line, lengths.values.to_numpy()) for line, lengths in routes]
    )


def _compute_chainage(line: np.ndarray, lengths: np.ndarray) -> dict:
    cum_m = np.r_[0, np.cumsum(lengths)]
    cum_deg = np.r_[0, np.cumsum(np.abs(np.diff(line)))]

    node_ids = np.unique(line, return_inverse=True)[1]
    low, high = np.sort([node_ids[:-1], node_ids[1:]], axis=0)
    _, unique_idx, edge_ids = np.unique(
        low * len(line) + high, return_index=True, return_inverse=True
    )
    first_seen = unique_idx[edge_ids]
    direction = np.where(node_ids[:-1] == node_ids[first_seen], 1.0, -1.0)
    # Within a pass, the index of the first traversal changes by ``direction`` with each edge.
    shift = first_seen - direction * np.arange(len(first_seen))
    pass_starts = np.flatnonzero(
        differs_from_previous(shift) | differs_from_previous(direction)
    )
    offset = cum_m[first_seen + (direction < 0)] - direction * cum_m[:-1]
    passes = [
        {
            "from_m": cum_m[i],
            "to_m": cum_m[end],
            "offset_m": offset[i],
            "direction": direction[i],
        }
        for i, end in zip(pass_starts, [*pass_starts[1:], len(first_seen)])
    ]
    return {
        "marks": cum_m,
        "fractions": cum_deg / cum_deg[-1],
        "ground_m": lengths[unique_idx].sum(),
        "passes": passes,
    }
