"""Merge consecutive edge spans into lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from waymeter.functions.geodesy import short_edge_lengths_m
from waymeter.functions.vertices import differs_from_previous, pack_lines

# A span is the part of an edge between two fractions of its length. `opens` marks the first span
# of a line, and `passes` is true if the line reaches the span through the edge's first vertex.
SPAN_COLUMNS = ["opens", "passes", "x1", "y1", "x2", "y2", "enters", "leaves"]


def joined_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per line with its first span's extra columns, ``track`` and ``length_m``.

    Spans must be sorted in line order. The length is null if a line has a long edge.
    """
    pending = []
    for batch in filter(len, batches):
        (spans,) = (
            pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        )
        last_line_start = np.flatnonzero(spans["opens"].to_numpy(zero_copy_only=False))[
            -1
        ]
        if last_line_start:
            yield _spans_to_lines(spans[:last_line_start])
        pending = [spans[last_line_start:]]
    yield from map(_spans_to_lines, pending)


def _spans_to_lines(spans: pa.RecordBatch) -> pa.RecordBatch:
    opens, passes, x1, y1, x2, y2, enters, leaves = (
        spans[name].to_numpy(zero_copy_only=False) for name in SPAN_COLUMNS
    )
    start, end = x1 + 1j * y1, x2 + 1j * y2
    first, last = (
        np.where(t >= 1, end, start + t * (end - start)) for t in (enters, leaves)
    )
    span_idx, point_idx = np.nonzero(
        np.stack([opens, passes, np.r_[opens[1:], True]], axis=1)
    )
    vertices = np.stack([first, start, last])[point_idx, span_idx]
    line_idx = (np.cumsum(opens) - 1)[span_idx]
    is_new_vertex = differs_from_previous(vertices) | differs_from_previous(line_idx)
    vertices = vertices[is_new_vertex]
    line_idx = line_idx[is_new_vertex]

    edges = np.flatnonzero(line_idx[1:] == line_idx[:-1])
    sizes = np.bincount(line_idx)
    edge_lengths_m = short_edge_lengths_m(vertices[edges], vertices[edges + 1])
    lengths = np.bincount(line_idx[edges], edge_lengths_m, len(sizes)).astype(float)
    names = [name for name in spans.schema.names if name not in SPAN_COLUMNS]
    columns = spans.select(names).filter(spans["opens"]).columns
    return pa.record_batch(
        [
            *columns,
            pack_lines(vertices, sizes),
            pa.array(lengths, mask=np.isnan(lengths)),
        ],
        [*names, "track", "length_m"],
    )
