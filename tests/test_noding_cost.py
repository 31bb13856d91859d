"""Test that noding compares only edges that can intersect, using synthetic lines."""

import numpy as np

from waymeter.functions import noding
from waymeter.functions.vertices import pack_lines


def test_consecutive_forward_edges_are_not_compared():
    vertices = np.arange(500) * 0.001 + 0.0002j * (np.arange(500) % 2)
    candidate_pairs = noding._edges_with_overlapping_boxes(
        vertices, np.zeros(500, np.int64)
    )
    assert sum(len(left_edges) for left_edges, _ in candidate_pairs) == 0


def test_backtracking_edge_splits_previous_edge():
    (parts,) = noding.node_batch(
        pack_lines(np.array([0j, 2, 1]), np.array([3]))
    ).to_pylist()
    assert [[vertex["lon"] for vertex in part] for part in parts] == [[0, 1], [1, 2]]
