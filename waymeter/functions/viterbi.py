"""Viterbi map matching of track vertices to route positions, after Newson and Krumm (2009)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from waymeter.functions.vertices import differs_from_previous, expand_ranges, pack_lists

_FIELDS = ("vertex_no", "mark_m", "offset_m", "step_m")
_CANDIDATES_SCHEMA = (
    "array<struct<vertex_no:int,mark_m:double,offset_m:double,step_m:double>>"
)


def viterbi_path(candidates: str, jump_cost_m: float) -> Column:
    """Select one candidate per vertex at minimum total cost. Candidates must be sorted by vertex.

    The emission cost is the candidate's offset from the vertex. The transition cost is the
    difference between the route distance and the track's step length, capped at ``jump_cost_m``.
    """

    @F.arrow_udf(_CANDIDATES_SCHEMA)
    def match_tracks(tracks: pa.Array) -> pa.Array:
        return viterbi_batch(tracks, jump_cost_m)

    return match_tracks(candidates)


def viterbi_batch(tracks: pa.Array, jump_cost_m: float) -> pa.Array:
    """Run Viterbi decoding on a batch, advancing all tracks by one vertex per iteration."""
    candidates = tracks.flatten()
    vertex_no, mark_m, offset_m, step_m = (
        candidates.field(name).to_numpy() for name in _FIELDS
    )
    track_idx = np.repeat(np.arange(len(tracks)), tracks.value_lengths().to_numpy())
    starts = np.flatnonzero(
        differs_from_previous(track_idx) | differs_from_previous(vertex_no)
    )
    candidate_counts = np.diff(starts, append=len(track_idx))
    sizes = np.bincount(track_idx[starts])
    _, depth = expand_ranges(np.zeros_like(sizes), sizes)

    cost = offset_m.copy()
    backpointers = np.full(len(track_idx), -1)
    for steps in np.split(
        np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))
    )[1:-1]:
        step, curr = expand_ranges(starts[steps], candidate_counts[steps])
        target, prev = expand_ranges(
            starts[steps - 1][step], candidate_counts[steps - 1][step]
        )
        mismatch = np.abs(
            np.abs(mark_m[curr][target] - mark_m[prev]) - step_m[curr][target]
        )
        path_cost = cost[prev] + np.minimum(mismatch, jump_cost_m)
        best = _argmin_by_group(path_cost, target)
        cost[curr] += path_cost[best]
        backpointers[curr] = prev[best]

    last_vertices = np.cumsum(sizes) - 1
    end_track_idx, ends = expand_ranges(
        starts[last_vertices], candidate_counts[last_vertices]
    )
    is_selected = np.zeros(len(track_idx), bool)
    states = ends[_argmin_by_group(cost[ends], end_track_idx)]
    while len(states := states[states >= 0]):
        is_selected[states] = True
        states = backpointers[states]
    return pack_lists(candidates.filter(pa.array(is_selected)), sizes)


def _argmin_by_group(cost: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost in each contiguous group."""
    return np.lexsort((cost, group))[differs_from_previous(group)]
