"""Test that matching prunes candidates that cannot affect the result. All tracks are synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from tests.checks import assert_table, index_by_key
from waymeter.functions.geodesy import WGS84
from waymeter.operators.clipping import clip_tracks
from waymeter.operators.corridors import build_route_corridors
from waymeter.operators.proximity import find_tracks_within_radius
from waymeter.operators.tracks import explode_track_edges
from waymeter.schemas import LINE_TYPE


def make_corridors_df(spark, lines, radius_m):
    routes = [(str(route_id), line) for route_id, line in enumerate(lines)]
    tracks_df = spark.createDataFrame(routes, f"route_id string, track {LINE_TYPE}")
    return build_route_corridors(tracks_df, radius_m, WGS84)


def make_parts_df(spark, lines):
    parts = [(activity_id, 1, line) for activity_id, line in enumerate(lines)]
    return spark.createDataFrame(
        parts, f"activity_id bigint, part_no int, track {LINE_TYPE}"
    )


def random_winding_line(rng, start, steps, step_deg):
    """Generate a line with gentle bends, a few sharp turns and widely varying edge lengths."""
    turns = rng.normal(size=steps) * rng.choice(
        [0.0, 0.3, 2.0], steps, p=[0.2, 0.7, 0.1]
    )
    deltas = rng.exponential(step_deg, steps) * np.exp(1j * np.cumsum(turns))
    return [
        (point.real, point.imag)
        for point in (complex(*start) + np.cumsum(deltas)).tolist()
    ]


def test_edge_joins_only_adjacent_capsules(spark):
    route_10m_spacing = [(0.005, 50 + step * 0.00009) for step in range(110)]
    edge_df = explode_track_edges(
        make_parts_df(spark, [[(0.0051, 50.005), (0.0051, 50.0052)]])
    )
    assert (
        0
        < make_corridors_df(spark, [route_10m_spacing], 200).meet(edge_df).count()
        <= 6
    )


@pytest.mark.parametrize("radius_m", [50, 400])
def test_capsule_pruning_preserves_clipped_tracks_and_distances(spark, radius_m):
    rng = np.random.default_rng(5)
    routes = [
        random_winding_line(rng, (10, lat), 60, 0.001) for lat in (-40, 0, 55, 80)
    ]
    routes.append(
        [(20.0, 50.0), (20.0, 50.02), (20.0, 50.01), (20.02, 50.01), (20.0, 50.0)]
    )
    starts = [
        vertex + rng.normal(0, 0.002, 2) for route in routes for vertex in route * 4
    ]
    parts_df = make_parts_df(
        spark, [random_winding_line(rng, start, 12, 0.001) for start in starts]
    )
    corridors = make_corridors_df(spark, routes, radius_m)
    full_caps_expr = """transform(capsules, c -> struct(c.x0, c.y0, c.along_x, c.along_y,
        c.across_x, c.across_y, c.axis_m, 1e9 AS head_turn, 1e9 AS tail_turn)) AS capsules"""
    cells_df = corridors.cells.rows.selectExpr("route_id", "cell", full_caps_expr)
    unpruned = replace(corridors, cells=replace(corridors.cells, rows=cells_df))

    piece_key = "activity_id route_id piece_no"
    pair_key = "activity_id route_id"
    expected = index_by_key(clip_tracks(parts_df, unpruned), piece_key)
    assert len(expected) > 500
    assert_table(clip_tracks(parts_df, corridors), piece_key, expected)
    assert_table(
        find_tracks_within_radius(parts_df, corridors),
        pair_key,
        index_by_key(find_tracks_within_radius(parts_df, unpruned), pair_key),
    )
