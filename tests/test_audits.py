"""Test the audit reports against the brute-force reference model."""

import math

import numpy as np

from tests.checks import assert_table, rows_of
from tests.plain import events, geometry
from tests.plain.world import group_by_key
from waymeter.reports import audits, waypoints


def test_radius_sensitivity(spark, world):
    radii, expected = (50, 400), {}
    for radius in radii:
        lines = world.tracks.items()
        activities_by_route = group_by_key(
            (route, key)
            for key, line in lines
            for route in world.near_routes(line, radius)
        )
        for route in world.route_lines:
            intervals_by_athlete = group_by_key(
                (world.owner(key), interval)
                for key in activities_by_route.get(route, [])
                if world.owner(key) in world.athletes
                for interval in world.earned(world.tracks[key], route, radius)
            )
            lengths = [
                world.routes[route].ground(intervals)
                for intervals in intervals_by_athlete.values()
            ]
            expected[route, radius] = {
                "relevant_activities": len(activities_by_route.get(route, [])),
                "athletes": sum(length_m >= 1 for length_m in lengths),
                "total_m": sum(lengths),
            }
    assert_table(
        audits.radius_sensitivity(spark, world.source, radii),
        "route_id radius_m",
        expected,
        2.0,
    )


def test_simplification_misses(spark, world):
    expected = {}
    for (key, route), distance_m in world.distances.items():
        if distance_m > 200 and (key, route) in world.relevant:
            expected[key, route] = {
                "kind": "admitted",
                "distance_m": distance_m,
                "lost_m": 0,
            }
        elif distance_m <= 200 and (key, route) not in world.relevant:
            lost_m = world.routes[route].ground(world.earned(world.tracks[key], route))
            expected[key, route] = {
                "kind": "missed",
                "distance_m": distance_m,
                "lost_m": lost_m,
            }
    assert_table(
        audits.simplification_misses(spark, world.source),
        "activity_id route_id",
        expected,
        1.0,
    )


def test_miscredited_pieces(spark, world):
    expected = {}
    for pair, pieces in world.pieces.items():
        for piece_no, piece in enumerate(pieces, 1):
            *_, start, end = world.sections[pair].get(piece_no, (0, 0))
            travelled_m = geometry.length(piece)
            credited_m = end - start
            if abs(credited_m - travelled_m) > 400:
                row = {
                    "travelled_m": travelled_m,
                    "credited_m": credited_m,
                    "athlete_id": world.owner(pair[0]),
                }
                expected[*pair, piece_no] = row | {
                    "kind": "over" if credited_m > travelled_m else "under"
                }
    actual_df = audits.miscredited_pieces(spark, world.source)
    assert_table(actual_df, "activity_id route_id piece_no", expected, 1.0)


def test_summary_track_error(spark, world):
    expected = {}
    for fetch_id, document in world.documents.items():
        polylines = (
            (document["map_summary_polyline"], document["map_polyline"])
            if document
            else ("", "")
        )
        summary, full = (
            geometry.as_line(events.decode(polyline)) for polyline in polylines
        )
        if geometry.is_valid_line(summary) and geometry.is_valid_line(full):
            expected[fetch_id] = {
                "summary_points": len(summary),
                "full_points": len(full),
                "summary_m": geometry.length(summary),
                "full_m": geometry.length(full),
                "max_offset_m": geometry.offsets(
                    full, *geometry.edges(summary), sphere=True
                ).max(),
            }
    actual_df = audits.summary_track_error(spark, world.source)
    assert_table(actual_df, "fetch_id", expected, 0.001, max_offset_m=0.3)


def test_track_quality_audit(spark, world):
    expected = {}
    for activity_id, row in world.activities.items():
        if activity_id not in world.tracks:
            if row["summary_track"] is not None:
                expected[activity_id, "unusable"] = None
            continue
        edge_lengths = geometry.geodesic_distances(
            *geometry.edges(world.tracks[activity_id])
        )
        distance = row["distance"] or 0
        moving_time = row["moving_time"] or 0
        if edge_lengths.max() > 5000:
            expected[activity_id, "jump"] = edge_lengths.max()
        if 0 < distance < math.inf and not 0.5 <= edge_lengths.sum() / distance <= 2:
            expected[activity_id, "length_mismatch"] = edge_lengths.sum() / distance
        if moving_time > 0 and edge_lengths.sum() / moving_time > 20:
            expected[activity_id, "too_fast"] = edge_lengths.sum() / moving_time
    expected = {key: {"measured": value} for key, value in expected.items()}
    assert_table(
        audits.track_quality_audit(spark, world.source),
        "activity_id problem",
        expected,
        1e-4,
    )


def test_approx_waypoint_coverage(spark, world):
    points = {
        key: np.array(
            [route.point_at(measure) for measure in np.arange(50, route.length, 100)]
        )
        for key, route in world.routes.items()
    }
    min_offsets = {}
    for key, route in world.distances:
        offsets = geometry.offsets(points[route], *geometry.edges(world.tracks[key]))
        if world.owner(key) in world.athletes:
            group_key = world.owner(key), route
            min_offsets[group_key] = np.minimum(
                min_offsets.get(group_key, np.inf), offsets
            )
    rows = rows_of(waypoints.approx_waypoint_coverage(spark, world.source))
    reached = {(row["athlete_id"], row["route_id"]): row["reached"] for row in rows}
    assert reached.keys() <= min_offsets.keys()
    for group_key, offsets in min_offsets.items():
        assert (
            (offsets <= 199).sum()
            <= reached.get(group_key, 0)
            <= (offsets <= 201).sum()
        )
    for row in rows:
        assert row["waypoints"] == len(points[row["route_id"]])
        assert row["share"] == row["reached"] / row["waypoints"] > 0
