"""Test the geometry jobs against a brute-force reference."""

import numpy as np
import pytest

from tests.checks import (
    assert_stats,
    assert_table,
    index_by_key,
    rows_of,
    read_stored_rows,
)
from tests.plain import geometry
from tests.plain.world import group_by_key
from waymeter.plans import coverage
from waymeter.plans import geometry as jobs
from waymeter.schemas import INTERSECTIONS, RELEVANCE, SECTIONS

# Tolerances allow for tracks nearly tangent to a corridor boundary, where millimetres of
# cross-track error become decimetres of along-track error.
METRES, DEGREES = 1.0, 3e-5


def all_lines(world):
    rows = world.activities.items()
    lines = {
        ("activity", str(key)): geometry.as_line(row["summary_track"])
        for key, row in rows
    }
    return lines | {("route", key): line for key, line in world.route_lines.items()}


def expected_line_fields(line, column):
    return {column: line, "length_m": geometry.length(line)}


def test_simplify_tracks(spark, world):
    expected = {}
    for key, line in all_lines(world).items():
        if geometry.is_valid_line(line):
            simplified = geometry.simplify(line)
            point_counts = {"points_in": len(line), "points_out": len(simplified or [])}
            expected[key] = point_counts | {"simplified": simplified}
    assert_table(jobs.simplify_tracks(spark, world.source), "source track_id", expected)


def test_track_lengths(spark, world):
    expected = {}
    for key, line in all_lines(world).items():
        edge_lengths = (
            geometry.geodesic_distances(line[:-1], line[1:]).tolist()
            if geometry.is_valid_line(line)
            else None
        )
        expected[key] = {
            "points": None if line is None else len(line),
            "length_m": edge_lengths and sum(edge_lengths),
            "longest_edge_m": edge_lengths and max(edge_lengths),
        }
    assert_table(
        jobs.track_lengths(spark, world.source), "source track_id", expected, 0.001
    )


def test_node_tracks(spark, world):
    expected = {
        (key, part_no): expected_line_fields(part, "part_track")
        | {"is_closed": part[0] == part[-1]}
        for key, parts in world.parts.items()
        for part_no, part in enumerate(parts, 1)
    }
    actual = jobs.node_tracks(spark, world.source)
    assert_table(actual, "activity_id part_no", expected, 0.001, part_track=1e-9)


def test_proximity_join(spark, world):
    expected = {
        pair: {"distance_m": distance_m} for pair, distance_m in world.relevant.items()
    }
    assert_table(
        coverage.proximity_join(spark, world.source),
        "activity_id route_id",
        expected,
        0.1,
    )


def test_pair_distances(spark, world):
    expected = {
        pair: {
            "distance_m": world.distances.get(pair),
            "is_within": world.distances.get(pair, 999) <= 200,
        }
        for pair in world.pairs(processed=False)
        if pair[0] in world.tracks and pair[1] in world.routes
    }
    assert_table(
        jobs.pair_distances(spark, world.source), "activity_id route_id", expected, 0.5
    )


def test_clip_tracks(spark, world):
    expected = {
        (key, route, visit_no): expected_line_fields(visit, "visit_track")
        for key, route in world.distances
        for visit_no, visit in enumerate(world.clip([world.tracks[key]], route), 1)
    }
    actual = jobs.clip_tracks(spark, world.source)
    assert_table(
        actual, "activity_id route_id visit_no", expected, METRES, visit_track=DEGREES
    )


def test_route_corridors(spark, world):
    rows = rows_of(jobs.route_corridors(spark, world.source))
    masks = group_by_key((row["route_id"], row) for row in rows)
    assert masks.keys() == world.routes.keys()
    for key, route in world.routes.items():
        mask = index_by_key(masks[key], "cell_x cell_y")
        for point in (
            route.point_at(route.length * fraction) for fraction in (0, 0.37, 1)
        ):
            cells = np.mgrid[-15:15, -6:6].reshape(2, -1).T + (
                np.array(point) * 1000
            ).astype(int)
            centres = (cells + 0.5) / 1000
            distances = geometry.offsets(
                centres, *geometry.edges_near(route.array, centres, 300)
            )
            for cell, distance in zip(map(tuple, cells), distances):
                if cell in mask:
                    assert abs(mask[cell]["distance_m"] - distance) < 0.1
                assert (cell in mask) == (distance <= 200) or abs(distance - 200) < 0.1


def test_locate_on_route(spark, world):
    expected = {}
    for key, row in world.activities.items():
        for endpoint in ("start", "end"):
            point = geometry.valid_position_or_none(row[f"{endpoint}_latlng"])
            for route_id, route in world.routes.items():
                if point and len(geometry.edges_near(route.array, [point], 2500)[0]):
                    distance, (lon, lat), fraction, chainage_m = route.locate(point)
                    if distance <= 0.02:
                        location = {
                            "lon": lon,
                            "lat": lat,
                            "fraction": fraction,
                            "mark_m": chainage_m,
                        }
                        expected[key, endpoint, route_id] = location
    actual = jobs.locate_on_route(spark, world.source)
    assert_table(actual, "activity_id endpoint route_id", expected, 1e-9, mark_m=0.001)


def assert_intersections(rows, world):
    expected = {
        (*pair, piece_no): expected_line_fields(piece, "intersection_track")
        | {"is_closed": piece[0] == piece[-1]}
        for pair, pieces in world.pieces.items()
        for piece_no, piece in enumerate(pieces, 1)
    }
    assert_table(
        rows,
        "activity_id route_id piece_no",
        expected,
        METRES,
        intersection_track=DEGREES,
    )


def assert_sections(rows, world):
    columns = ("start_frac", "end_frac", "start_m", "end_m")
    expected = {
        (*pair, piece_no): dict(zip(columns, section))
        for pair, sections in world.sections.items()
        for piece_no, section in sections.items()
    }
    assert_table(
        rows,
        "activity_id route_id piece_no",
        expected,
        1e-4,
        start_m=METRES,
        end_m=METRES,
    )
    for row in rows:
        line = geometry.as_line(row["section_track"])
        route = world.routes[row["route_id"]]
        assert line == geometry.distinct(line)
        assert abs(geometry.length(line) - (row["end_m"] - row["start_m"])) < 0.05
        assert geometry.haversine_distance(line[0], route.point_at(row["start_m"])) < 5


def test_corridor_intersections(spark, world, folder):
    assert_intersections(
        coverage.corridor_intersections(spark, world.source, folder), world
    )
    index_by_key(read_stored_rows(spark, folder, INTERSECTIONS), "id")


def test_route_sections(spark, world):
    assert_sections(rows_of(coverage.route_sections(spark, world.source)), world)


@pytest.mark.also_on_sample
def test_route_coverage_publishes_all_stages(spark, world, folder):
    assert_stats(coverage.route_coverage(spark, world.source, folder), world.stats())
    expected_relevance = {pair: {"relevant": True} for pair in world.relevant}
    assert_table(
        read_stored_rows(spark, folder, RELEVANCE),
        "activity_id route_id",
        expected_relevance,
    )
    assert_intersections(read_stored_rows(spark, folder, INTERSECTIONS), world)
    assert_sections(read_stored_rows(spark, folder, SECTIONS), world)
