"""Test the route matching rules on cases that can be verified by hand."""

import math

import pytest

from tests.checks import index_by_key, rows_of, read_stored_rows
from tests.tables import make_activity, write_source
from waymeter.plans.coverage import route_coverage
from waymeter.plans.geometry import track_lengths
from waymeter.schemas import INTERSECTIONS, RELEVANCE, SECTIONS


def meridian_arc_m(south_lat, north_lat):
    """Return the WGS84 meridian arc length between two latitudes, using a series expansion."""

    def arc_from_equator_m(lat):
        coefficients = -16038.508663, 16.832613, -0.021984
        sine_series = sum(
            coeff * math.sin(2 * n * lat) for n, coeff in enumerate(coefficients, 1)
        )
        return 6367449.145823 * lat + sine_series

    return arc_from_equator_m(math.radians(north_lat)) - arc_from_equator_m(
        math.radians(south_lat)
    )


def meridian_line(lon, *lats):
    return [(lon, lat) for lat in lats]


ROUTES = {
    "straight": meridian_line(0, 50, 50.1),
    "ring": [(0, 0), (0.1, 0), (0.1, 0.1), (0, 0.1), (0, 0)],
    "spur": [(4.99, 50), *meridian_line(5, 50, 50.05, 50), (5, 49.9)],
}

# One athlete per case: (tracks, expected covered length of the straight route in metres).
CASES = {
    "follows": ([meridian_line(0.001, 50.02, 50.05)], meridian_arc_m(50.02, 50.05)),
    "follows backwards": (
        [meridian_line(0.001, 50.05, 50.02)],
        meridian_arc_m(50.02, 50.05),
    ),
    "overlapping": (
        [meridian_line(0, 50.02, 50.05), meridian_line(0, 50.04, 50.07)],
        meridian_arc_m(50.02, 50.07),
    ),
    "nested": (
        [
            meridian_line(0, 50.02, 50.07),
            meridian_line(0, 50.03, 50.04),
            meridian_line(0, 50.05, 50.06),
        ],
        meridian_arc_m(50.02, 50.07),
    ),
    "apart": (
        [meridian_line(0, 50.02, 50.03), meridian_line(0, 50.04, 50.05)],
        meridian_arc_m(50.02, 50.03) + meridian_arc_m(50.04, 50.05),
    ),
    "past the end": ([meridian_line(0, 50.09, 50.12)], meridian_arc_m(50.09, 50.1)),
    "just inside": (
        [meridian_line(0.00275, 50.02, 50.03)],
        meridian_arc_m(50.02, 50.03),
    ),
    "just outside": ([meridian_line(0.00285, 50.02, 50.03)], 0),
    "inside on the sphere only": ([meridian_line(0.002795, 50.02, 50.03)], 0),
    "simplified away": ([[(0.0035, 50.02), (0.0026, 50.03), (0.0035, 50.04)]], 0),
    "square crossing": ([[(-0.01, 50.05), (0.01, 50.05)]], 0),
    "closed loop": ([[*meridian_line(0, 50.02, 50.05), (0.001, 50.03), (0, 50.02)]], 0),
    "u-turn": (
        [meridian_line(0.001, 50.02, 50.05) + meridian_line(0.0012, 50.05, 50.021)],
        meridian_arc_m(50.02, 50.021),
    ),
    "exact out and back": (
        [meridian_line(0.001, 50.02, 50.05, 50.02)],
        meridian_arc_m(50.02, 50.05),
    ),
    "over the seam": ([[(0, 0.01), (0, 0), (0.01, 0)]], 0),
    "past the spur": ([[(5, 50), (5, 49.95)]], 0),
}
ATHLETE_ID_BY_CASE = {name: athlete_id for athlete_id, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("rules"),
        athletes=[{"id": athlete_id} for athlete_id in ATHLETE_ID_BY_CASE.values()],
        routes=[{"id": key, "track": line} for key, line in ROUTES.items()],
        activities=[
            make_activity(
                10 * ATHLETE_ID_BY_CASE[name] + index, line, ATHLETE_ID_BY_CASE[name]
            )
            for name, (lines, _) in CASES.items()
            for index, line in enumerate(lines)
        ],
    )


@pytest.fixture(scope="module")
def stats(spark, source):
    return index_by_key(
        route_coverage(spark, source, f"{source}/tables"), "athlete_id route_id"
    )


@pytest.fixture
def rows_for(spark, source, stats):
    def read_case_rows(table, name):
        rows = read_stored_rows(spark, f"{source}/tables", table)
        return [
            row for row in rows if row["activity_id"] == 10 * ATHLETE_ID_BY_CASE[name]
        ]

    return read_case_rows


@pytest.mark.parametrize("name", CASES)
def test_covered_length(stats, name):
    assert stats[ATHLETE_ID_BY_CASE[name], "straight"][
        "covered_length"
    ] == pytest.approx(CASES[name][1], abs=0.001)


@pytest.mark.parametrize(
    ("name", "counts"),
    [
        ("just outside", [0, 0, 0]),
        ("simplified away", [0, 0, 0]),
        ("inside on the sphere only", [1, 0, 0]),
        ("square crossing", [1, 1, 0]),
        ("closed loop", [1, 1, 0]),
        ("exact out and back", [1, 1, 1]),
    ],
)
def test_row_counts_per_matching_stage(rows_for, name, counts):
    assert [
        len(rows_for(table, name)) for table in (RELEVANCE, INTERSECTIONS, SECTIONS)
    ] == counts


def test_piece_crossing_loop_start_is_credited_with_longer_arc(rows_for):
    (section,) = rows_for(SECTIONS, "over the seam")
    assert (section["start_frac"], section["end_frac"]) == pytest.approx((0.025, 0.975))


def test_spur_counts_once_in_covered_length(stats, rows_for):
    (section,) = rows_for(SECTIONS, "past the spur")
    spur_m = meridian_arc_m(50, 50.05)
    main_line_m = meridian_arc_m(49.95, 50)
    assert section["end_m"] - section["start_m"] == pytest.approx(
        2 * spur_m + main_line_m
    )
    assert stats[ATHLETE_ID_BY_CASE["past the spur"], "spur"][
        "covered_length"
    ] == pytest.approx(spur_m + main_line_m)


def test_rerun_with_different_parameters_overwrites_results(spark, source, folder):
    def compute_covered_length(name, **parameters):
        rows = index_by_key(
            route_coverage(spark, source, folder, **parameters), "athlete_id route_id"
        )
        return rows[ATHLETE_ID_BY_CASE[name], "straight"]["covered_length"]

    assert compute_covered_length("simplified away", tolerance_deg=0) > 100
    assert compute_covered_length("just outside", radius_m=210) == pytest.approx(
        meridian_arc_m(50.02, 50.03)
    )
    index_by_key(read_stored_rows(spark, folder, INTERSECTIONS), "id")


def test_geodesic_lengths_of_global_scale_edges(spark, tmp_path):
    # The last edge is the nearly antipodal example in Karney, "Algorithms for geodesics" (2013).
    length_by_edge = {
        ((0, 0), (90, 0)): 6378137 * math.pi / 2,
        ((10, -85), (10, 85)): meridian_arc_m(-85, 85),
        ((0, 0), (180, 0)): meridian_arc_m(-90, 90),
        ((-179.5, 0), (179.5, 0)): 6378137 * math.pi / 180,
        ((0, -30), (179.8, 29.9)): 19_989_832.828,
    }
    source = write_source(
        tmp_path,
        activities=[make_activity(n, list(e)) for n, e in enumerate(length_by_edge)],
    )
    rows = rows_of(track_lengths(spark, source).orderBy("track_id"))
    assert [row["length_m"] for row in rows] == pytest.approx(
        list(length_by_edge.values()), rel=1e-6
    )
