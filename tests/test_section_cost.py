"""Test pairing piece endpoints into section bounds, using synthetic locations."""

from tests.checks import assert_table
from waymeter.operators.sections import compute_section_bounds


def test_endpoints_are_ordered_along_route_without_sort(spark, capsys):
    schema = """activity_id bigint, route_id string, piece_no int,
        fraction double, mark_m double, edge_no int, lon double, lat double"""
    start = (0.1, 10.0, 2, 9.0, 50.0)
    end = (0.7, 70.0, 5, 8.0, 51.0)
    endpoints = [
        (1, "north", *row) for row in ((1, *start), (1, *end), (2, *end), (2, *start))
    ]
    bounds_df = compute_section_bounds(spark.createDataFrame(endpoints, schema))
    bounds_df.explain()
    expected = {
        "start_m": 10.0,
        "end_m": 70.0,
        "head": (2, (9.0, 50.0)),
        "tail": (5, (8.0, 51.0)),
    }
    assert_table(bounds_df, "piece_no", {1: expected, 2: expected})
    assert "Sort" not in capsys.readouterr().out
