"""Test snapping points to a route. The route and points are synthetic."""

from tests.checks import assert_table
from waymeter.operators.locating import locate_on_route, build_edge_index_metres
from waymeter.operators.network import RouteNetwork
from waymeter.schemas import ROUTES


def test_snaps_to_earliest_nearest_edge_with_single_window(spark, capsys):
    hairpin = [(-0.001, 50.0), (-0.001, 50.01), (0.001, 50.01), (0.001, 50.0)]
    network = RouteNetwork(spark.createDataFrame([("hairpin", hairpin)], ROUTES.ddl))
    lons = {"west": -0.0002, "between": 0.0, "east": 0.0002}
    points_df = spark.createDataFrame(
        [(name, lon, 50.005) for name, lon in lons.items()],
        "name string, lon double, lat double",
    )
    snapped_df = locate_on_route(points_df, build_edge_index_metres(network.edges, 200))
    snapped_df.explain()
    expected_edges = {"west": 0, "between": 0, "east": 2}
    assert_table(
        snapped_df,
        "name",
        {name: {"edge_no": edge_no} for name, edge_no in expected_edges.items()},
    )
    assert capsys.readouterr().out.count("Window [") == 1
