"""A waypoint-based cross-check of coverage that does not depend on intersection endpoints."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import checkpoint, measured, repartition_small_scan
from waymeter.functions.geodesy import WGS84
from waymeter.functions.sql import double, aliased_exprs, unit_clamp
from waymeter.operators.balancing import salted_join
from waymeter.operators.coverage import filter_by_athletes
from waymeter.operators.grid import Grid
from waymeter.operators.matching import RADIUS_M
from waymeter.operators.neighbours import squared_length
from waymeter.operators.network import RouteNetwork, with_interpolated_point
from waymeter.operators.tracks import get_activity_tracks, explode_track_edges
from waymeter.plans.coverage import read_network
from waymeter.schemas import ACTIVITIES, ATHLETE_ROUTE_KEY, ATHLETES
from waymeter.sources.export import scan_table


def approx_waypoint_coverage(
    spark: SparkSession,
    source: str,
    spacing_m: float = 100.0,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Count, per athlete and route, the evenly spaced waypoints within ``radius_m`` of a track.

    Closed loops and simple crossings count here, although they produce no section.
    """
    waypoints = checkpoint(_generate_waypoints(read_network(spark, source), spacing_m))
    grid = Grid.for_reach(radius_m)
    radius = double(radius_m)
    waypoint_edges = waypoints.selectExpr(
        "*", "lon AS x1", "lat AS y1", "lon AS x2", "lat AS y2"
    )
    waypoints_by_cell = measured(
        grid.cover(waypoint_edges, f"{radius} / lon_m", f"{radius} / lat_m")
        .groupBy("route_id", "cell")
        .agg(
            *aliased_exprs(
                nearby="collect_list(struct(waypoint_no, lon, lat, lon_m, lat_m))"
            )
        )
    )
    tracks = get_activity_tracks(scan_table(spark, source, ACTIVITIES), "athlete_id")
    projection_fraction = unit_clamp(
        f"(east * dx + north * dy) / greatest({squared_length(['dx', 'dy'])}, 1e-30)"
    )
    track_edges = grid.cover(
        explode_track_edges(repartition_small_scan(tracks, "activity_id"))
    )
    reached_counts = (
        salted_join(track_edges, waypoints_by_cell, ["cell"], "activity_id")
        .selectExpr("* EXCEPT (nearby)", "inline(nearby)")
        .selectExpr(
            *ATHLETE_ROUTE_KEY,
            "waypoint_no",
            "(lon - x1) * lon_m AS east",
            "(lat - y1) * lat_m AS north",
            "(x2 - x1) * lon_m AS dx",
            "(y2 - y1) * lat_m AS dy",
        )
        .selectExpr("*", f"{projection_fraction} AS along")
        .filter(
            f"{squared_length(['east - along * dx', 'north - along * dy'])} <= {radius} * {radius}"
        )
        .groupBy(*ATHLETE_ROUTE_KEY, *aliased_exprs(word="waypoint_no DIV 64"))
        .agg(*aliased_exprs(bits="bit_or(shiftleft(1L, int(waypoint_no % 64)))"))
        .groupBy(*ATHLETE_ROUTE_KEY)
        .agg(*aliased_exprs(reached="sum(bit_count(bits))"))
    )
    route_totals = measured(
        waypoints.groupBy("route_id").agg(*aliased_exprs(waypoints="count(*)"))
    )
    known_athlete_counts = checkpoint(
        filter_by_athletes(reached_counts, scan_table(spark, source, ATHLETES))
    )
    return route_totals.join_to(
        known_athlete_counts, "route_id", "athlete_id"
    ).selectExpr(
        *ATHLETE_ROUTE_KEY, "waypoints", "reached", "reached / waypoints AS share"
    )


def _generate_waypoints(network: RouteNetwork, spacing_m: float) -> DataFrame:
    """Return the midpoint of each ``spacing_m`` route interval, with local metres per degree."""
    spacing = double(spacing_m)
    waypoint_numbers_expr = (
        f"sequence(floor(start_m / {spacing}), floor(end_m / {spacing}))"
    )
    edge_waypoints = (
        network.edges.selectExpr(
            "*", f"explode({waypoint_numbers_expr}) AS waypoint_no"
        )
        .selectExpr("*", f"(waypoint_no + 0.5D) * {spacing} AS mark_m")
        .filter("mark_m > start_m AND mark_m <= end_m")
    )
    return with_interpolated_point(
        edge_waypoints, "mark_m - start_m", "end_m - start_m", "place"
    ).selectExpr(
        "route_id",
        "waypoint_no",
        "place.at.*",
        f"{WGS84.metres_per_lon_degree('place.at.lat')} AS lon_m",
        f"{WGS84.metres_per_lat_degree('place.at.lat')} AS lat_m",
    )
