"""Jobs that run individual geometry operations over all activities and routes."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import checkpoint, repartition_small_scan
from waymeter.functions.geodesy import SPHERE, WGS84
from waymeter.functions.lines import (
    is_closed,
    is_valid_position,
    is_valid_line,
    line_length_m,
    line_measures,
    remove_repeated_points,
)
from waymeter.functions.sql import double, aliased_exprs
from waymeter.operators import clipping, corridors, locating, tracks
from waymeter.operators.grid import Grid
from waymeter.operators.ledger import filter_pending
from waymeter.operators.matching import RADIUS_M, TOLERANCE_DEG
from waymeter.operators.proximity import find_tracks_within_radius
from waymeter.plans.coverage import read_network
from waymeter.schemas import ACTIVITIES, PROCESSING_LEDGER, PAIR_KEY, ROUTES
from waymeter.sources.export import scan_table


def simplify_tracks(
    spark: SparkSession, source: str, tolerance_deg: float = TOLERANCE_DEG
) -> DataFrame:
    """Simplify all valid activity and route tracks in the same way as the relevance check.

    A small loop can collapse to a point, in which case the result is null and ``points_out`` is 0.
    """
    valid_tracks_df = _read_all_tracks(spark, source).filter(is_valid_line("track"))
    simplified_df = tracks.simplify_tracks(
        valid_tracks_df.selectExpr("*", "size(track) AS points_in"), tolerance_deg
    )
    return simplified_df.selectExpr(
        "source",
        "track_id",
        "points_in",
        "coalesce(array_size(track), 0) AS points_out",
        "track AS simplified",
    )


def track_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Compute each activity and route track's length on the WGS84 spheroid; null if invalid."""
    measures_expr = line_measures("track")
    return (
        _read_all_tracks(spark, source)
        .selectExpr(
            "source",
            "track_id",
            "array_size(track) AS points",
            f"{measures_expr} AS measures",
        )
        .select(
            "source",
            "track_id",
            "points",
            "measures.length_m",
            "measures.longest_edge_m",
        )
    )


def _read_all_tracks(spark: SparkSession, source: str) -> DataFrame:
    activities_df = scan_table(spark, source, ACTIVITIES).selectExpr(
        "'activity' AS source", "string(id) AS track_id", "summary_track AS track"
    )
    routes_df = scan_table(spark, source, ROUTES).selectExpr("'route'", "id", "track")
    return repartition_small_scan(activities_df.union(routes_df), "track_id")


def node_tracks(spark: SparkSession, source: str) -> DataFrame:
    """Split each activity track at its self-intersections, deduplicating exactly retraced segments.

    The resulting parts cover the whole track without overlapping.
    """
    valid_tracks_df = repartition_small_scan(
        tracks.get_activity_tracks(scan_table(spark, source, ACTIVITIES)), "activity_id"
    )
    return tracks.explode_parts(tracks.node_tracks(valid_tracks_df)).selectExpr(
        "activity_id",
        "part_no",
        "track AS part_track",
        f"{is_closed('track')} AS is_closed",
        f"{line_length_m('track')} AS length_m",
    )


def clip_tracks(
    spark: SparkSession, source: str, radius_m: float = RADIUS_M
) -> DataFrame:
    """Clip activity tracks to route corridors, returning one row per visit from entry to exit.

    Tracks are used as recorded, without simplification or splitting at self-intersections.
    """
    corridor_index = corridors.build_route_corridors(
        read_network(spark, source).tracks, radius_m, WGS84
    )
    valid_tracks_df = tracks.get_activity_tracks(scan_table(spark, source, ACTIVITIES))
    unsplit_tracks_df = repartition_small_scan(
        valid_tracks_df, "activity_id", always=True
    ).selectExpr(
        "activity_id", "1 AS part_no", f"{remove_repeated_points('track')} AS track"
    )
    return clipping.clip_tracks(unsplit_tracks_df, corridor_index).selectExpr(
        *PAIR_KEY,
        "piece_no AS visit_no",
        "track AS visit_track",
        "length_m",
    )


def pair_distances(
    spark: SparkSession,
    source: str,
    radius_m: float = RADIUS_M,
    reach_m: float = 1000.0,
) -> DataFrame:
    """Compute the minimum distance between each pending pair's full tracks, including near misses.

    ``distance_m`` is null beyond ``reach_m``. Pairs without two valid tracks are excluded.
    """
    routes_df = read_network(spark, source).tracks
    valid_tracks_df = tracks.get_activity_tracks(scan_table(spark, source, ACTIVITIES))
    pairs_df = checkpoint(
        filter_pending(scan_table(spark, source, PROCESSING_LEDGER))
        .select(*PAIR_KEY)
        .distinct()
        .join(routes_df, "route_id", "semi")
        .join(valid_tracks_df, "activity_id", "semi")
    )
    pending_tracks_df = repartition_small_scan(
        valid_tracks_df.join(pairs_df, "activity_id", "semi"), "activity_id"
    )
    distances_df = find_tracks_within_radius(
        pending_tracks_df,
        corridors.build_route_corridors(routes_df, max(reach_m, radius_m), SPHERE),
    )
    return pairs_df.join(distances_df, PAIR_KEY, "left").selectExpr(
        *PAIR_KEY,
        "distance_m",
        f"coalesce(distance_m <= {double(radius_m)}, false) AS is_within",
    )


def route_corridors(
    spark: SparkSession,
    source: str,
    radius_m: float = RADIUS_M,
    cells_per_degree: int = 1000,
) -> DataFrame:
    """Rasterize each route's corridor into the grid cells whose centres fall inside it."""
    routes_df = read_network(spark, source).tracks
    grid = Grid(cells_per_degree)
    centre_exprs = (
        f"(cell_{axis} + 0.5D) / {double(grid.cells_per_degree)}" for axis in "xy"
    )
    squared_distance_expr = corridors.squared_distance_to_axis("along", "across")
    return (
        corridors.index_capsules_by_cell(routes_df, radius_m, WGS84, grid)
        .selectExpr(
            "route_id",
            "int(cell_x)",
            "int(cell_y)",
            "axis_m",
            *corridors.project_to_capsule_frame(*centre_exprs),
        )
        .groupBy("route_id", "cell_x", "cell_y")
        .agg(*aliased_exprs(distance_m=f"sqrt(min({squared_distance_expr}))"))
        .filter(f"distance_m <= {double(radius_m)}")
    )


def locate_on_route(
    spark: SparkSession, source: str, reach_deg: float = 0.02
) -> DataFrame:
    """Snap each activity's start and end to every route within ``reach_deg``, in planar degrees."""
    endpoints_expr = (
        "stack(2, 'start', start_latlng, 'end', end_latlng) AS (endpoint, at)"
    )
    points_df = (
        repartition_small_scan(scan_table(spark, source, ACTIVITIES), "id")
        .selectExpr("id AS activity_id", endpoints_expr)
        .filter(is_valid_position("at"))
        .select("activity_id", "endpoint", "at.*")
    )
    edge_index = locating.build_edge_index_degrees(
        read_network(spark, source).edges, reach_deg
    )
    return locating.locate_on_route(points_df, edge_index).drop("edge_no")
