"""Snap points to the nearest position on a route, using planar distances in degrees."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.execution import Measured, measured
from waymeter.functions.geodesy import MIN_LAT_DEGREE_M, geodesic_m
from waymeter.functions.lines import MAX_LAT, between
from waymeter.functions.sql import double, unit_clamp
from waymeter.operators.balancing import salted_join
from waymeter.operators.corridors import CAPSULE_LAT_DEG
from waymeter.operators.grid import Grid

# Snap candidates whose distances differ by at most this much are treated as tied.
_TIE_TOLERANCE_DEG = 1e-12


@dataclass(frozen=True)
class RouteEdgeIndex:
    """Measured route edges, grouped by ``route_id`` and each ``cell`` within their ``reach_deg``."""

    cells: Measured
    grid: Grid


def build_edge_index_degrees(edges: DataFrame, radius_deg: float) -> RouteEdgeIndex:
    """Build an edge index for snapping points within ``radius_deg`` of a route."""
    return _build_edge_index(
        edges, double(radius_deg), Grid.for_reach(radius_deg * MIN_LAT_DEGREE_M)
    )


def build_edge_index_metres(edges: DataFrame, radius_m: float) -> RouteEdgeIndex:
    """Build an edge index that matches at least every point within ``radius_m`` of a route.

    The nearest point in degrees can lie in any direction, so the search radius is ``radius_m``
    converted to degrees of longitude at the most poleward latitude that could be involved.
    """
    radius_deg = radius_m / MIN_LAT_DEGREE_M
    lat_margin = 2 * radius_deg / math.cos(math.radians(MAX_LAT)) + CAPSULE_LAT_DEG
    max_abs_lat = f"least({MAX_LAT}, greatest(abs(y1), abs(y2)) + {double(lat_margin)})"
    return _build_edge_index(
        edges,
        f"{double(radius_deg)} / cos(radians({max_abs_lat}))",
        Grid.for_reach(radius_m),
    )


def _build_edge_index(edges: DataFrame, radius_deg: str, grid: Grid) -> RouteEdgeIndex:
    edge_struct = """struct(edge_no, x1, y1, x2, y2, previous_x, previous_y, is_last,
        start_frac, end_frac, start_m, end_m, reach_deg)"""
    cells = (
        grid.cover(
            edges.selectExpr("*", f"{radius_deg} AS reach_deg"),
            "reach_deg",
            "reach_deg",
        )
        .groupBy("route_id", "cell")
        .agg(F.expr(f"collect_list({edge_struct}) AS edges"))
    )
    return RouteEdgeIndex(measured(cells), grid)


def locate_on_route(points: DataFrame, edge_index: RouteEdgeIndex) -> DataFrame:
    """Snap ``points`` (``lon``, ``lat`` and key columns) to routes within the search radius.

    Points with a ``route_id`` are snapped to that route, and others to every nearby route. In the
    result, ``lon`` and ``lat`` are the nearest point on the route, ``fraction`` and ``mark_m`` give
    its position along the route, and ``edge_no`` identifies its edge. Ties resolve to the earliest
    position. The join is salted on the first key column to spread skewed cells across tasks.
    """
    keys = _get_key_columns(points)
    # Both window frames share an ordering, so one pass over a point's candidates evaluates both.
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY edge_no RANGE BETWEEN UNBOUNDED PRECEDING AND"
    nearest = (
        _find_local_minima(points, edge_index)
        .selectExpr(
            "*",
            f"min(gap) OVER ({window_prefix} UNBOUNDED FOLLOWING) + {double(_TIE_TOLERANCE_DEG)} AS tied_gap",
            f"min(gap) OVER ({window_prefix} 1 PRECEDING) AS earlier_gap",
        )
        .filter("gap <= tied_gap AND (earlier_gap IS NULL OR earlier_gap > tied_gap)")
    )
    return _with_snap_attributes(nearest, keys)


def find_snap_candidates(points: DataFrame, edge_index: RouteEdgeIndex) -> DataFrame:
    """Like ``locate_on_route``, but return one row for each time a route passes the point."""
    return _with_snap_attributes(
        _find_local_minima(points, edge_index), _get_key_columns(points)
    )


def _get_key_columns(points: DataFrame) -> list[str]:
    id_cols = [
        name for name in points.columns if name not in ("lon", "lat", "route_id")
    ]
    return [*id_cols, "route_id"]


def _find_local_minima(points: DataFrame, edge_index: RouteEdgeIndex) -> DataFrame:
    """Find the positions along a route where the distance to a point is a local minimum.

    A vertex is assigned to the edge that starts at it, so each minimum produces one row.
    """
    join_keys = ["cell", "route_id"] if "route_id" in points.columns else ["cell"]
    start_dot = "((lon - x1) * (x2 - x1) + (lat - y1) * (y2 - y1))"
    end_dot = "((lon - x2) * (x2 - x1) + (lat - y2) * (y2 - y1))"
    prev_edge_dot = "((lon - x1) * (x1 - previous_x) + (lat - y1) * (y1 - previous_y))"
    squared_length = "greatest((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1), 1e-300)"
    points_with_cell = points.selectExpr(
        "*", f"{edge_index.grid.cell('lon', 'lat')} AS cell"
    )
    return (
        salted_join(
            points_with_cell, edge_index.cells, join_keys, _get_key_columns(points)[0]
        )
        .selectExpr(*_get_key_columns(points), "lon", "lat", "inline(edges)")
        .filter(f"if({start_dot} > 0, {end_dot} < 0 OR is_last, {prev_edge_dot} >= 0)")
        .selectExpr("*", f"{unit_clamp(f'{start_dot} / {squared_length}')} AS share")
        .selectExpr(
            "*",
            "hypot(lon - x1 - share * (x2 - x1), lat - y1 - share * (y2 - y1)) AS gap",
        )
        .filter("gap <= reach_deg")
    )


def _with_snap_attributes(candidates: DataFrame, keys: list[str]) -> DataFrame:
    return candidates.selectExpr(
        "* EXCEPT (lon, lat)",
        f"{between('x1', 'x2', 'share')} AS lon",
        f"{between('y1', 'y2', 'share')} AS lat",
    ).selectExpr(
        *keys,
        "lon",
        "lat",
        f"{between('start_frac', 'end_frac', 'share')} AS fraction",
        f"least(end_m, start_m + {geodesic_m('x1', 'y1', 'lon', 'lat')}) AS mark_m",
        "edge_no",
    )
