"""Map-match tracks to routes in travel order."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import (
    run_concurrently,
    with_pushdown_barrier,
    measured,
    repartition_small_scan,
)
from waymeter.functions.geodesy import short_geodesic_m
from waymeter.functions.lines import edge_endpoints
from waymeter.functions.sql import double, aliased_exprs
from waymeter.functions.viterbi import viterbi_path
from waymeter.operators.balancing import salted_join
from waymeter.operators.locating import RouteEdgeIndex, find_snap_candidates
from waymeter.operators.matching import RADIUS_M
from waymeter.operators.network import RouteNetwork
from waymeter.operators.tracks import get_activity_tracks
from waymeter.plans.coverage import read_matcher
from waymeter.schemas import ACTIVITIES, PAIR_KEY
from waymeter.sources.export import scan_table

# Maximum ratio of route distance to straight-line distance between two vertices.
_MAX_DETOUR_FACTOR = 2

_STANDSTILL_M = "1e-3"


def match_tracks_in_order(
    spark: SparkSession, source: str, radius_m: float = RADIUS_M
) -> DataFrame:
    """Map-match each activity and return the route legs it actually travelled.

    Coverage considers only a segment's endpoints. This job snaps every vertex in a corridor to the
    route position that best fits the preceding and following vertices, which handles loops, spurs
    and U-turns correctly. A leg is a sequence of vertices moving along the route in one
    ``direction``, from ``from_m`` to ``to_m``; ``first_vertex`` and ``last_vertex`` are zero-based.
    """
    matcher = read_matcher(spark, source, radius_m)
    edge_index, junctions = run_concurrently(
        spark,
        lambda: matcher.locator,
        lambda: measured(_find_junctions(matcher.network)),
    )
    tracks = repartition_small_scan(
        get_activity_tracks(scan_table(spark, source, ACTIVITIES)),
        "activity_id",
        always=True,
    )
    paths = _candidates(tracks, edge_index, radius_m).select(
        *PAIR_KEY, viterbi_path("candidates", jump_cost_m=5 * radius_m).alias("path")
    )
    return _build_legs(
        _find_transitions(
            salted_join(paths, junctions, ["route_id"], "activity_id"), radius_m
        )
    )


def _candidates(
    tracks: DataFrame, edge_index: RouteEdgeIndex, radius_m: float
) -> DataFrame:
    """Collect each vertex's snap candidates within ``radius_m``, per activity-route pair."""
    vertices_expr = "posexplode(arrays_zip(track, array_prepend(track, track[0]))) AS (vertex_no, at)"
    step_m = short_geodesic_m(
        "at.`1`.lon", "at.`1`.lat", "at.track.lon", "at.track.lat"
    )
    points = tracks.selectExpr("activity_id", vertices_expr).selectExpr(
        "activity_id",
        "vertex_no",
        f"{step_m} AS step_m",
        "at.track AS vertex",
        "at.track.*",
    )
    offset_m = short_geodesic_m("vertex.lon", "vertex.lat", "lon", "lat")
    candidate_expr = f"if(offset_m <= {double(radius_m)}, struct(vertex_no, mark_m, offset_m, step_m), NULL)"
    return (
        find_snap_candidates(points, edge_index)
        .selectExpr("*", f"{offset_m} AS offset_m")
        .groupBy(*PAIR_KEY)
        .agg(*aliased_exprs(candidates=f"sort_array(collect_list({candidate_expr}))"))
        .filter("size(candidates) > 0")
    )


def _find_junctions(network: RouteNetwork) -> DataFrame:
    """Find pairs of positions along each route that coincide, as at a loop closure or spur base."""
    endpoints = network.edges.selectExpr(
        "route_id",
        """stack(2, array(x1, y1), array(x2, y2), start_m, edge_no = 0,
            array(x2, y2), array(x1, y1), end_m, is_last) AS (vertex, neighbour, mark_m, is_end)""",
    )
    is_junction = "size(collect_set(neighbour)) > 2 OR bool_or(is_end)"
    position_pairs = "flatten(transform(marks, a -> transform(array_remove(marks, a), b -> array(a, b))))"
    return (
        endpoints.groupBy("route_id", "vertex")
        .agg(*aliased_exprs(marks="collect_set(mark_m)", forks=is_junction))
        .filter("forks")
        .groupBy("route_id")
        .agg(*aliased_exprs(junctions=f"flatten(collect_list({position_pairs}))"))
    )


def _find_transitions(paths: DataFrame, radius_m: float) -> DataFrame:
    """Return plausible transitions between consecutive vertices, split in two at a junction."""
    steps = paths.selectExpr(
        *PAIR_KEY,
        "junctions",
        f"inline_outer(arrays_zip({edge_endpoints('path')})) AS (one, next)",
    ).filter("next.vertex_no = one.vertex_no + 1")
    direct_distance_m = "abs(next.mark_m - one.mark_m)"
    shortcut_expr = """array_min(transform(junctions, at ->
        struct(abs(at[0] - one.mark_m) + abs(next.mark_m - at[1]) AS length_m, at AS marks)))"""
    parts_expr = f"""if(shortcut.length_m < {direct_distance_m},
        array(array(one.mark_m, shortcut.marks[0]), array(shortcut.marks[1], next.mark_m)),
        array(array(one.mark_m, next.mark_m)))"""
    max_distance_m = f"{_MAX_DETOUR_FACTOR} * next.step_m + {double(radius_m)}"
    return (
        with_pushdown_barrier(steps, "shortcut", shortcut_expr)
        .filter(f"least({direct_distance_m}, shortcut.length_m) <= {max_distance_m}")
        .selectExpr(
            *PAIR_KEY, "one.vertex_no", f"posexplode({parts_expr}) AS (part, marks)"
        )
        .selectExpr("* EXCEPT (marks)", "marks[0] AS from_m", "marks[1] AS to_m")
        .filter(f"abs(to_m - from_m) > {_STANDSTILL_M}")
    )


def _build_legs(transitions: DataFrame) -> DataFrame:
    pair_window = "OVER (PARTITION BY activity_id, route_id ORDER BY vertex_no, part)"
    continues_leg = (
        f"lag(to_m) {pair_window} = from_m AND lag(direction) {pair_window} = direction"
    )
    return (
        transitions.selectExpr("*", "if(to_m > from_m, 1, -1) AS direction")
        .selectExpr("*", f"({continues_leg}) IS NOT TRUE AS opens")
        .selectExpr("*", f"int(count_if(opens) {pair_window}) AS leg_no")
        .groupBy(*PAIR_KEY, "leg_no", "direction")
        .agg(
            *aliased_exprs(
                first_vertex="min(vertex_no)",
                last_vertex="max(vertex_no) + 1",
                from_m="min_by(from_m, vertex_no)",
                to_m="max_by(to_m, vertex_no)",
            )
        )
        .selectExpr("*", "abs(to_m - from_m) AS credited_m")
    )
