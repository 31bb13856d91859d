"""Route corridors: fixed-radius buffers around routes.

A corridor is never built as a polygon. It is the union of one capsule (a rectangle with two
round caps) per route edge. Each capsule stores the linear transform from degrees to metres along
and across its edge, so that all downstream geometry is planar arithmetic on flat rows.

Most of a cap is closer to the adjacent edge, and so lies inside that edge's capsule. A cap only
adds the wedge where the route turns, or the half disc at the end of the route.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.execution import Measured, measured
from waymeter.functions.geodesy import Ellipsoid
from waymeter.functions.sql import double
from waymeter.operators.balancing import salted_join
from waymeter.operators.grid import Grid
from waymeter.operators.tracks import split_edges, explode_track_edges

# Each capsule uses a single map scale, so its latitude span is limited. This keeps distances of
# 200 m accurate to 0.1 m even at 85 degrees north or south.
CAPSULE_LAT_DEG = 0.004

# Wedges are padded by this fraction of the radius, which exceeds the difference between the map
# scales of two adjacent capsules.
_WEDGE_SLACK = 0.05


@dataclass(frozen=True)
class Corridors:
    """Spatial index of route capsules, grouped by ``cell`` and ``route_id``."""

    cells: Measured
    grid: Grid
    radius_m: float

    def meet(
        self, edges: DataFrame, route_filter: str = "true", key: str = "activity_id"
    ) -> DataFrame:
        """Return one row per edge, cell and candidate capsule. ``key`` is the track id column.

        The edge runs from ``(along1, across1)`` to ``(along2, across2)``, in metres, in the frame
        in which the capsule's axis runs from (0, 0) to (``axis_m``, 0). ``route_filter`` is a SQL
        predicate that can exclude a ``route_id`` before its capsules are exploded.

        A capsule is pruned if the whole portion of the edge inside it is closer to an adjacent
        capsule, so the number of rows per edge does not grow with the radius.
        """
        radius = double(self.radius_m)
        slack = double(self.radius_m * _WEDGE_SLACK)
        max_lateral_offset = f"(greatest(abs(across1), abs(across2)) + {slack})"
        candidates = salted_join(
            self.grid.cover(edges), self.cells, ["cell"], key
        ).filter(route_filter)
        return (
            candidates.selectExpr(
                *edges.columns, "cell", "route_id", "inline(capsules)"
            )
            .selectExpr(
                "*",
                *project_to_capsule_frame("x1", "y1", "1"),
                *project_to_capsule_frame("x2", "y2", "2"),
            )
            .filter(f"""least(along1, along2) <= axis_m + {radius}
                AND greatest(along1, along2) >= -{radius}
                AND least(along1, along2) <= axis_m + {slack} + tail_turn * {max_lateral_offset}
                AND greatest(along1, along2) >= -{slack} - head_turn * {max_lateral_offset}
                AND least(across1, across2) <= {radius}
                AND greatest(across1, across2) >= -{radius}""")
        )


def build_route_corridors(
    tracks: DataFrame, radius_m: float, ellipsoid: Ellipsoid
) -> Corridors:
    """Index the corridors of ``tracks`` (``route_id``, ``track``) by grid cell."""
    grid = Grid.for_reach(radius_m)
    capsule_expr = "struct(x0, y0, along_x, along_y, across_x, across_y, axis_m, head_turn, tail_turn)"
    cells = (
        index_capsules_by_cell(tracks, radius_m, ellipsoid, grid)
        .groupBy("route_id", "cell")
        .agg(F.expr(f"collect_list({capsule_expr}) AS capsules"))
    )
    return Corridors(measured(cells), grid, radius_m)


def index_capsules_by_cell(
    tracks: DataFrame, radius_m: float, ellipsoid: Ellipsoid, grid: Grid
) -> DataFrame:
    """Return one row per capsule and grid cell that it may overlap."""
    edges = split_edges(
        _get_edges_with_adjacent_deltas(tracks),
        f"abs(y2 - y1) / {double(CAPSULE_LAT_DEG)}",
    )
    capsules = edges.selectExpr(
        "*",
        "x1 AS x0",
        "y1 AS y0",
        f"{ellipsoid.metres_per_lon_degree('(y1 + y2) / 2')} AS lon_m",
        f"{ellipsoid.metres_per_lat_degree('(y1 + y2) / 2')} AS lat_m",
    ).selectExpr("*", "hypot((x2 - x1) * lon_m, (y2 - y1) * lat_m) AS axis_m")
    unit_east = "(x2 - x1) * lon_m / axis_m"
    unit_north = "(y2 - y1) * lat_m / axis_m"
    capsules_with_frame = capsules.selectExpr(
        "*",
        f"{unit_east} * lon_m AS along_x",
        f"{unit_north} * lat_m AS along_y",
        f"-{unit_north} * lon_m AS across_x",
        f"{unit_east} * lat_m AS across_y",
    ).selectExpr(
        "* EXCEPT (head_x, head_y, tail_x, tail_y)",
        _turn_tangent("head"),
        _turn_tangent("tail"),
    )
    return grid.cover(
        capsules_with_frame,
        f"{double(radius_m)} / lon_m",
        f"{double(radius_m)} / lat_m",
    )


def _get_edges_with_adjacent_deltas(tracks: DataFrame) -> DataFrame:
    """Return track edges with the deltas of the previous (head) and next (tail) edge, in degrees.

    The deltas are zero at the ends of the track.
    """
    return explode_track_edges(
        tracks,
        before="slice(concat(slice(track, 1, 1), track), 1, size(track) - 1)",
        after="slice(concat(track, slice(track, -1, 1)), 3, size(track) - 1)",
    ).selectExpr(
        "* EXCEPT (before, after)",
        "x1 - before.lon AS head_x",
        "y1 - before.lat AS head_y",
        "after.lon - x2 AS tail_x",
        "after.lat - y2 AS tail_y",
    )


def _turn_tangent(end: str) -> str:
    """Return SQL for the tangent of the route's turn angle at one end of a capsule.

    The tangent is clamped to the value at which the whole cap is included.
    """
    along, across = (
        f"({end}_x * {axis}_x + {end}_y * {axis}_y)" for axis in ("along", "across")
    )
    max_tangent = double(1 / _WEDGE_SLACK)
    return f"if({along} > 0, least({max_tangent}, abs({across}) / {along}), {max_tangent}) AS {end}_turn"


def project_to_capsule_frame(lon: str, lat: str, suffix: str = "") -> list[str]:
    """Return SQL for a point's ``along`` and ``across`` coordinates in its row's capsule frame."""
    return [
        f"({lon} - x0) * {axis}_x + ({lat} - y0) * {axis}_y AS {axis}{suffix}"
        for axis in ("along", "across")
    ]


def squared_distance_to_axis(along: str, across: str) -> str:
    """Return SQL for the squared distance from a point in a capsule's frame to its route edge."""
    axial_distance = f"greatest(0D, -{along}, {along} - axis_m)"
    return f"({axial_distance} * {axial_distance} + {across} * {across})"
