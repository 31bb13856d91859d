"""Derive covered route sections from clipped track pieces."""

from pyspark.sql import DataFrame

from waymeter.functions.lines import point
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.locating import RouteEdgeIndex, locate_on_route
from waymeter.schemas import PAIR_KEY

PIECE_KEY = [*PAIR_KEY, "piece_no"]

# Sections spanning at most this fraction of the route are treated as zero-length.
_MIN_SECTION_FRACTION = "1e-12"


def to_intersection_rows(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert clipped pieces to rows of the intersections table, with deterministic ids."""
    return pieces.selectExpr(
        "concat_ws(':', string(activity_id), route_id, string(piece_no)) AS id",
        *PIECE_KEY,
        "track AS intersection_track",
        "entry = exit AS is_closed",
        "length_m",
        *extra_cols,
    )


def compute_route_sections(
    pieces: DataFrame, edge_index: RouteEdgeIndex, *extra_cols: str
) -> DataFrame:
    """Project each piece's endpoints onto the route and return the section between them.

    Only the endpoints are used: a closed loop or a perpendicular crossing yields no section, and a
    piece crossing the start/end point of a circular route yields the long way around.
    """
    located = locate_on_route(extract_piece_endpoints(pieces, *extra_cols), edge_index)
    return drop_zero_length_sections(compute_section_bounds(located, *extra_cols))


def extract_piece_endpoints(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return both endpoints of each open piece as rows with ``end_no``, ``lon`` and ``lat``."""
    keys = [*PIECE_KEY, *extra_cols]
    endpoints = "posexplode(array(entry, exit)) AS (end_no, at)"
    return (
        pieces.filter("entry != exit")
        .selectExpr(*keys, endpoints)
        .select(*keys, "end_no", "at.*")
    )


def compute_section_bounds(endpoints: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each piece's projected endpoints in route order, regardless of travel direction."""

    def location_expr(agg_func: str) -> str:
        # Numeric columns allow hash aggregation; a struct would force a sort of all endpoints.
        edge_no, lon, lat = (
            f"{agg_func}({name}, fraction)" for name in ("edge_no", "lon", "lat")
        )
        return f"struct({edge_no} AS edge_no, {point(lon, lat)} AS at)"

    return endpoints.groupBy(*PIECE_KEY, *extra_cols).agg(
        *aliased_exprs(
            start_frac="min(fraction)",
            end_frac="max(fraction)",
            start_m="min(mark_m)",
            end_m="max(mark_m)",
            head=location_expr("min_by"),
            tail=location_expr("max_by"),
        )
    )


def drop_zero_length_sections(sections: DataFrame) -> DataFrame:
    return sections.filter(f"end_frac - start_frac > {_MIN_SECTION_FRACTION}")


def with_activity_columns(
    sections: DataFrame, activities: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join to ``activities`` to add ``athlete_id`` and any ``extra_cols``."""
    activity_attrs = activities.selectExpr(
        "id AS activity_id", "athlete_id", *extra_cols
    )
    return sections.join(activity_attrs, "activity_id")
