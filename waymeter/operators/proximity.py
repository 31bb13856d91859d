"""Distance join between tracks and routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.functions.sql import double, unit_clamp
from waymeter.operators.corridors import Corridors, squared_distance_to_axis
from waymeter.operators.tracks import explode_track_edges
from waymeter.schemas import PAIR_KEY


def find_tracks_within_radius(
    tracks: DataFrame, corridors: Corridors, predicate: str = "true"
) -> DataFrame:
    """Return the activity-route pairs within the corridor radius, with their ``distance_m``.

    For two edges that do not intersect, the minimum distance occurs at an endpoint of one of them.
    Partial aggregation means only the minimum distance per pair is shuffled. ``predicate`` is
    passed through to ``Corridors.meet``.
    """
    candidates = corridors.meet(explode_track_edges(tracks), predicate).selectExpr(
        "*", "along2 - along1 AS d_along", "across2 - across1 AS d_across"
    )
    squared_length = "greatest(d_along * d_along + d_across * d_across, 1e-30)"

    def squared_distance_to_axis_endpoint(along: str) -> str:
        fraction = unit_clamp(
            f"(({along} - along1) * d_along - across1 * d_across) / {squared_length}"
        )
        deltas = (
            f"(along1 + {fraction} * d_along - {along})",
            f"(across1 + {fraction} * d_across)",
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    crosses_axis = """CASE WHEN across1 * across2 < 0
        THEN abs(along1 - across1 / d_across * d_along - axis_m / 2) <= axis_m / 2 END"""
    squared_distance = f"""if({crosses_axis}, 0D, least(
        {squared_distance_to_axis("along1", "across1")},
        {squared_distance_to_axis("along2", "across2")},
        {squared_distance_to_axis_endpoint("0D")},
        {squared_distance_to_axis_endpoint("axis_m")}))"""
    return (
        candidates.groupBy(*PAIR_KEY)
        .agg(F.expr(f"sqrt(min({squared_distance})) AS distance_m"))
        .filter(f"distance_m <= {double(corridors.radius_m)}")
    )
