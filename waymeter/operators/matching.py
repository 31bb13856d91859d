"""Match activities to routes in three stages.

1. *Relevance*: a cheap distance check on simplified tracks filters out most pairs.
2. *Intersections*: the full track is split at its self-intersections and clipped to the corridor.
3. *Sections*: each clipped piece is mapped to the route section between its projected endpoints.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from waymeter.execution import (
    Counted,
    Measured,
    checkpoint,
    computed_once,
    run_concurrently,
    materialize_lookup,
    measured,
    repartition_small_scan,
    union_all,
)
from waymeter.functions.geodesy import SPHERE, WGS84
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.clipping import clip_tracks
from waymeter.operators.corridors import Corridors, build_route_corridors
from waymeter.operators.intervals import merge_intervals
from waymeter.operators.locating import RouteEdgeIndex, build_edge_index_metres
from waymeter.operators.network import RouteNetwork
from waymeter.operators.proximity import find_tracks_within_radius
from waymeter.operators.screening import build_corridor_prefilter
from waymeter.operators.sections import compute_route_sections
from waymeter.operators.tracks import (
    get_activity_tracks,
    explode_parts,
    node_tracks,
    simplify_tracks,
)
from waymeter.schemas import PAIR_KEY

# Half the width of a route's corridor, and the tolerance for simplifying tracks.
RADIUS_M = 200.0
TOLERANCE_DEG = 0.001

# Minimum and maximum tracks per task. Fewer than the minimum do not justify the task overhead.
_TRACKS_PER_TASK = 250, 20_000


@dataclass(frozen=True)
class Matcher:
    """Matches activities to one set of routes. Its route indexes are built once and reused."""

    network: RouteNetwork
    radius_m: float = RADIUS_M
    tolerance_deg: float = TOLERANCE_DEG
    screens: bool = False

    def __post_init__(self) -> None:
        if not (self.radius_m > 0 and self.tolerance_deg >= 0):
            raise ValueError(
                "The radius must be positive and the tolerance must not be negative."
            )

    def for_few(self, network: RouteNetwork) -> "Matcher":
        """Return a matcher for routes that few tracks are near.

        It prefilters tracks to avoid simplifying the distant ones.
        """
        return replace(self, network=network, screens=True)

    @computed_once
    def outlines(self) -> Corridors:
        simplified = simplify_tracks(self.network.tracks, self.tolerance_deg)
        return build_route_corridors(simplified, self.radius_m, SPHERE)

    @computed_once
    def corridors(self) -> Corridors:
        return build_route_corridors(self.network.tracks, self.radius_m, WGS84)

    @computed_once
    def locator(self) -> RouteEdgeIndex:
        return build_edge_index_metres(self.network.edges, self.radius_m)

    def index_builders(self) -> list[Callable[[], object]]:
        """Return index builders for later stages, to run concurrently with the relevance check."""
        return [lambda: self.corridors, lambda: self.locator]

    def proximity_join(self, activities: DataFrame) -> DataFrame:
        """Return the relevant pairs, with the ``distance_m`` between their simplified tracks."""
        tracks = get_activity_tracks(activities)
        if self.screens:
            tracks = build_corridor_prefilter(self.outlines).passing(tracks)
        simplified = simplify_tracks(
            repartition_small_scan(tracks, "activity_id"), self.tolerance_deg
        )
        return find_tracks_within_radius(simplified, self.outlines)

    def flag(self, pending: Counted) -> Counted:
        """Check tracks from ``find_pending_work`` for relevance to their ``unflagged`` routes only.

        Adds ``near``, the routes that match, and ``route_ids``, all routes that now need clipping.
        """
        simplified = simplify_tracks(
            pending.rows.filter("size(unflagged) > 0"), self.tolerance_deg
        )
        simplified = pending.gathered(simplified, _TRACKS_PER_TASK[0])
        nearby_pairs = find_tracks_within_radius(
            simplified, self.outlines, "array_contains(unflagged, route_id)"
        )
        nearby_routes = materialize_lookup(
            group_routes_by_activity(nearby_pairs).withColumnRenamed(
                "route_ids", "found"
            )
        )
        flagged = pending.rows.join(nearby_routes, "activity_id", "left").selectExpr(
            "*", "nvl(found, array()) AS near", "concat(unclipped, near) AS route_ids"
        )
        return Counted(flagged, pending.count)

    def clip(
        self, tracks: Counted, *passthrough_cols: str, lines: bool = True
    ) -> DataFrame:
        """Clip each valid track to the corridors of its ``route_ids`` using ``clip_tracks``."""
        noded = node_tracks(tracks.rows.filter("size(route_ids) > 0"))
        return self.clip_noded(
            Counted(noded, tracks.count), *passthrough_cols, lines=lines
        )

    def clip_noded(
        self, noded: Counted, *passthrough_cols: str, lines: bool = True
    ) -> DataFrame:
        """Like ``clip``, but for ``node_tracks`` output, which can be reused for any radius."""
        # This is the stage's last shuffle, done while each track is still a single compact row.
        parts = explode_parts(
            noded.rows.repartition(noded.tasks(*_TRACKS_PER_TASK), "activity_id")
        )
        route_filter = "array_contains(route_ids, route_id)"
        return clip_tracks(
            parts,
            self.corridors,
            wanted=route_filter,
            carried=passthrough_cols,
            lines=lines,
        )

    def corridor_intersections(
        self, activities: DataFrame, pairs: DataFrame | None = None, lines: bool = True
    ) -> DataFrame:
        """Return the clipped pieces of relevant pairs, with only endpoints if ``lines`` is false.

        If given, ``pairs`` are assumed to be relevant, and their activities must have valid tracks.
        """

        def find_relevant_routes() -> Measured:
            relevant_pairs = self.proximity_join(activities) if pairs is None else pairs
            return measured(group_routes_by_activity(relevant_pairs))

        relevant_routes, _ = run_concurrently(
            self.network.spark, find_relevant_routes, lambda: self.corridors
        )
        return self.clip(join_activity_tracks(relevant_routes, activities), lines=lines)

    def intersections_by_radius(
        self, activities: DataFrame, pairs: DataFrame, radii_m: Sequence[int]
    ) -> list[DataFrame]:
        """For each radius, return the clipped endpoints for ``pairs`` whose ``distance_m`` is
        within it. Tracks are read and noded once, regardless of the number of radii."""
        distances = aliased_exprs(
            distances="collect_list(struct(route_id, distance_m))"
        )
        tracks = join_activity_tracks(
            measured(pairs.groupBy("activity_id").agg(*distances)), activities
        )
        noded = checkpoint(node_tracks(tracks.rows))

        def clip_at_radius(radius_m: int) -> DataFrame:
            route_ids_expr = f"filter(distances, d -> d.distance_m <= {radius_m}).route_id AS route_ids"
            nearby_tracks = noded.selectExpr(
                "activity_id", "parts", route_ids_expr
            ).filter("size(route_ids) > 0")
            matcher = replace(self, radius_m=radius_m)
            return matcher.clip_noded(Counted(nearby_tracks, tracks.count), lines=False)

        return run_concurrently(
            self.network.spark,
            *(partial(clip_at_radius, radius_m) for radius_m in radii_m),
        )

    def covered_intervals(
        self, activities: DataFrame, pairs: DataFrame | None = None
    ) -> DataFrame:
        """Return the disjoint route intervals each relevant pair covers, without building lines."""
        pieces, edge_index = run_concurrently(
            self.network.spark,
            lambda: self.corridor_intersections(activities, pairs, lines=False),
            lambda: self.locator,
        )
        return merge_intervals(
            compute_route_sections(pieces, edge_index), PAIR_KEY
        ).drop("stretch_no")


def group_routes_by_activity(pairs: DataFrame, *keys: str) -> DataFrame:
    """Group pairs by activity and ``keys``, collecting the distinct ``route_ids``."""
    return pairs.groupBy("activity_id", *keys).agg(
        *aliased_exprs(route_ids="collect_set(route_id)")
    )


def join_activity_tracks(
    pairs: Measured, activities: DataFrame, *columns: str
) -> Counted:
    """Join each activity's ``track`` and ``columns``. Route geometry comes from the corridors."""
    tracks = activities.selectExpr(
        "id AS activity_id", "summary_track AS track", *columns
    )
    return Counted(
        repartition_small_scan(pairs.select_from(tracks, "inner"), "activity_id"),
        pairs.count,
    )


def find_pending_work(
    requested: Measured, activities: DataFrame, flags: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Find pending work for each activity's ``requested`` routes, given stored flags and pieces.

    Returns one row per valid ``track``, with its ``athlete_id``, the routes that are still
    ``unflagged``, and those that are flagged relevant but ``unclipped``.
    """
    stored = requested.select_from(union_all(flags, pieces.select(*PAIR_KEY)))
    status_by_activity = stored.groupBy("activity_id").agg(
        *aliased_exprs(
            flagged="collect_set(nvl2(relevant, route_id, NULL))",
            waiting="""array_except(collect_set(if(relevant, route_id, NULL)),
                collect_set(nvl2(relevant, NULL, route_id)))""",
        )
    )
    tracks = requested.select_from(
        get_activity_tracks(activities, "athlete_id"), "inner"
    )
    return (
        repartition_small_scan(tracks, "activity_id")
        .join(status_by_activity, "activity_id", "left")
        .selectExpr(
            "* EXCEPT (route_ids, flagged, waiting)",
            "array_except(route_ids, nvl(flagged, array())) AS unflagged",
            "array_intersect(route_ids, nvl(waiting, array())) AS unclipped",
        )
    )


def to_relevance_rows(flagged: DataFrame) -> DataFrame:
    """Convert the output of ``Matcher.flag`` to new rows for the relevance table."""
    pairs = flagged.selectExpr("activity_id", "near", "explode(unflagged) AS route_id")
    return pairs.selectExpr(*PAIR_KEY, "array_contains(near, route_id) AS relevant")
