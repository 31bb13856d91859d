"""The main route coverage job, plus standalone jobs for its stages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import run_concurrently
from waymeter.operators import sections
from waymeter.operators.coverage import compute_route_stats
from waymeter.operators.matching import RADIUS_M, TOLERANCE_DEG, Matcher
from waymeter.operators.network import RouteNetwork
from waymeter.plans.results import (
    ALL_PAIRS_MATCHED_PROPERTIES,
    build_derived_changes,
    has_results_for_all_pairs,
    backfill_route_stats,
    has_derived_tables,
    process_increment,
    match_and_clip_activities,
)
from waymeter.schemas import (
    ACTIVITIES,
    ATHLETES,
    INTERSECTIONS,
    ROUTE_STATS,
    ROUTES,
    SECTIONS,
)
from waymeter.sources.export import scan_table
from waymeter.sources.snapshots import Change, Changes, Snapshot


def route_coverage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    radius_m: float = RADIUS_M,
    tolerance_deg: float = TOLERANCE_DEG,
) -> DataFrame:
    """Compute how many distinct metres of each route each athlete has covered.

    All valid tracks are included, regardless of sport or date. The relevant pairs, intersections,
    sections and statistics are committed together, overwriting any previous results. Returns
    the statistics: one row per athlete and route, with 0 where nothing is covered.
    """
    snapshot = Snapshot.open(spark, source, output)
    parameters = {"radius_m": radius_m, "tolerance_deg": tolerance_deg}
    matcher = Matcher(RouteNetwork(snapshot.read(ROUTES)), **parameters)
    changes = build_coverage_tables(snapshot, matcher)
    return snapshot.commit(changes, parameters | ALL_PAIRS_MATCHED_PROPERTIES).read(
        ROUTE_STATS
    )


def build_coverage_tables(snapshot: Snapshot, matcher: Matcher) -> Changes:
    """Return the changes for a full refresh of all four derived tables."""
    flags, traces = match_and_clip_activities(
        snapshot, matcher, snapshot.read(ACTIVITIES)
    )
    stats = compute_route_stats(
        traces.sections.rows, snapshot.read(ATHLETES), matcher.network
    )
    changes = build_derived_changes(flags, traces) | {ROUTE_STATS: Change.append(stats)}
    return {table: replace(change, base=()) for table, change in changes.items()}


def with_coverage(snapshot: Snapshot, matcher: Matcher) -> Snapshot:
    """Return a snapshot with results for every activity-route pair, backfilling missing ones."""
    if has_results_for_all_pairs(snapshot):
        return backfill_route_stats(snapshot, matcher.network)
    if not has_derived_tables(snapshot):
        return snapshot.commit(
            build_coverage_tables(snapshot, matcher), ALL_PAIRS_MATCHED_PROPERTIES
        )
    relevant_pairs = matcher.proximity_join(snapshot.read(ACTIVITIES))
    changes = process_increment(snapshot, matcher, relevant_pairs, fill_grid=True)
    return snapshot.commit(changes, ALL_PAIRS_MATCHED_PROPERTIES)


def proximity_join(
    spark: SparkSession,
    source: str,
    radius_m: float = RADIUS_M,
    tolerance_deg: float = TOLERANCE_DEG,
) -> DataFrame:
    """Find the activity-route pairs whose simplified tracks are within ``radius_m`` of each other.

    ``distance_m`` is the spherical distance between the lines, not just their vertices. The radius
    is not padded for simplification error, so a pair whose original tracks are close can be missed.
    """
    matcher = read_matcher(spark, source, radius_m, tolerance_deg)
    return matcher.proximity_join(scan_table(spark, source, ACTIVITIES))


def corridor_intersections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    radius_m: float = RADIUS_M,
    tolerance_deg: float = TOLERANCE_DEG,
) -> DataFrame:
    """Clip each relevant activity to the route corridors and write the resulting pieces.

    Tracks are first split at their self-intersections, so an out-and-back activity yields open
    pieces instead of a single closed one.
    """
    matcher = read_matcher(spark, source, radius_m, tolerance_deg)
    pieces = matcher.corridor_intersections(scan_table(spark, source, ACTIVITIES))
    intersections = sections.to_intersection_rows(pieces)
    return (
        Snapshot.open(spark, source, output)
        .store(INTERSECTIONS, intersections)
        .drop("id")
    )


def route_sections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    radius_m: float = RADIUS_M,
    tolerance_deg: float = TOLERANCE_DEG,
) -> DataFrame:
    """Write the route section between the projected endpoints of each clipped piece."""
    matcher = read_matcher(spark, source, radius_m, tolerance_deg)
    activities = scan_table(spark, source, ACTIVITIES)
    pieces, edge_index = run_concurrently(
        spark,
        lambda: matcher.corridor_intersections(activities, lines=False),
        lambda: matcher.locator,
    )
    athlete_sections = sections.with_activity_columns(
        sections.compute_route_sections(pieces, edge_index), activities
    )
    section_tracks = matcher.network.cut_route(athlete_sections, "section_track")
    return (
        Snapshot.open(spark, source, output)
        .store(SECTIONS, section_tracks)
        .drop("athlete_id")
    )


def read_network(spark: SparkSession, source: str) -> RouteNetwork:
    return RouteNetwork(scan_table(spark, source, ROUTES))


def read_matcher(
    spark: SparkSession,
    source: str,
    radius_m: float = RADIUS_M,
    tolerance_deg: float = TOLERANCE_DEG,
) -> Matcher:
    return Matcher(read_network(spark, source), radius_m, tolerance_deg)
