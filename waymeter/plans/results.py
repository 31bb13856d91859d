"""Incremental maintenance of the derived tables as the ledger, activities and routes change.

Most functions here return changes without committing them, so that a job can include them in its
own commit.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from waymeter.execution import Counted, Measured, run_concurrently, measured, union_all
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.coverage import (
    select_athlete_ids,
    covered_length,
    find_missing_stats_keys,
    filter_by_athletes,
    refresh_route_stats,
    compute_route_stats,
)
from waymeter.operators.ledger import filter_processed
from waymeter.operators.matching import (
    RADIUS_M,
    TOLERANCE_DEG,
    Matcher,
    to_relevance_rows,
    find_pending_work,
    join_activity_tracks,
    group_routes_by_activity,
)
from waymeter.operators.network import RouteNetwork
from waymeter.operators.sections import (
    PIECE_KEY,
    to_intersection_rows,
    compute_route_sections,
)
from waymeter.schemas import (
    ACTIVITIES,
    ATHLETE_ROUTE_KEY,
    ATHLETES,
    INTERSECTIONS,
    PROCESSING_LEDGER,
    PAIR_KEY,
    PER_ACTIVITY_RESULT_TABLES,
    RELEVANCE,
    ROUTE_STATS,
    ROUTES,
    SECTIONS,
)
from waymeter.sources.layers import bucket_expr
from waymeter.sources.snapshots import (
    Change,
    Changes,
    SnapshotProperties,
    Snapshot,
    StagedRows,
)

# Snapshot property set to 1 while the derived tables cover every activity-route pair. Otherwise
# they cover only the pairs requested in the ledger.
_ALL_PAIRS_MATCHED_KEY = "all_pairs_matched"
ALL_PAIRS_MATCHED_PROPERTIES: SnapshotProperties = {_ALL_PAIRS_MATCHED_KEY: 1}
PARTIALLY_MATCHED_PROPERTIES: SnapshotProperties = {_ALL_PAIRS_MATCHED_KEY: 0}

# (min, max) pieces per task. Below the minimum, a separate task is not worth the overhead.
PIECES_PER_TASK = 4000, 500_000


@dataclass(frozen=True)
class ClipResults:
    """Rows to add to the derived tables for newly clipped pairs.

    ``sections`` holds the section endpoints, ``lines`` their geometry, and ``buckets`` the bucket
    ids of their athletes.
    """

    intersections: StagedRows
    sections: Measured
    lines: DataFrame
    buckets: frozenset[int]


def build_snapshot_matcher(snapshot: Snapshot) -> Matcher:
    """Build a matcher for a snapshot's routes, with the radius and tolerance of its stored results."""
    return Matcher(
        RouteNetwork(snapshot.read(ROUTES)),
        snapshot.markers.get("radius_m", RADIUS_M),
        snapshot.markers.get("tolerance_deg", TOLERANCE_DEG),
    )


def has_derived_tables(snapshot: Snapshot) -> bool:
    return all(
        snapshot.holds(table) for table in (*PER_ACTIVITY_RESULT_TABLES, ROUTE_STATS)
    )


def has_results_for_all_pairs(snapshot: Snapshot) -> bool:
    return has_derived_tables(snapshot) and bool(
        snapshot.markers.get(_ALL_PAIRS_MATCHED_KEY)
    )


def get_pairs_to_backfill(snapshot: Snapshot) -> DataFrame:
    """Return the pairs marked processed if the snapshot lacks derived tables, otherwise no rows.

    An export records which pairs were processed but not their results, so the first job to run on
    it backfills those results along with its own.
    """
    processed_df = filter_processed(snapshot.read(PROCESSING_LEDGER)).select(*PAIR_KEY)
    return processed_df.filter(str(not has_derived_tables(snapshot)))


def union_backfill_pairs(snapshot: Snapshot, pairs_df: DataFrame) -> DataFrame:
    return pairs_df.select(*PAIR_KEY).union(get_pairs_to_backfill(snapshot))


def get_pending_work(
    snapshot: Snapshot, matcher: Matcher, pairs_df: DataFrame, *group_keys: str
) -> DataFrame:
    """Run ``find_pending_work`` on the pairs per activity and ``group_keys``. Scans activities once."""
    known_route_pairs_df = pairs_df.join(matcher.network.ids, "route_id", "semi")
    routes_by_activity = measured(
        group_routes_by_activity(known_route_pairs_df, *group_keys)
    )
    return find_pending_work(
        routes_by_activity, *map(snapshot.read, (ACTIVITIES, RELEVANCE, INTERSECTIONS))
    )


def compute_relevance_flags(
    snapshot: Snapshot, matcher: Matcher, pairs_df: DataFrame
) -> Counted:
    """Run ``Matcher.flag`` on the eligible pairs in ``pairs_df``, preserving stored flags."""
    pending_work, _ = run_concurrently(
        snapshot.spark,
        lambda: measured(get_pending_work(snapshot, matcher, pairs_df)),
        lambda: matcher.outlines,
    )
    return matcher.flag(pending_work)


def compute_flags_and_build_indexes(
    snapshot: Snapshot, matcher: Matcher, pairs_df: DataFrame
) -> Counted:
    """Run ``compute_relevance_flags`` while concurrently building the indexes for later stages."""
    flagged_pairs, *_ = run_concurrently(
        snapshot.spark,
        lambda: compute_relevance_flags(snapshot, matcher, pairs_df),
        *matcher.index_builders(),
    )
    return flagged_pairs


def clip_tracks_to_routes(
    snapshot: Snapshot, matcher: Matcher, tracks: Counted
) -> ClipResults:
    """Clip each ``track`` to its ``route_ids``. The input must include ``athlete_id``.

    The clipped pieces are staged directly in the table directory, and only their endpoints are
    read back.
    """
    extra_cols = ["athlete_id", "entry", "exit"]

    def stage_intersections() -> StagedRows:
        intersections_df = to_intersection_rows(
            matcher.clip(tracks, "athlete_id"), *extra_cols
        )
        return snapshot.write(INTERSECTIONS, intersections_df, also=extra_cols)

    staged, edge_index = run_concurrently(
        snapshot.spark, stage_intersections, lambda: matcher.locator
    )
    pieces_df = staged.dealt(
        staged.rows.select(*PIECE_KEY, *extra_cols), *PIECES_PER_TASK, "activity_id"
    )
    sections, buckets = materialize_with_buckets(
        compute_route_sections(pieces_df, edge_index, "athlete_id")
    )
    section_tracks_df = matcher.network.cut_route(sections.rows, "section_track")
    return ClipResults(staged, sections, section_tracks_df, buckets)


def match_and_clip_activities(
    snapshot: Snapshot, matcher: Matcher, activities_df: DataFrame
) -> tuple[DataFrame, ClipResults]:
    """Match activities against all routes and return flags and clip results for the relevant pairs."""
    routes_by_activity, *_ = run_concurrently(
        snapshot.spark,
        lambda: measured(
            group_routes_by_activity(matcher.proximity_join(activities_df))
        ),
        *matcher.index_builders(),
    )
    relevant_pairs_df = routes_by_activity.rows.selectExpr(
        "activity_id", "explode(route_ids) AS route_id"
    )
    tracks = join_activity_tracks(routes_by_activity, activities_df, "athlete_id")
    return relevant_pairs_df.selectExpr("*", "true AS relevant"), clip_tracks_to_routes(
        snapshot, matcher, tracks
    )


def materialize_with_buckets(df: DataFrame) -> tuple[Measured, frozenset[int]]:
    """Materialize ``df`` and collect its athletes' bucket ids in the sections table."""
    observation = Observation()
    metric_exprs = aliased_exprs(
        buckets=f"collect_set({bucket_expr(SECTIONS.bucket_by)})"
    )
    materialized = measured(df.observe(observation, *metric_exprs))
    return materialized, frozenset(observation.get["buckets"])


def process_increment(
    snapshot: Snapshot, matcher: Matcher, pairs_df: DataFrame, fill_grid: bool = False
) -> Changes:
    """Compute the derived table changes for ``pairs_df``, skipping pairs with stored results.

    With ``fill_grid``, also add rows for athletes and routes missing from the stored statistics.
    """
    return process_flagged_pairs(
        snapshot,
        matcher,
        compute_flags_and_build_indexes(snapshot, matcher, pairs_df),
        fill_grid,
    )


def process_flagged_pairs(
    snapshot: Snapshot,
    matcher: Matcher,
    flagged_pairs: Counted,
    fill_grid: bool = False,
) -> Changes:
    """Run the stages of ``process_increment`` that follow relevance flagging.

    The sections scan is pruned to the affected athletes' buckets.
    """
    network = matcher.network
    athletes_df = snapshot.read(ATHLETES)
    clip_results = clip_tracks_to_routes(snapshot, matcher, flagged_pairs)
    changes = build_derived_changes(to_relevance_rows(flagged_pairs.rows), clip_results)
    new_sections = clip_results.sections
    if not has_derived_tables(snapshot):
        sections_df = union_all(snapshot.read(SECTIONS), new_sections.rows)
        return changes | {
            ROUTE_STATS: Change.replace(
                compute_route_stats(sections_df, athletes_df, network)
            )
        }

    keys_df = new_sections.gathered(
        new_sections.rows.select(*ATHLETE_ROUTE_KEY), PIECES_PER_TASK[0]
    )
    affected_keys_df = new_sections.hinted(keys_df.distinct())
    existing_sections_df = snapshot.read(SECTIONS, clip_results.buckets).join(
        affected_keys_df, ATHLETE_ROUTE_KEY, "semi"
    )
    coverage_df = covered_length(
        union_all(existing_sections_df, new_sections.rows), network, ATHLETE_ROUTE_KEY
    )
    stats_change = Change.upsert(filter_by_athletes(coverage_df, athletes_df))
    if fill_grid:
        stats_change = stats_change.plus(
            _compute_missing_route_stats(snapshot, network).join(
                affected_keys_df, ATHLETE_ROUTE_KEY, "anti"
            )
        )
    return changes | {ROUTE_STATS: stats_change}


def build_derived_changes(
    flags_df: DataFrame,
    clip_results: ClipResults,
    delete_keys_df: DataFrame | None = None,
) -> Changes:
    """Build changes that delete results by ``activity_id`` in ``delete_keys_df``, then append new ones."""
    return {
        RELEVANCE: Change.append(flags_df, delete_keys_df),
        INTERSECTIONS: Change.append(clip_results.intersections, delete_keys_df),
        SECTIONS: Change(
            (clip_results.lines,),
            delete_keys_df,
            expected_rows=clip_results.sections.count,
        ),
    }


def backfill_route_stats(snapshot: Snapshot, network: RouteNetwork) -> Snapshot:
    """Commit rows for the athletes and routes missing from the stored statistics."""
    if not has_derived_tables(snapshot):
        return snapshot
    return snapshot.commit(
        {ROUTE_STATS: Change.append(_compute_missing_route_stats(snapshot, network))}
    )


def _compute_missing_route_stats(
    snapshot: Snapshot, network: RouteNetwork
) -> DataFrame:
    missing_keys_df = find_missing_stats_keys(
        snapshot.read(ROUTE_STATS), snapshot.read(ATHLETES), network
    )
    materialized_keys, buckets = materialize_with_buckets(missing_keys_df)
    return refresh_route_stats(
        snapshot.read(SECTIONS, buckets), materialized_keys, network
    )


def propagate_activity_changes(
    snapshot: Snapshot,
    matcher: Matcher,
    deleted_activities_df: DataFrame,
    deleted_athletes_df: DataFrame | None = None,
    new_activities_df: DataFrame | None = None,
    affected_athletes: Measured | None = None,
) -> Changes:
    """Propagate activity and athlete changes to the snapshot's derived tables, if it has any.

    ``deleted_activities_df`` holds the ``id`` and ``athlete_id`` of each deleted activity, and
    ``deleted_athletes_df`` the ``id`` of each deleted athlete. ``new_activities_df`` holds new
    activity rows, which may reuse a deleted id. Pass the stored athletes involved in any of these
    changes as ``affected_athletes`` to avoid reading other athletes' rows.
    """
    delete_keys_df = deleted_activities_df.selectExpr("id AS activity_id", "athlete_id")
    changes = {
        table: Change.delete(delete_keys_df)
        for table in PER_ACTIVITY_RESULT_TABLES
        if snapshot.holds(table)
    }
    athletes_df = (
        snapshot.read(ATHLETES) if affected_athletes is None else affected_athletes.rows
    )
    deleted_athlete_ids_df = None
    if deleted_athletes_df is not None and snapshot.holds(ROUTE_STATS):
        athletes_df = athletes_df.join(deleted_athletes_df, "id", "anti")
        deleted_athlete_ids_df = select_athlete_ids(deleted_athletes_df)
        changes[ROUTE_STATS] = Change.delete(deleted_athlete_ids_df, "athlete_id")
    if not has_derived_tables(snapshot):
        return changes

    (materialized_deletes, buckets), new_section_dfs = (
        materialize_with_buckets(delete_keys_df),
        [],
    )
    if new_activities_df is not None:
        flags_df, clip_results = match_and_clip_activities(
            snapshot, matcher, new_activities_df
        )
        changes = build_derived_changes(
            flags_df, clip_results, materialized_deletes.rows
        )
        buckets = buckets | clip_results.buckets
        new_section_dfs = [clip_results.sections.rows]
    existing_sections_df = snapshot.read(SECTIONS, buckets)
    deleted_activity_ids_df = materialized_deletes.lookup.select("activity_id")
    if affected_athletes is not None:
        existing_sections_df = affected_athletes.called("athlete_id").select_from(
            existing_sections_df
        )
    sections_df = union_all(
        existing_sections_df.join(deleted_activity_ids_df, "activity_id", "anti"),
        *new_section_dfs,
    )
    changed_df = union_all(
        existing_sections_df.join(deleted_activity_ids_df, "activity_id", "semi"),
        *new_section_dfs,
    )
    updated_stats_df = recompute_changed_route_stats(
        changed_df, sections_df, athletes_df, matcher.network
    )
    return changes | {
        ROUTE_STATS: Change.upsert(
            updated_stats_df, deleted_athlete_ids_df, "athlete_id"
        )
    }


def recompute_changed_route_stats(
    changed_df: DataFrame,
    sections_df: DataFrame,
    athletes_df: DataFrame,
    network: RouteNetwork,
) -> DataFrame:
    """Recompute statistics for the athlete-route keys in ``changed_df``."""
    keys_df = filter_by_athletes(
        changed_df.select(*ATHLETE_ROUTE_KEY).distinct(), athletes_df
    )
    return refresh_route_stats(sections_df, measured(keys_df), network)


def drop_route_results(route_ids_df: DataFrame) -> Changes:
    """Build changes that delete all results for each ``route_id``."""
    return dict.fromkeys(
        (*PER_ACTIVITY_RESULT_TABLES, ROUTE_STATS),
        Change.delete(route_ids_df, "route_id"),
    )
