"""Incrementally apply an updated route catalogue."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import checkpoint, measured
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.coverage import compute_route_stats
from waymeter.operators.network import RouteNetwork, diff_routes
from waymeter.plans.coverage import with_coverage
from waymeter.plans.results import (
    build_derived_changes,
    drop_route_results,
    build_snapshot_matcher,
    match_and_clip_activities,
)
from waymeter.schemas import (
    ACTIVITIES,
    ATHLETE_ROUTE_KEY,
    ATHLETES,
    REVISED_ROUTES,
    ROUTE_STATS,
    ROUTES,
)
from waymeter.sources.export import get_table_path
from waymeter.sources.snapshots import Change, Snapshot


def rematch_edited_routes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalogue: str | None = None,
) -> DataFrame:
    """Apply an updated route catalogue and rematch only the routes that changed.

    ``catalogue`` is the path to the full route revision history and defaults to the source's
    ``revised_routes``. The highest ``revision_id`` of each route is used. Returns the covered
    length before and after for every athlete and every route whose ``change`` is 'added', 'edited'
    or 'removed'. Any track difference counts as an edit, and a rename as a removal and an addition.
    """
    before = Snapshot.open(spark, source, output)
    matcher = build_snapshot_matcher(before)
    after = before = with_coverage(before, matcher)
    revisions = spark.read.schema(REVISED_ROUTES.ddl).parquet(
        catalogue or get_table_path(source, REVISED_ROUTES)
    )
    latest_track = aliased_exprs(track="max_by(track, revision_id)")
    routes = checkpoint(
        revisions.groupBy(*aliased_exprs(id="route_id")).agg(*latest_track)
    )
    changed_routes = measured(diff_routes(before.read(ROUTES), routes))

    if changed_routes.count:
        network = RouteNetwork(routes).restricted_to(changed_routes.lookup)
        flags, traces = match_and_clip_activities(
            before, matcher.for_few(network), before.read(ACTIVITIES)
        )
        stats = compute_route_stats(
            traces.sections.rows, before.read(ATHLETES), network
        )
        inserts = build_derived_changes(flags, traces) | {
            ROUTE_STATS: Change.append(stats)
        }
        deletes = drop_route_results(changed_routes.rows)
        changes = {
            table: change.plus(*inserts[table].added)
            for table, change in deletes.items()
        }
        after = before.commit(changes | {ROUTES: Change.replace(routes)})

    old_stats, new_stats = (
        snapshot.read(ROUTE_STATS)
        .join(changed_routes.lookup, "route_id")
        .withColumnRenamed("covered_length", name)
        for snapshot, name in ((before, "length_before"), (after, "length_after"))
    )
    comparison = old_stats.join(
        new_stats, [*ATHLETE_ROUTE_KEY, "change"], "full"
    ).fillna(0.0)
    return comparison.select(
        "route_id", "athlete_id", "change", "length_before", "length_after"
    )
