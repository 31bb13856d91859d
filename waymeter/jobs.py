"""Registry of the jobs exposed by the CLI."""

from waymeter.models import discovery, map_matching, moving_time, recommend, sport
from waymeter.plans import (
    catalogue,
    changes,
    coverage,
    exchange,
    geometry,
    ledger,
    loading,
    parsing,
    queue,
    sync,
    write_back,
)
from waymeter.reports import (
    audits,
    courses,
    feed,
    operations,
    progress,
    routes,
    starts,
    stretches,
    totals,
    waypoints,
)
from waymeter.streaming import monitors, workers

JOBS = (
    coverage.route_coverage,
    coverage.proximity_join,
    coverage.corridor_intersections,
    coverage.route_sections,
    changes.apply_change_log,
    changes.ingest_created_activities,
    changes.patch_activities,
    changes.delete_activities_and_refresh,
    changes.erase_deauthorized_athletes,
    geometry.simplify_tracks,
    geometry.track_lengths,
    geometry.node_tracks,
    geometry.clip_tracks,
    geometry.pair_distances,
    geometry.route_corridors,
    geometry.locate_on_route,
    ledger.process_pending_pairs,
    ledger.drain_ledger_in_batches,
    ledger.process_claimed_batch,
    ledger.backfill_coverage,
    ledger.triage_pending_pairs,
    ledger.refresh_route_stats,
    ledger.stage_counts,
    catalogue.rematch_edited_routes,
    loading.load_snapshot,
    loading.compact_tables,
    sync.sync_database_tables,
    write_back.apply_changes_to_database,
    exchange.dump_spatial_tables,
    exchange.load_spatial_tables,
    exchange.exchange_spatial_tables,
    parsing.parse_events,
    parsing.classify_events,
    parsing.extract_updates,
    parsing.parse_activity_docs,
    parsing.decode_tracks,
    parsing.normalize_activities,
    parsing.enrich_creates,
    queue.enqueue_missing_pairs,
    queue.pending_backlog,
    queue.claim_oldest_pairs,
    queue.release_stranded_claims,
    monitors.stream_event_counts,
    monitors.stream_first_deliveries,
    monitors.stream_create_fetch_join,
    monitors.stream_owner_bursts,
    workers.stream_change_log,
    workers.stream_route_coverage,
    workers.stream_ledger_worker,
    workers.stream_ledger_upkeep,
    workers.stream_route_matches,
    audits.radius_sensitivity,
    audits.simplification_misses,
    audits.miscredited_pieces,
    audits.summary_track_error,
    audits.track_quality_audit,
    courses.repeated_courses,
    courses.approx_similar_tracks,
    feed.event_outcomes,
    feed.activity_history,
    feed.event_order_conflicts,
    feed.delivery_audit,
    operations.queue_wait_times,
    operations.refetch_worklist,
    progress.route_leaderboard,
    progress.new_ground_per_activity,
    progress.route_pioneers,
    progress.completion_milestones,
    progress.monthly_coverage,
    progress.coverage_by_sport_and_year,
    progress.multi_day_trips,
    routes.route_overlaps,
    routes.nearest_routes,
    routes.approx_route_visitors,
    starts.duplicate_recordings,
    starts.outing_partner_groups,
    starts.start_hotspots,
    stretches.covered_stretches,
    stretches.remaining_gaps,
    stretches.stage_completion,
    stretches.route_usage_profile,
    stretches.export_coverage_maps,
    stretches.essential_activities,
    totals.activity_heatmap,
    totals.athlete_weekly_totals,
    totals.approx_speed_quantiles,
    waypoints.approx_waypoint_coverage,
    discovery.discover_unlisted_routes,
    map_matching.match_tracks_in_order,
    moving_time.predict_moving_time,
    recommend.recommend_routes,
    sport.predict_sport,
)
