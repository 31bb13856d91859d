"""Shared input loading for the coverage reports."""

from pyspark.sql import DataFrame

from waymeter.execution import checkpoint
from waymeter.operators.intervals import merge_intervals
from waymeter.operators.network import RouteNetwork
from waymeter.operators.sections import with_activity_columns
from waymeter.plans.results import has_results_for_all_pairs, build_snapshot_matcher
from waymeter.schemas import ACTIVITIES, PAIR_KEY, SECTIONS
from waymeter.sources.snapshots import Snapshot


def read_sections(snapshot: Snapshot) -> tuple[DataFrame, RouteNetwork]:
    """Return the route sections covered by each activity, and the route network.

    Rows are disjoint intervals along the route for each activity-route pair, with the activity's
    ``athlete_id``, ``start_date`` and ``activity_type``. The snapshot's stored sections are reused
    if they cover all pairs; otherwise all activities are matched from scratch.
    """
    matcher = build_snapshot_matcher(snapshot)
    activities = snapshot.read(ACTIVITIES)
    if has_results_for_all_pairs(snapshot):
        intervals = merge_intervals(snapshot.read(SECTIONS), PAIR_KEY).drop(
            "stretch_no"
        )
    else:
        intervals = matcher.covered_intervals(activities)
    sections = with_activity_columns(
        intervals, activities, "start_date", "activity_type"
    )
    return checkpoint(sections), matcher.network
