"""Reports on which parts of each route an athlete has covered.

These reports use linear referencing (distance along the route), so a route that passes the same
location twice has two stretches there. If ``output`` is a table directory, they reuse its stored
sections.
"""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import checkpoint, scratch_table
from waymeter.functions.sql import double, aliased_exprs
from waymeter.operators.coverage import covered_length, filter_by_athletes
from waymeter.operators.intervals import (
    merge_by_anchor,
    split_into_elementary_intervals,
    first_cover,
    assign_interval_groups,
    snap_to_ticks,
    split_at_multiples,
    union_intervals,
    with_anchor,
)
from waymeter.operators.network import RouteNetwork
from waymeter.operators.ordered import OrderedScan
from waymeter.reports.inputs import read_sections
from waymeter.schemas import ATHLETE_ROUTE_KEY, ATHLETES, LINE_TYPE, PAIR_KEY, Table
from waymeter.sources.maps import write_maps
from waymeter.sources.snapshots import Change, Snapshot

# Sections separated by at most this gap are merged into one stretch.
MERGE_GAP_M = 0.01

# Minimum overlap for a stage or kilometre to count as visited.
MIN_OVERLAP_M = 1

ROUTE_STAGES = Table(
    "route_stages",
    {
        "route_id": "string",
        "stage_no": "int",
        "start_m": "double",
        "end_m": "double",
        "stage_track": LINE_TYPE,
    },
)


def covered_stretches(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List each athlete's continuous covered stretches, with activity counts and date ranges."""
    sections, _ = read_sections(Snapshot.open(spark, source, output))
    interval_groups = assign_interval_groups(
        merge_by_anchor(sections, ATHLETE_ROUTE_KEY), ATHLETE_ROUTE_KEY, MERGE_GAP_M
    )
    return (
        with_anchor(sections)
        .join(interval_groups.drop("start_m", "end_m"), [*ATHLETE_ROUTE_KEY, "anchor"])
        .groupBy(*ATHLETE_ROUTE_KEY, "stretch_no")
        .agg(
            *aliased_exprs(
                start_m="min(start_m)",
                end_m="max(end_m)",
                activities="count(DISTINCT activity_id)",
                first_date="min(start_date)",
                last_date="max(start_date)",
            )
        )
    )


def remaining_gaps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the coverage gaps on each route an athlete has started, with endpoint coordinates."""
    sections, network = read_sections(Snapshot.open(spark, source, output))
    route_window = "OVER (PARTITION BY athlete_id, route_id ORDER BY start_m)"
    gap_bounds_expr = (
        "stack(2, done_m, start_m, end_m, if(next_m IS NULL, route_m, NULL))"
    )
    gaps = (
        union_intervals(sections, ATHLETE_ROUTE_KEY, MERGE_GAP_M)
        .selectExpr(
            "*",
            f"lag(end_m, 1, 0D) {route_window} AS done_m",
            f"lead(start_m) {route_window} AS next_m",
        )
        .transform(network.with_lengths)
        .selectExpr(*ATHLETE_ROUTE_KEY, f"{gap_bounds_expr} AS (start_m, end_m)")
        .filter(f"end_m - start_m > {double(MERGE_GAP_M)}")
        .selectExpr("*", f"row_number() {route_window} AS gap_no")
    )
    return network.with_end_places(gaps).selectExpr(
        *ATHLETE_ROUTE_KEY,
        "gap_no",
        "start_m",
        "end_m",
        "end_m - start_m AS length_m",
        "head.at.lon AS start_lon",
        "head.at.lat AS start_lat",
        "tail.at.lon AS end_lon",
        "tail.at.lat AS end_lat",
    )


def stage_completion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    stage_m: float = 10_000.0,
) -> DataFrame:
    """Split routes into stages, write their geometry and return coverage per athlete and stage."""
    snapshot = Snapshot.open(spark, source, output)
    sections, network = read_sections(snapshot)
    stages = _split_routes_into_steps(network, stage_m).selectExpr(
        "*", "step + 1 AS stage_no"
    )
    stage_tracks = network.cut_route(network.with_end_places(stages), "stage_track")
    snapshot.commit({ROUTE_STAGES: Change.replace(stage_tracks)})
    stretches = union_intervals(sections, ATHLETE_ROUTE_KEY, MERGE_GAP_M)
    # Derive stage length from route length to avoid skew: a join would send all of a stage's
    # athletes to one task.
    full_stage_m = double(stage_m)
    return (
        _compute_step_coverage(stretches, ATHLETE_ROUTE_KEY, stage_m)
        .filter(f"covered_m >= {MIN_OVERLAP_M}")
        .transform(network.with_lengths)
        .selectExpr(
            "*",
            f"least(route_m, (step + 1) * {full_stage_m}) - step * {full_stage_m} AS stage_m",
        )
        .selectExpr(
            *ATHLETE_ROUTE_KEY,
            "step + 1 AS stage_no",
            "stage_m",
            "covered_m",
            "least(1D, covered_m / stage_m) AS share",
        )
    )


def route_usage_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the activity count, athlete count and covered length for each route kilometre."""
    sections, network = read_sections(Snapshot.open(spark, source, output))
    step_m, step_key = 1000.0, ["route_id", "step"]
    # Repartition by activity before splitting, to shuffle one row per section, not per kilometre.
    usage_counts = (
        _compute_step_coverage(
            sections.repartition("activity_id"), [*PAIR_KEY, "athlete_id"], step_m
        )
        .filter(f"covered_m >= {MIN_OVERLAP_M}")
        .groupBy(*step_key)
        .agg(
            *aliased_exprs(activities="count(*)", athletes="count(DISTINCT athlete_id)")
        )
    )
    stretches = union_intervals(split_at_multiples(sections, step_m, "step"), step_key)
    coverage = stretches.groupBy(*step_key).agg(
        *aliased_exprs(covered_m="sum(end_m - start_m)")
    )
    return (
        _split_routes_into_steps(network, step_m)
        .join(usage_counts, step_key, "left")
        .join(coverage, step_key, "left")
        .selectExpr("route_id", "step AS km_no", "activities", "athletes", "covered_m")
        .fillna(0)
    )


def _split_routes_into_steps(network: RouteNetwork, step_m: float) -> DataFrame:
    route_intervals = network.measures.rows.selectExpr(
        "route_id", "0D AS start_m", "route_m AS end_m"
    )
    return split_at_multiples(route_intervals, step_m, "step")


def _compute_step_coverage(
    disjoint_intervals: DataFrame, keys: list[str], step_m: float
) -> DataFrame:
    """Sum the covered length (``covered_m``) per group and route ``step``."""
    split_intervals = split_at_multiples(disjoint_intervals, step_m, "step")
    return split_intervals.groupBy(*keys, "step").agg(
        *aliased_exprs(covered_m="sum(end_m - start_m)")
    )


def export_coverage_maps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each athlete's stretches of each route as one GeoJSON feature.

    The geometry follows the route, so no recorded track is exposed. Features are written as JSON
    Lines, one directory per route. The ``coverage_maps`` marker is then updated to point to the
    new export.
    """
    snapshot = Snapshot.open(spark, source, output)
    sections, network = read_sections(snapshot)
    sections = filter_by_athletes(sections, snapshot.read(ATHLETES))
    stretches = network.with_end_places(
        union_intervals(sections, ATHLETE_ROUTE_KEY, MERGE_GAP_M)
    )
    sorted_lines_expr = "sort_array(collect_list(struct(stretch_no, line))).line"
    feature_expr = """to_json(named_struct(
        'type', 'Feature',
        'properties', struct(athlete_id, route_id, covered_length),
        'geometry', named_struct(
            'type', 'MultiLineString',
            'coordinates', transform(lines, line -> transform(line, v -> array(v.lon, v.lat))))))"""
    features = checkpoint(
        network.cut_route(stretches, "line")
        .groupBy(*ATHLETE_ROUTE_KEY)
        .agg(*aliased_exprs(lines=sorted_lines_expr))
        .join(
            covered_length(sections, network, ATHLETE_ROUTE_KEY),
            ATHLETE_ROUTE_KEY,
            "left",
        )
        .fillna(0.0, ["covered_length"])
        .selectExpr(
            *ATHLETE_ROUTE_KEY,
            "size(lines) AS stretches",
            "covered_length",
            f"{feature_expr} AS feature",
        )
    )
    snapshot.commit({}, write_maps(snapshot, features))
    return features


def essential_activities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Select, per athlete and route, a non-redundant set of activities that preserves coverage.

    ``own_m`` is the length that a chosen activity covers and no other chosen one does. The
    selection is deterministic.
    """
    sections, _ = read_sections(Snapshot.open(spark, source, output))
    activity_key = [*ATHLETE_ROUTE_KEY, "activity_id"]
    span_key = "athlete_id, route_id, span_no"
    # Rank activities roughly longest first and keep only those that add coverage. Activities of
    # similar length are ordered by hash, which leaves few candidates however large the input is.
    total_ticks_expr = "sum(bigint((end_m - start_m) * 1024)) OVER (PARTITION BY activity_id, route_id)"
    rank_expr = (
        f"struct(-floor(4 * log2(1 + {total_ticks_expr})), xxhash64(activity_id))"
    )
    ranked = sections.selectExpr("*", f"{rank_expr} AS rank")
    scan = OrderedScan.suited_to(sections, ATHLETE_ROUTE_KEY)
    candidates = first_cover(ranked, ATHLETE_ROUTE_KEY, ["rank", "activity_id"], scan)
    candidate_sections = sections.select(*activity_key, "start_m", "end_m").join(
        candidates, activity_key, "semi"
    )
    spans = split_into_elementary_intervals(
        snap_to_ticks(candidate_sections), ATHLETE_ROUTE_KEY
    )

    # A candidate may still be covered by a combination of later ones. Assign each span to one
    # activity, preferring those with exclusive coverage, and drop activities with no assigned span.
    # Each iteration drops at least one redundant activity per group, and with hash-based
    # priorities it usually drops most.
    span_window = f"OVER (PARTITION BY {span_key})"
    activity_window = f"OVER (PARTITION BY {', '.join(activity_key)})"
    span_owner_expr = (
        f"max(struct(own_m > 0, xxhash64(activity_id), activity_id)) {span_window}"
    )
    while True:
        spans = scratch_table(
            spans.selectExpr(
                *activity_key, "span_no", "span_m", f"count(*) {span_window} AS depth"
            ).selectExpr(
                "*", f"sum(if(depth = 1, span_m, 0D)) {activity_window} AS own_m"
            )
        )
        if spans.filter("own_m = 0").isEmpty():
            break
        spans = (
            spans.selectExpr("*", f"{span_owner_expr} AS keeper")
            .selectExpr(
                "*", f"any(keeper.activity_id = activity_id) {activity_window} AS stays"
            )
            .filter("stays")
        )
    chosen_activities = spans.groupBy(*activity_key).agg(
        *aliased_exprs(own_m="max(own_m)")
    )
    return (
        sections.select(*activity_key)
        .distinct()
        .join(chosen_activities, activity_key, "left")
        .selectExpr(*PAIR_KEY, "athlete_id", "own_m IS NOT NULL AS chosen", "own_m")
    )
