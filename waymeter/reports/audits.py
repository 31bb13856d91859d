"""Audits of the matching rules and of input track quality."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import (
    Measured,
    checkpoint,
    run_concurrently,
    with_pushdown_barrier,
    measured,
    repartition_small_scan,
    union_all,
)
from waymeter.functions.geodesy import SPHERE
from waymeter.functions.lines import is_valid_line, line_length_m, line_measures
from waymeter.functions.offsets import max_offset_m
from waymeter.functions.polyline import decoded_polyline
from waymeter.functions.sql import double, finite_or_null, aliased_exprs
from waymeter.operators.corridors import build_route_corridors
from waymeter.operators.coverage import covered_length, filter_by_athletes
from waymeter.operators.intervals import merge_intervals
from waymeter.operators.matching import RADIUS_M, TOLERANCE_DEG, Matcher
from waymeter.operators.proximity import find_tracks_within_radius
from waymeter.operators.sections import (
    PIECE_KEY,
    compute_route_sections,
    with_activity_columns,
)
from waymeter.operators.tracks import get_activity_tracks
from waymeter.plans.coverage import read_matcher, read_network
from waymeter.plans.parsing import read_activity_docs
from waymeter.plans.results import PIECES_PER_TASK
from waymeter.reports.progress import MIN_COVERED_M
from waymeter.schemas import ACTIVITIES, ATHLETE_ROUTE_KEY, ATHLETES, PAIR_KEY
from waymeter.sources.export import scan_table

# Data quality thresholds: tracks outside these limits are flagged.
MAX_EDGE_LENGTH_M = 5000
LENGTH_RATIO_RANGE = (0.5, 2.0)
MAX_SPEED_M_PER_S = 20


def radius_sensitivity(
    spark: SparkSession, source: str, radii_m: tuple[int, ...] = (50, 100, 200, 400)
) -> DataFrame:
    """Report how each route's coverage varies with the corridor radius.

    The relevance check runs once at the largest radius, and its distances are reused for the rest.
    """
    sorted_radii = sorted(set(radii_m))
    network = read_network(spark, source)
    activities_df = scan_table(spark, source, ACTIVITIES)
    explode_radii_expr = (
        f"explode(array({', '.join(map(str, sorted_radii))})) AS radius_m"
    )
    max_radius_matcher = Matcher(network, sorted_radii[-1])
    distances_df, edge_index = run_concurrently(
        spark,
        lambda: checkpoint(max_radius_matcher.proximity_join(activities_df)),
        lambda: max_radius_matcher.locator,
    )
    relevant_pairs_df = distances_df.selectExpr("*", explode_radii_expr).filter(
        "distance_m <= radius_m"
    )
    pieces_by_radius = dict(
        zip(
            sorted_radii,
            max_radius_matcher.intersections_by_radius(
                activities_df, distances_df, sorted_radii
            ),
        )
    )

    def compute_intervals(radius_m: int) -> DataFrame:
        merged_df = merge_intervals(
            compute_route_sections(pieces_by_radius[radius_m], edge_index), PAIR_KEY
        )
        return checkpoint(merged_df).selectExpr("*", f"{radius_m} AS radius_m")

    intervals_df = union_all(
        *run_concurrently(
            spark, *(partial(compute_intervals, radius_m) for radius_m in sorted_radii)
        )
    )
    sections_df = filter_by_athletes(
        with_activity_columns(intervals_df, activities_df),
        scan_table(spark, source, ATHLETES),
    )
    group_keys = ["route_id", "radius_m"]
    totals_df = (
        covered_length(sections_df, network, [*ATHLETE_ROUTE_KEY, "radius_m"])
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                athletes=f"count_if(covered_length >= {MIN_COVERED_M})",
                total_m="sum(covered_length)",
            )
        )
    )
    return (
        network.ids.selectExpr("*", explode_radii_expr)
        .join(
            relevant_pairs_df.groupBy(*group_keys).agg(
                *aliased_exprs(relevant_activities="count(*)")
            ),
            group_keys,
            "left",
        )
        .join(totals_df, group_keys, "left")
        .fillna(0)
    )


def simplification_misses(
    spark: SparkSession,
    source: str,
    radius_m: float = RADIUS_M,
    tolerance_deg: float = TOLERANCE_DEG,
) -> DataFrame:
    """Find false negative ('missed') and false positive ('admitted') pairs caused by simplification.

    ``distance_m`` is the distance between the full tracks, and ``lost_m`` is the coverage a missed
    pair would have contributed.
    """
    matcher = read_matcher(spark, source, radius_m, tolerance_deg)
    activities_df = scan_table(spark, source, ACTIVITIES)
    # Simplification shifts each of the two tracks by at most the tolerance.
    search_radius_m = (
        math.ceil(radius_m + 2 * math.radians(tolerance_deg) * SPHERE.radius_m) + 1
    )

    def compute_exact_distances() -> DataFrame:
        corridor_index = build_route_corridors(
            matcher.network.tracks, search_radius_m, SPHERE
        )
        return checkpoint(
            find_tracks_within_radius(
                repartition_small_scan(
                    get_activity_tracks(activities_df), "activity_id"
                ),
                corridor_index,
            )
        )

    distances_df, relevant_pairs_df, *_ = run_concurrently(
        spark,
        compute_exact_distances,
        lambda: checkpoint(
            matcher.proximity_join(activities_df).selectExpr(
                *PAIR_KEY, "true AS relevant"
            )
        ),
        *matcher.index_builders(),
    )
    misclassified_df = checkpoint(
        distances_df.join(relevant_pairs_df, PAIR_KEY, "left")
        .filter(f"(distance_m <= {double(radius_m)}) = (relevant IS NULL)")
        .selectExpr(
            *PAIR_KEY, "if(relevant, 'admitted', 'missed') AS kind", "distance_m"
        )
    )
    missed_intervals_df = matcher.covered_intervals(
        activities_df, misclassified_df.filter("kind = 'missed'")
    )
    lost_coverage_df = covered_length(
        missed_intervals_df, matcher.network, PAIR_KEY, "lost_m"
    )
    return misclassified_df.join(lost_coverage_df, PAIR_KEY, "left").fillna(
        0.0, ["lost_m"]
    )


def miscredited_pieces(
    spark: SparkSession, source: str, radius_m: float = RADIUS_M
) -> DataFrame:
    """Find pieces whose credited and travelled lengths differ by more than the corridor width.

    Credit depends only on a piece's endpoints, so it overcounts across the start/end point of a
    closed route and undercounts at a U-turn.
    """
    matcher = read_matcher(spark, source, radius_m)
    activities_df = scan_table(spark, source, ACTIVITIES)

    def materialize_pieces() -> Measured:
        intersections_df = matcher.corridor_intersections(activities_df)
        return measured(
            intersections_df.selectExpr(
                *PIECE_KEY, "entry", "exit", "length_m AS travelled_m"
            )
        )

    materialized_pieces, edge_index = run_concurrently(
        spark, materialize_pieces, lambda: matcher.locator
    )
    # Partition by activity so pieces are located within their partition, without shuffling route edges.
    pieces_df = materialized_pieces.dealt(
        materialized_pieces.rows, *PIECES_PER_TASK, "activity_id"
    )
    miscredited_df = (
        materialized_pieces.rows.join(
            compute_route_sections(pieces_df, edge_index), PIECE_KEY, "left"
        )
        .selectExpr("*", "coalesce(end_m - start_m, 0D) AS credited_m")
        .filter(f"abs(credited_m - travelled_m) > {double(2 * radius_m)}")
    )
    return with_activity_columns(miscredited_df, activities_df).selectExpr(
        *PIECE_KEY,
        "athlete_id",
        "if(credited_m > travelled_m, 'over', 'under') AS kind",
        "travelled_m",
        "credited_m",
    )


def summary_track_error(spark: SparkSession, source: str) -> DataFrame:
    """Measure the error from storing each document's summary track instead of its full track."""
    decoded_df = (
        read_activity_docs(spark, source)
        .filter("valid")
        .select(
            "fetch_id",
            "activity_id",
            decoded_polyline("map_summary_polyline").alias("summary"),
            decoded_polyline("map_polyline").alias("whole"),
        )
    )
    with_validity_df = with_pushdown_barrier(
        decoded_df, "usable", f"{is_valid_line('summary')} AND {is_valid_line('whole')}"
    )
    return (
        with_validity_df.filter("usable")
        .withColumn("max_offset_m", max_offset_m("whole", "summary"))
        .selectExpr(
            "fetch_id",
            "activity_id",
            "size(summary) AS summary_points",
            "size(whole) AS full_points",
            f"{line_length_m('summary')} AS summary_m",
            f"{line_length_m('whole')} AS full_m",
            "max_offset_m",
        )
    )


def track_quality_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find the tracks that would distort coverage, with one row per activity and problem.

    ``measured`` is the longest edge for a 'jump', the ratio of track length to device-reported
    distance for a 'length_mismatch', the speed for 'too_fast', and null for an 'unusable' track.
    """
    with_track_df = repartition_small_scan(
        scan_table(spark, source, ACTIVITIES), "id"
    ).filter("summary_track IS NOT NULL")
    min_ratio, max_ratio = map(double, LENGTH_RATIO_RANGE)
    return (
        with_pushdown_barrier(with_track_df, "track", line_measures("summary_track"))
        .selectExpr(
            "id AS activity_id",
            "track",
            f"if(distance > 0, track.length_m / {finite_or_null('distance')}, NULL) AS ratio",
            "if(moving_time > 0, track.length_m / moving_time, NULL) AS speed",
        )
        .selectExpr(
            "activity_id",
            f"""stack(4,
                'unusable', track IS NULL, double(NULL),
                'jump', track.longest_edge_m > {MAX_EDGE_LENGTH_M}, track.longest_edge_m,
                'length_mismatch', ratio NOT BETWEEN {min_ratio} AND {max_ratio}, ratio,
                'too_fast', speed > {MAX_SPEED_M_PER_S}, speed) AS (problem, applies, measured)""",
        )
        .filter("applies")
        .drop("applies")
    )
