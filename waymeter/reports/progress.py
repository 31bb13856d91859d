"""Reports on athletes' route coverage over time.

All lengths count each covered metre once, even where a route repeats its own edges. If ``output``
is a table directory, the reports reuse its stored sections.
"""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import (
    checkpoint,
    materialize_lookup,
    measured,
    with_group_aggregates,
)
from waymeter.functions.sql import double, aliased_exprs
from waymeter.functions.times import HOUR_US, utc_date, utc_month
from waymeter.operators.coverage import covered_length, filter_by_athletes
from waymeter.operators.intervals import (
    first_cover,
    merge_intervals,
    snap_to_ticks,
    split_at_multiples,
    prune_after_full_coverage,
)
from waymeter.operators.network import RouteNetwork
from waymeter.operators.ordered import OrderedScan, with_place
from waymeter.operators.sessions import sessionize, aggregate_by_slot, with_time_slot
from waymeter.reports.inputs import read_sections
from waymeter.schemas import ATHLETE_ROUTE_KEY, ATHLETES, PAIR_KEY
from waymeter.sources.snapshots import Snapshot

MILESTONES_PCT = (25, 50, 75, 95)

# Coverage below this length is negligible and is excluded from the leaderboard.
MIN_COVERED_M = 1

_CHRONOLOGICAL_ORDER = ["undated", "start_date", "activity_id"]


def route_leaderboard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank the athletes on each route by coverage rounded to whole metres; ties share a rank."""
    snapshot = Snapshot.open(spark, source, output)
    sections, network = read_sections(snapshot)
    coverage = filter_by_athletes(
        covered_length(sections, network, ATHLETE_ROUTE_KEY), snapshot.read(ATHLETES)
    )
    entries = checkpoint(
        coverage.filter(f"covered_length >= {MIN_COVERED_M}").selectExpr(
            "*", "floor(covered_length + 0.5D) AS metres"
        )
    )
    entries_with_counts = with_group_aggregates(
        entries, ["route_id"], contenders="count(*)"
    )
    return (
        with_place(entries_with_counts, ["route_id"], "metres", descending=True)
        .transform(network.with_lengths)
        .selectExpr(
            "route_id",
            "athlete_id",
            "covered_length",
            "least(1D, covered_length / ground_m) AS share",
            "place",
            "contenders",
        )
    )


def new_ground_per_activity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report how much of a route each activity covers, and how much was new to the athlete.

    Activities are ordered by start date (nulls last), then by id.
    """
    running_totals = _compute_running_totals(
        *read_sections(Snapshot.open(spark, source, output))
    )
    return running_totals.select(
        *PAIR_KEY, "athlete_id", "activity_m", "new_m", "total_m"
    )


def route_pioneers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Attribute every metre of each route to the athlete who covered it first.

    Returns the attributed length and the number of contributing activities per route and athlete,
    omitting athletes with none. Activities are ordered as in ``new_ground_per_activity``.
    """
    sections, network = read_sections(Snapshot.open(spark, source, output))
    ground_intervals = network.on_ground(
        sections.selectExpr("*", "start_date IS NULL AS undated")
    )
    # route_id is low-cardinality and skewed, so partition by kilometre as well.
    bucket_m = 1000.0
    keys = ["route_id", "km_no"]
    order_by = [*_CHRONOLOGICAL_ORDER, "athlete_id"]
    bucketed = split_at_multiples(ground_intervals, bucket_m, "km_no")
    pruned = checkpoint(prune_after_full_coverage(bucketed, keys, order_by, bucket_m))
    return (
        first_cover(pruned, keys, order_by, OrderedScan.suited_to(pruned, keys))
        .groupBy("route_id", "athlete_id")
        .agg(
            *aliased_exprs(
                first_m="sum(new_m)", activities="count(DISTINCT activity_id)"
            )
        )
    )


def completion_milestones(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the activities in which each athlete reached 25, 50, 75 and 95% coverage of a route."""
    sections, network = read_sections(Snapshot.open(spark, source, output))
    return (
        _compute_running_totals(sections, network)
        .transform(network.with_lengths)
        .selectExpr("*", f"explode(array{MILESTONES_PCT}) AS milestone_pct")
        .selectExpr("*", "ground_m * milestone_pct / 100 AS goal_m")
        .filter("total_m - new_m < goal_m AND goal_m <= total_m")
        .selectExpr(
            *ATHLETE_ROUTE_KEY,
            "milestone_pct",
            "activity_id",
            "start_date AS reached_at",
            "position AS activities_needed",
        )
    )


def _compute_running_totals(sections: DataFrame, network: RouteNetwork) -> DataFrame:
    """Compute ``activity_m``, ``new_m`` and cumulative ``total_m`` per activity-route pair.

    ``position`` is the activity's chronological row number for that athlete and route.
    """
    keys = [*ATHLETE_ROUTE_KEY, *_CHRONOLOGICAL_ORDER]
    scan = OrderedScan.suited_to(sections, ATHLETE_ROUTE_KEY)
    ground_intervals = snap_to_ticks(
        network.on_ground(sections.selectExpr("*", "start_date IS NULL AS undated"))
    )
    activity_coverage = (
        merge_intervals(ground_intervals, keys)
        .groupBy(*keys)
        .agg(*aliased_exprs(activity_m="sum(end_m - start_m)"))
    )
    new_coverage = first_cover(
        ground_intervals, ATHLETE_ROUTE_KEY, _CHRONOLOGICAL_ORDER, scan
    ).select(*PAIR_KEY, "new_m")
    return scan.with_earlier(
        activity_coverage.join(new_coverage, PAIR_KEY, "left").fillna(0.0, ["new_m"]),
        ATHLETE_ROUTE_KEY,
        _CHRONOLOGICAL_ORDER,
        earlier_m=("sum", "new_m"),
        earlier=("sum", "1L"),
    ).selectExpr(
        "*",
        "coalesce(earlier_m, 0D) + new_m AS total_m",
        "coalesce(earlier, 0) + 1 AS position",
    )


def monthly_coverage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each athlete's cumulative coverage of each route at the end of every UTC month.

    Months run from the first dated activity on the route to the last, including inactive months.
    """
    sections, network = read_sections(Snapshot.open(spark, source, output))
    keys = [*ATHLETE_ROUTE_KEY, "month_start"]
    dated_sections = sections.filter("start_date IS NOT NULL").selectExpr(
        "*", f"{utc_month('start_date')} AS month_start"
    )
    # Every window partition here has one row per month, so none can grow large.
    new_coverage = first_cover(
        network.on_ground(dated_sections),
        ATHLETE_ROUTE_KEY,
        ["month_start"],
        OrderedScan(split=False),
    )
    month_window = "OVER (PARTITION BY athlete_id, route_id ORDER BY month_start)"
    active_months = (
        dated_sections.groupBy(*keys)
        .agg(*aliased_exprs(activities="count(DISTINCT activity_id)"))
        .join(new_coverage, keys, "left")
        .fillna(0.0, ["new_m"])
        .selectExpr(
            "*",
            f"sum(new_m) {month_window} AS total_m",
            f"coalesce(int(months_between(lead(month_start) {month_window}, month_start)), 1) AS months",
        )
    )
    return active_months.selectExpr(
        "*", "explode(sequence(0, months - 1)) AS idle"
    ).selectExpr(
        *ATHLETE_ROUTE_KEY,
        "add_months(month_start, idle) AS month_start",
        "if(idle = 0, activities, 0) AS activities",
        "if(idle = 0, new_m, 0D) AS new_m",
        "total_m",
    )


def coverage_by_sport_and_year(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate each athlete's coverage by sport and UTC year, with deduplicated subtotals.

    ``level_name`` distinguishes a subtotal's null from an unknown sport or year.
    """
    sections, network = read_sections(Snapshot.open(spark, source, output))
    year_expr = f"year({utc_date('start_date')})"
    grouping_sets_expr = f"""stack(4,
        'sport_year', activity_type, {year_expr},
        'sport', activity_type, NULL,
        'year', NULL, {year_expr},
        'all', NULL, NULL) AS (level_name, sport, start_year)"""
    # Wrap the grouping columns in a struct so the join is null-safe on sport and year.
    expanded = sections.selectExpr("*", grouping_sets_expr).selectExpr(
        "*", "struct(level_name, sport, start_year) AS slice"
    )
    keys = [*ATHLETE_ROUTE_KEY, "slice"]
    return (
        expanded.groupBy(*keys)
        .agg(*aliased_exprs(activities="count(DISTINCT activity_id)"))
        .join(covered_length(expanded, network, keys), keys, "left")
        .fillna(0.0, ["covered_length"])
        .select(*ATHLETE_ROUTE_KEY, "slice.*", "activities", "covered_length")
    )


def multi_day_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    least_m: float = 1000.0,
    pause_hours: int = 36,
    least_hours: int = 12,
) -> DataFrame:
    """Sessionize each athlete's activities on a route into trips and compute each trip's coverage.

    Activities must cover at least ``least_m`` of the route. A gap of more than ``pause_hours``
    between start times ends a trip. Only trips whose first and last start times are at least
    ``least_hours`` apart are returned.
    """
    sections, network = read_sections(Snapshot.open(spark, source, output))
    gap_us = pause_hours * HOUR_US
    trip_key = [*ATHLETE_ROUTE_KEY, "session_no"]
    dated_sections = sections.filter("start_date IS NOT NULL")
    activity_coverage = covered_length(
        dated_sections, network, [*PAIR_KEY, "athlete_id", "start_date"]
    )
    eligible_activities = checkpoint(
        with_time_slot(
            activity_coverage.filter(f"covered_length >= {double(least_m)}"),
            "start_date",
            gap_us,
        )
    )
    session_slots = sessionize(
        aggregate_by_slot(eligible_activities, ATHLETE_ROUTE_KEY, "start_date"),
        ATHLETE_ROUTE_KEY,
        gap_us,
    )
    session_activities = checkpoint(
        eligible_activities.join(session_slots, [*ATHLETE_ROUTE_KEY, "slot"])
    )
    trips = measured(
        session_activities.groupBy(*trip_key)
        .agg(
            *aliased_exprs(
                first_activity_id="min(struct(start_date, activity_id)).activity_id",
                first_start="min(start_date)",
                last_start="max(start_date)",
                activities="count(*)",
            )
        )
        .filter(
            f"unix_micros(last_start) - unix_micros(first_start) >= {least_hours * HOUR_US}"
        )
    )
    # Most sessions have a single activity, so compute combined coverage only for qualifying trips.
    trip_activities = session_activities.join(trips.lookup, trip_key, "semi").select(
        *PAIR_KEY, "session_no"
    )
    trip_coverage = covered_length(
        dated_sections.join(materialize_lookup(trip_activities), PAIR_KEY),
        network,
        trip_key,
    )
    return trips.rows.join(trip_coverage, trip_key).drop("session_no")
