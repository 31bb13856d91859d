"""Totals and distributions over all activities, regardless of route."""

from zoneinfo import available_timezones

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import materialize_lookup, repartition_small_scan
from waymeter.functions.geodesy import short_geodesic_m
from waymeter.functions.sql import finite_or_null, aliased_exprs
from waymeter.functions.times import utc_date
from waymeter.operators.grid import Grid
from waymeter.operators.tracks import (
    EDGE_COLUMNS,
    get_activity_tracks,
    explode_track_edges,
)
from waymeter.schemas import ACTIVITIES
from waymeter.sources.export import scan_table

PERCENTILES = (5, 25, 50, 75, 95, 99)

# Heat map resolutions. Each coarse cell contains a whole number of fine cells.
FINE_CELLS_PER_DEGREE = 100
COARSE_CELLS_PER_DEGREE = 10


def activity_heatmap(spark: SparkSession, source: str) -> DataFrame:
    """Count the activities, athletes and metres of track in each grid cell, at two resolutions.

    An edge counts in every cell that it intersects, not only where it has a vertex.
    """
    tracks = repartition_small_scan(
        get_activity_tracks(scan_table(spark, source, ACTIVITIES), "athlete_id"),
        "activity_id",
    )
    fine = FINE_CELLS_PER_DEGREE
    coarse = COARSE_CELLS_PER_DEGREE
    cell_key = ["cells_per_degree", "cell_x", "cell_y"]
    levels_expr = f"""inline(array(
        named_struct('level', {fine}, 'x', int(cell_x), 'y', int(cell_y)),
        named_struct('level', {coarse},
            'x', int(floor(cell_x / {fine // coarse})), 'y', int(floor(cell_y / {fine // coarse})))
        )) AS ({", ".join(cell_key)})"""
    return (
        Grid(fine)
        .cut(explode_track_edges(tracks))
        .selectExpr("*", f"{short_geodesic_m(*EDGE_COLUMNS)} AS metres")
        .selectExpr("activity_id", "athlete_id", "metres", levels_expr)
        .groupBy(*cell_key, "athlete_id", "activity_id")
        .agg(*aliased_exprs(metres="sum(metres)"))
        .filter("metres > 0")
        .groupBy(*cell_key)
        .agg(
            *aliased_exprs(
                activities="count(*)",
                athletes="count(DISTINCT athlete_id)",
                length_m="sum(metres)",
            )
        )
    )


def athlete_weekly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum each athlete's distance, moving time and elevation gain per activity type and local week.

    Weeks start on Monday in the IANA zone that follows the offset in ``local_tz``, or else in UTC.
    """
    activities = scan_table(spark, source, ACTIVITIES).filter("start_date IS NOT NULL")
    local_date_expr = utc_date("from_utc_timestamp(start_date, coalesce(zone, 'UTC'))")
    return (
        activities.join(
            materialize_lookup(_get_valid_time_zones(activities)), "local_tz", "left"
        )
        .selectExpr("*", f"{local_date_expr} AS day")
        .selectExpr("*", "date_sub(day, weekday(day)) AS week_start")
        .groupBy("athlete_id", "week_start", "activity_type")
        .agg(
            *aliased_exprs(
                activities="count(*)",
                distance_m=f"coalesce(sum({finite_or_null('distance')}), 0D)",
                moving_s="coalesce(sum(moving_time), 0)",
                climb_m=f"coalesce(sum({finite_or_null('total_elevation_gain')}), 0D)",
                active_days="bit_count(bit_or(shiftleft(1, weekday(day))))",
            )
        )
    )


def _get_valid_time_zones(activities: DataFrame) -> DataFrame:
    """Map each ``local_tz`` to its IANA ``zone``, keeping only zones that Spark supports.

    Spark's own validation is not enough: it also accepts offsets and abbreviations such as 'PST',
    and it rejects the alias 'ROC'.
    """
    zone_names = ", ".join(f"'{name}'" for name in sorted(available_timezones()))
    return (
        activities.select("local_tz")
        .distinct()
        .selectExpr("*", "regexp_extract(local_tz, '(?s) (.*)') AS zone")
        .filter(f"zone IN ({zone_names})")
        .replace("ROC", "Asia/Taipei", "zone")
        .filter("try_make_timestamp(2000, 1, 1, 0, 0, 0, zone) IS NOT NULL")
    )


def approx_speed_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of speed and distance per activity type, to within 0.01% in rank."""
    quantiles_expr = f"array({', '.join(str(pct / 100) for pct in PERCENTILES)})"
    return (
        scan_table(spark, source, ACTIVITIES)
        .filter(f"{finite_or_null('distance')} > 0 AND moving_time > 0")
        .groupBy("activity_type")
        .agg(
            *aliased_exprs(
                activities="count(*)",
                speeds=f"percentile_approx(distance / moving_time, {quantiles_expr}, 10000)",
                distances=f"percentile_approx(distance, {quantiles_expr}, 10000)",
            )
        )
        .selectExpr(
            "*",
            "stack(2, 'speed', speeds, 'distance', distances) AS (measure, estimates)",
        )
        .selectExpr(
            "*", f"inline(arrays_zip(array{PERCENTILES}, estimates)) AS (pct, estimate)"
        )
        .select("activity_type", "measure", "pct", "activities", "estimate")
    )


# `athlete_weekly_totals` in DuckDB's SQL. The tests compare the two.
WEEKLY_TOTALS_SQL = """
WITH zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (length(name) != 3 OR name IN (
        'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'))
), local AS (
    SELECT a.*, timezone(coalesce(z.name, 'UTC'), start_date)::DATE AS day
    FROM activities a
    LEFT JOIN zones z ON z.name = regexp_extract(local_tz, '(?s) (.*)', 1)
    WHERE start_date IS NOT NULL
)
SELECT athlete_id, date_trunc('week', day)::DATE AS week_start, activity_type,
       count(*) AS activities,
       coalesce(sum(distance) FILTER (isfinite(distance)), 0) AS distance_m,
       coalesce(sum(moving_time), 0)::BIGINT AS moving_s,
       coalesce(sum(total_elevation_gain) FILTER (isfinite(total_elevation_gain)), 0) AS climb_m,
       count(DISTINCT day)::INTEGER AS active_days
FROM local GROUP BY ALL
"""
