"""Reports on activities that start at the same place."""

import math

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import (
    Measured,
    checkpoint,
    materialize_lookup,
    measured,
    union_all,
    with_group_aggregates,
)
from waymeter.functions.geodesy import arc_to_chord
from waymeter.functions.sql import double, aliased_exprs
from waymeter.functions.times import SECOND_US
from waymeter.operators.components import build_spanning_forests, with_component
from waymeter.operators.coverage import select_athlete_ids, filter_by_athletes
from waymeter.operators.neighbours import (
    SPATIAL_AXES,
    Neighbourhoods,
    SearchRange,
    bounding_box,
    find_pairs_in_range,
    axis_distance_to_box,
    find_neighbourhoods,
    get_start_points,
)
from waymeter.operators.ordered import OrderedScan
from waymeter.schemas import ACTIVITIES, ATHLETES
from waymeter.settings import GROUP_ROWS
from waymeter.sources.export import scan_table

_START_MICROS_EXPR = "unix_micros(start_date) AS t"
_PARTNER_ROWS_PER_TASK = 5_000_000


def duplicate_recordings(
    spark: SparkSession, source: str, radius_m: float = 200.0, window_s: int = 120
) -> DataFrame:
    """Find activities that an athlete uploaded more than once, for instance from two devices.

    Two activities match if they start close together in place and time. Returns each activity that
    matches a lower id, with the lowest matching id, the match count and a same-file flag.
    """
    activities = scan_table(spark, source, ACTIVITIES).filter("start_date IS NOT NULL")
    starts = get_start_points(activities, "id", "athlete_id", _START_MICROS_EXPR)
    neighbourhoods = find_neighbourhoods(
        starts, starts, ["athlete_id"], SearchRange(radius_m, window_s * SECOND_US)
    )

    # In a fully matched cluster, the lower-id matches are the members that sort before the probe.
    probes_and_members = union_all(
        neighbourhoods.crowds.selectExpr("*", "probe AS rank"),
        neighbourhoods.members.selectExpr("*", "id AS rank"),
    )
    cluster_matches = OrderedScan.suited_to(
        probes_and_members, ["cluster"]
    ).with_earlier(
        probes_and_members,
        ["cluster"],
        ["rank", "id"],
        lowest=("min", "id"),
        lower=("sum", "nvl2(id, 1L, 0L)"),
    )
    pair_matches = neighbourhoods.pairs.filter("id < probe").selectExpr(
        "probe", "id AS lowest", "1L AS lower"
    )
    return (
        pair_matches.union(
            cluster_matches.filter("probe IS NOT NULL AND lower > 0").select(
                *pair_matches.columns
            )
        )
        .groupBy("probe")
        .agg(*aliased_exprs(duplicate_of="min(lowest)", matches="sum(lower)"))
        .join(
            activities.selectExpr("id AS probe", "athlete_id", "external_id"), "probe"
        )
        .join(
            activities.selectExpr("id AS duplicate_of", "external_id AS original"),
            "duplicate_of",
        )
        .selectExpr(
            "probe AS activity_id",
            "athlete_id",
            "duplicate_of",
            "matches",
            "coalesce(external_id = original AND original != '', false) AS same_file",
        )
    )


def outing_partner_groups(
    spark: SparkSession, source: str, radius_m: float = 200.0, window_s: int = 300
) -> DataFrame:
    """Count each athlete's partners and group athletes into connected components.

    Partners are athletes who started an activity close together in place and time. A group's id is
    its lowest athlete id; an athlete without partners is a group of one.
    """
    athletes = scan_table(spark, source, ATHLETES)
    activities = filter_by_athletes(
        scan_table(spark, source, ACTIVITIES).filter("start_date IS NOT NULL"), athletes
    )
    starts = checkpoint(
        get_start_points(activities, "athlete_id AS id", _START_MICROS_EXPR).distinct()
    )
    neighbourhoods = find_neighbourhoods(
        starts, starts, [], SearchRange(radius_m, window_s * SECOND_US)
    )

    # Athletes who fully match the same clusters share those partners, so count them once under a
    # representative athlete (the proxy). Each set of clusters is identified by a 128-bit hash.
    fingerprint_expr = (
        "struct(bit_xor(xxhash64(1, cluster)), bit_xor(xxhash64(2, cluster)))"
    )
    fingerprints = (
        neighbourhoods.crowds.distinct()
        .groupBy("probe")
        .agg(*aliased_exprs(fingerprint=fingerprint_expr))
    )
    proxies = with_group_aggregates(fingerprints, ["fingerprint"], proxy="min(probe)")
    proxy_lookup = measured(proxies.select("probe", "proxy"))
    partner_dfs = _find_partners(neighbourhoods, proxy_lookup)

    counts = checkpoint(union_all(*map(_count_partners, partner_dfs)))
    shared_counts = measured(counts.filter("probe IS NULL").drop("probe"))
    probe_counts = union_all(
        counts.dropna(), shared_counts.join_to(proxy_lookup.rows, "proxy", "probe")
    )
    # Subtract the self-match that every athlete with a start point has.
    partner_counts = probe_counts.groupBy(*aliased_exprs(athlete_id="probe")).agg(
        *aliased_exprs(partners="sum(count) - 1")
    )

    pairs = union_all(*partner_dfs).selectExpr("coalesce(probe, proxy)", "id")
    edges = build_spanning_forests(pairs).union(proxy_lookup.rows)
    athlete_groups = with_component(
        select_athlete_ids(athletes), "athlete_id", edges, "group_id"
    )
    return (
        with_group_aggregates(athlete_groups, ["group_id"], group_size="count(*)")
        .join(partner_counts, "athlete_id", "left")
        .selectExpr(
            "athlete_id", "coalesce(partners, 0) AS partners", "group_id", "group_size"
        )
    )


def _find_partners(
    neighbourhoods: Neighbourhoods, proxy_lookup: Measured
) -> list[DataFrame]:
    """Return two DataFrames that pair each ``probe`` with the ``id`` of each of its partners.

    A null ``probe`` means that the partner applies to all athletes who share the ``proxy``.

    The output can be very large and is never materialized. The first DataFrame is partitioned by
    proxy, so it can be counted without a shuffle as long as the clusters are broadcast. The
    second holds the skewed proxies, which have too many rows for one task.
    """
    spark = neighbourhoods.crowds.sparkSession
    members = measured(neighbourhoods.members.distinct())
    proxy_clusters = proxy_lookup.join_to(
        neighbourhoods.crowds.distinct(), "probe", "cluster"
    ).filter("probe = proxy")
    cluster_sizes = measured(members.rows.groupBy("cluster").count())
    pairwise_candidates = neighbourhoods.in_sight.selectExpr(
        *neighbourhoods.sightings.columns, "size(points) AS count"
    )
    candidates = checkpoint(
        union_all(
            proxy_lookup.join_to(pairwise_candidates, "probe", "cluster", "left"),
            cluster_sizes.join_to(proxy_clusters.drop("probe"), "cluster", "proxy"),
        ).selectExpr("* EXCEPT (proxy)", "coalesce(proxy, probe) AS proxy")
    )
    max_group_rows, (total_rows,) = (
        GROUP_ROWS.read(spark),
        candidates.selectExpr("coalesce(sum(count), 0)").first(),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_rows // _PARTNER_ROWS_PER_TASK
    )
    skewed_proxies = (
        candidates.groupBy("proxy")
        .agg(*aliased_exprs(is_busy=f"sum(count) > {max_group_rows}"))
        .filter("is_busy")
    )
    candidates = measured(skewed_proxies).join_to(
        candidates, "proxy", "cluster", "left"
    )

    def expand_to_partners(df: DataFrame) -> DataFrame:
        with_points = neighbourhoods.small.join_to(df, "cluster", "proxy", "left")
        exploded = with_points.selectExpr(*df.columns, "inline_outer(points)")
        in_range = exploded.filter(f"probe IS NULL OR {neighbourhoods.is_neighbour}")
        matches = in_range.selectExpr("proxy", "probe", "cluster", "id AS single")
        with_members = members.join_to(matches, "cluster", "proxy", "left")
        return with_members.selectExpr("proxy", "probe", "coalesce(single, id) AS id")

    return [
        expand_to_partners(
            candidates.filter("is_busy IS NULL").repartition(num_partitions, "proxy")
        ),
        expand_to_partners(
            candidates.filter("is_busy").repartition(
                num_partitions, "proxy", "cluster", "from_t"
            )
        ),
    ]


def _count_partners(met: DataFrame) -> DataFrame:
    """Count each proxy's partners in fully matched clusters, and each probe's additional ones."""
    in_cluster_expr = "bool_or(probe IS NULL) OVER (PARTITION BY proxy, id) AS in_crowd"
    deduplicated = (
        met.distinct()
        .selectExpr("*", in_cluster_expr)
        .filter("probe IS NULL OR NOT in_crowd")
    )
    return deduplicated.groupBy("proxy", "probe").count()


def start_hotspots(
    spark: SparkSession, source: str, radius_m: float = 200.0, least_neighbours: int = 4
) -> DataFrame:
    """Cluster start points by density (DBSCAN), to find trailheads, car parks and the like.

    A 'core' point has at least ``least_neighbours`` others within the radius. Connected core points
    form a hotspot, identified by its lowest core id. A 'border' point is within the radius of a
    core point and is assigned the lowest such hotspot id. All other points are 'noise'.

    Points are binned into cells small enough that all points in a cell are neighbours (Gan and Tao,
    2015). A dense cell then holds only core points, and clustering links cells instead of points.
    """
    search_range = SearchRange(radius_m)
    cell_size = double(0.999 * arc_to_chord(radius_m) / math.sqrt(3))
    points = get_start_points(scan_table(spark, source, ACTIVITIES), "id").selectExpr(
        "*",
        f"struct({', '.join(f'floor({axis} / {cell_size})' for axis in SPATIAL_AXES)}) AS cube",
    )
    cell_aggregates = {"cell": "min(id)", "is_dense": f"count(*) > {least_neighbours}"}
    starts = checkpoint(
        with_group_aggregates(points, ["cube"], **cell_aggregates).drop("cube")
    )

    # Only a few points per cell are used as probes, which bounds the number of pairs per point.
    neighbours = find_pairs_in_range(
        starts.filter("NOT is_dense OR id = cell"), starts, search_range
    )
    neighbours = checkpoint(
        neighbours.groupBy("probe", *aliased_exprs(id="if(is_dense, cell, id)")).count()
    )
    neighbour_counts = neighbours.groupBy("probe").agg(
        *aliased_exprs(around="sum(count)")
    )
    core_counts = neighbour_counts.filter(f"around > {least_neighbours}")
    core_probes = checkpoint(
        starts.join(core_counts.selectExpr("probe AS id"), "id").select("id", "cell")
    )
    core_points = (
        starts.filter("is_dense AND id != cell").select("id", "cell").union(core_probes)
    )
    core_neighbours = checkpoint(
        neighbours.join(core_probes, "id")
        .join(core_probes.toDF("probe", "own_cell"), "probe", "left")
        .select("probe", "own_cell", "cell")
    )
    edges = core_neighbours.filter("own_cell IS NOT NULL").select("own_cell", "cell")
    edges = edges.union(
        _find_connected_cell_pairs(starts.filter("is_dense"), edges, search_range)
    )

    cells = core_points.groupBy("cell").agg(*aliased_exprs(lowest="min(id)"))
    cells = checkpoint(with_component(cells, "cell", edges, "component"))
    hotspots = with_group_aggregates(cells, ["component"], hotspot_id="min(lowest)")
    border_points = (
        core_neighbours.filter("own_cell IS NULL")
        .join(hotspots, "cell")
        .groupBy(*aliased_exprs(id="probe"))
    )
    members = checkpoint(
        union_all(
            core_points.join(hotspots, "cell").selectExpr(
                "id", "hotspot_id", "'core' AS kind"
            ),
            border_points.agg(
                *aliased_exprs(hotspot_id="min(hotspot_id)", kind="'border'")
            ),
        )
    )
    members_with_size = with_group_aggregates(
        members, ["hotspot_id"], hotspot_size="count(*)"
    )
    return starts.join(members_with_size, "id", "left").selectExpr(
        "id AS activity_id",
        "coalesce(kind, 'noise') AS kind",
        "hotspot_id",
        "hotspot_size",
    )


def _find_connected_cell_pairs(
    starts: DataFrame, known_edges: DataFrame, search_range: SearchRange
) -> DataFrame:
    """Return the cell pairs connected by neighbouring start points, excluding ``known_edges``."""
    representatives = starts.filter("id = cell")
    candidate_pairs = (
        find_pairs_in_range(
            representatives, representatives, SearchRange(3 * search_range.radius_m)
        )
        .filter("probe < id")
        .selectExpr("probe AS own_cell", "cell")
        .join(
            known_edges.union(known_edges.select("cell", "own_cell")),
            ["own_cell", "cell"],
            "anti",
        )
        .join(starts.groupBy("cell").agg(*aliased_exprs(**bounding_box())), "cell")
    )
    distinct_points = starts.select("cell", *SPATIAL_AXES).distinct()
    probes = checkpoint(
        distinct_points.withColumnRenamed("cell", "own_cell")
        .join(materialize_lookup(candidate_pairs), "own_cell")
        .filter(
            search_range.spans([axis_distance_to_box(axis) for axis in SPATIAL_AXES])
        )
        .selectExpr("own_cell AS id", "cell", *SPATIAL_AXES)
    )
    neighbourhoods = find_neighbourhoods(
        probes, distinct_points.selectExpr("*", "cell AS id"), ["cell"], search_range
    )
    cluster_matches = neighbourhoods.crowds.distinct().join(
        neighbourhoods.members.distinct(), "cluster"
    )
    return neighbourhoods.pairs.union(cluster_matches.select("probe", "id"))


# `duplicate_recordings` in DuckDB's SQL, for the default arguments. The tests compare the two.
DUPLICATE_RECORDINGS_SQL = """
WITH starts AS (
    SELECT id, athlete_id, external_id, epoch_us(start_date) AS t,
           radians(start_latlng.lon) AS lon, radians(start_latlng.lat) AS lat
    FROM activities
    WHERE start_date IS NOT NULL AND abs(start_latlng.lon) <= 180 AND abs(start_latlng.lat) <= 85
      AND (start_latlng.lon != 0 OR start_latlng.lat != 0)
)
SELECT a.id AS activity_id, a.athlete_id, min(b.id) AS duplicate_of, count(*) AS matches,
       arg_min(coalesce(a.external_id = b.external_id AND a.external_id != '', false), b.id)
           AS same_file
FROM starts a JOIN starts b ON a.athlete_id = b.athlete_id AND b.id < a.id
WHERE abs(a.t - b.t) <= 120000000
  AND 2 * 6371008.7714 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
      + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 200
GROUP BY a.id, a.athlete_id
"""
