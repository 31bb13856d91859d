"""Reports on route overlap, proximity to activities and visitor counts."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import (
    run_concurrently,
    materialize_lookup,
    measured,
    repartition_small_scan,
)
from waymeter.functions.geodesy import WGS84, chord_to_arc, arc_to_chord, sphere_xyz
from waymeter.functions.lines import line_length_m
from waymeter.functions.offsets import CHORD_DEG
from waymeter.functions.sql import double, aliased_exprs, unit_clamp
from waymeter.functions.times import utc_month
from waymeter.operators.balancing import salted_join
from waymeter.operators.clipping import clip_tracks
from waymeter.operators.corridors import build_route_corridors
from waymeter.operators.grid import Grid
from waymeter.operators.matching import RADIUS_M
from waymeter.operators.neighbours import (
    SPATIAL_AXES,
    axis_distance_to_box,
    squared_length,
    get_start_points,
)
from waymeter.operators.sections import with_activity_columns
from waymeter.operators.tracks import split_edges, explode_track_edges
from waymeter.plans.coverage import read_matcher, read_network
from waymeter.schemas import ACTIVITIES, PAIR_KEY, Table
from waymeter.sources.export import scan_table
from waymeter.sources.snapshots import Change, Snapshot

# Log2 of the HyperLogLog register count: at most 16 kB per sketch, for an error of about 0.8%.
_SKETCH_BITS = 14

_TILE_GRID = Grid(cells_per_degree=12)

VISITOR_SKETCHES = Table(
    "visitor_sketches",
    {
        "route_id": "string",
        "month_start": "date",
        "visits": "bigint",
        "sketch": "binary",
    },
    key=("route_id", "month_start"),
)


def route_overlaps(
    spark: SparkSession, source: str, radius_m: float = RADIUS_M
) -> DataFrame:
    """Measure each route's overlap with another's corridor, where one activity counts for both."""
    routes = read_network(spark, source).tracks
    corridors, route_lengths = run_concurrently(
        spark,
        lambda: build_route_corridors(routes, radius_m, WGS84),
        lambda: materialize_lookup(
            routes.selectExpr(
                "route_id AS own_id", f"{line_length_m('track')} AS route_m"
            )
        ),
    )
    route_tracks = routes.selectExpr("route_id AS own_id", "1 AS part_no", "track")
    overlaps = clip_tracks(
        repartition_small_scan(route_tracks, "own_id", always=True),
        corridors,
        "own_id",
        "own_id != route_id",
    )
    return (
        overlaps.groupBy("own_id", "route_id")
        .agg(
            *aliased_exprs(
                visits="int(count(*))",
                shared_m="sum(length_m)",
                longest_m="max(length_m)",
            )
        )
        .join(route_lengths, "own_id")
        .selectExpr(
            "own_id AS route_id",
            "route_id AS other_route_id",
            "visits",
            "shared_m",
            "longest_m",
            "least(1D, shared_m / route_m) AS share",
        )
    )


def nearest_routes(
    spark: SparkSession, source: str, count: int = 3, reach_m: float = 50_000.0
) -> DataFrame:
    """Find the ``count`` nearest routes within ``reach_m`` of each activity's start point.

    Uses great-circle distance. Routes are split into tiles, and one vertex per tile gives an upper
    bound on the distance to the nearest routes. Exact edge distances are computed only for tiles
    whose bounding boxes lie within that bound.
    """
    max_chord_m = arc_to_chord(reach_m)
    tiles = measured(_build_route_tiles(read_network(spark, source).tracks))

    def cell_index_expr(coordinate: str) -> str:
        return f"floor(({coordinate}) / {double(max_chord_m)})"

    boxes = tiles.rows.drop("chords")
    for axis in SPATIAL_AXES:
        cell_range = f"{cell_index_expr(f'min_{axis} - {double(max_chord_m)}')}, {cell_index_expr(f'max_{axis} + {double(max_chord_m)}')}"
        boxes = boxes.selectExpr("*", f"explode(sequence({cell_range})) AS cube_{axis}")
    boxes = measured(boxes)
    cell_cols = [f"cube_{axis}" for axis in SPATIAL_AXES]
    start_points = get_start_points(
        scan_table(spark, source, ACTIVITIES), "id AS activity_id"
    )
    start_points = repartition_small_scan(
        start_points, "activity_id", always=True
    ).selectExpr(
        "*", *(f"{cell_index_expr(axis)} AS cube_{axis}" for axis in SPATIAL_AXES)
    )

    box_dist_sq = squared_length([axis_distance_to_box(axis) for axis in SPATIAL_AXES])
    vertex_dist_sq = squared_length(
        [f"{axis} - vertex.{axis}0" for axis in SPATIAL_AXES]
    )
    kth_upper_bound = f"""nth_value(at_most, {count}) OVER (PARTITION BY activity_id ORDER BY at_most
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    route_bounds = (
        salted_join(start_points, boxes, cell_cols, "activity_id")
        .filter(f"{box_dist_sq} <= {double(max_chord_m**2)}")
        .groupBy(*start_points.columns, "route_id")
        .agg(*aliased_exprs(at_most=f"min({vertex_dist_sq})"))
        .selectExpr(
            "*", f"least(at_most, {kth_upper_bound}, {double(max_chord_m**2)}) AS bound"
        )
    )
    dot_product = " + ".join(f"({axis} - {axis}0) * d{axis}" for axis in SPATIAL_AXES)
    chord_length_sq = (
        f"greatest({squared_length([f'd{axis}' for axis in SPATIAL_AXES])}, 1e-12)"
    )
    chord_dist_sq = squared_length(
        [f"{axis} - {axis}0 - share * d{axis}" for axis in SPATIAL_AXES]
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY activity_id ORDER BY distance_m, route_id)"
    )
    nearby_tiles = salted_join(
        route_bounds, boxes, [*cell_cols, "route_id"], "activity_id"
    )
    candidate_tiles = nearby_tiles.filter(f"{box_dist_sq} <= bound").select(
        *PAIR_KEY, *SPATIAL_AXES, "tile"
    )
    return (
        salted_join(candidate_tiles, tiles, ["route_id", "tile"], "activity_id")
        .selectExpr(*PAIR_KEY, *SPATIAL_AXES, "inline(chords)")
        .selectExpr(
            "*", f"{unit_clamp(f'({dot_product}) / {chord_length_sq}')} AS share"
        )
        .groupBy(*PAIR_KEY)
        .agg(*aliased_exprs(distance_m=chord_to_arc(f"sqrt(min({chord_dist_sq}))")))
        .filter(f"distance_m <= {double(reach_m)}")
        .selectExpr(*PAIR_KEY, f"{rank_expr} AS place", "distance_m")
        .filter(f"place <= {count}")
    )


def _build_route_tiles(routes: DataFrame) -> DataFrame:
    """Group edges by route and ``tile`` into 3D ``chords``, a bounding box and one ``vertex``."""
    edges = split_edges(
        explode_track_edges(routes), f"hypot(x2 - x1, y2 - y1) / {double(CHORD_DEG)}"
    )
    chords = edges.selectExpr(
        "route_id",
        f"{_TILE_GRID.cell('x1', 'y1')} AS tile",
        *(
            f"{value} AS {axis}0"
            for axis, value in zip(SPATIAL_AXES, sphere_xyz("x1", "y1"))
        ),
        *(
            f"{value} AS to_{axis}"
            for axis, value in zip(SPATIAL_AXES, sphere_xyz("x2", "y2"))
        ),
    )
    delta_fields = ", ".join(f"to_{axis} - {axis}0 AS d{axis}" for axis in SPATIAL_AXES)
    return (
        chords.groupBy("route_id", "tile")
        .agg(
            *aliased_exprs(
                chords=f"collect_list(struct(x0, y0, z0, {delta_fields}))",
                **{
                    f"min_{axis}": f"min(least({axis}0, to_{axis}))"
                    for axis in SPATIAL_AXES
                },
                **{
                    f"max_{axis}": f"max(greatest({axis}0, to_{axis}))"
                    for axis in SPATIAL_AXES
                },
            )
        )
        .selectExpr("*", "chords[size(chords) DIV 2] AS vertex")
    )


def approx_route_visitors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct visitors per route and UTC month, with totals under null keys.

    Each run upserts a HyperLogLog sketch for every route and month with visits in ``source`` and
    leaves the others unchanged. Totals are computed by merging all stored sketches.
    """
    activities = scan_table(spark, source, ACTIVITIES).filter("start_date IS NOT NULL")
    pairs = read_matcher(spark, source).proximity_join(activities)
    sketches = (
        with_activity_columns(
            pairs, activities, f"{utc_month('start_date')} AS month_start"
        )
        .groupBy("route_id", "month_start")
        .agg(
            *aliased_exprs(
                visits="count(*)", sketch=f"hll_sketch_agg(athlete_id, {_SKETCH_BITS})"
            )
        )
    )
    snapshot = Snapshot.open(spark, source, output).commit(
        {VISITOR_SKETCHES: Change.upsert(sketches)}
    )
    return (
        snapshot.read(VISITOR_SKETCHES)
        .cube("route_id", "month_start")
        .agg(
            *aliased_exprs(
                visits="sum(visits)",
                athletes="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )
