"""Discover popular paths that are not yet listed as routes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import (
    Counted,
    Measured,
    checkpoint,
    materialize_lookup,
    measured,
    scratch_table,
    repartition_small_scan,
    union_all,
)
from waymeter.functions.geodesy import WGS84, short_geodesic_m
from waymeter.functions.lines import line_length_m, point
from waymeter.functions.runs import (
    NEIGHBOUR_OFFSETS,
    CROSSING_COLUMNS,
    GAP_CELLS,
    RUN_SCHEMA,
    first_runs,
    subtract_path_cells,
    select_top_runs,
)
from waymeter.functions.sql import double, aliased_exprs
from waymeter.operators.components import with_component
from waymeter.operators.corridors import index_capsules_by_cell
from waymeter.operators.grid import Grid, encode_cell_id, decode_cell_id
from waymeter.operators.matching import RADIUS_M
from waymeter.operators.tracks import (
    EDGE_COLUMNS,
    get_activity_tracks,
    explode_track_edges,
)
from waymeter.plans.coverage import read_network
from waymeter.reports.audits import MAX_EDGE_LENGTH_M
from waymeter.schemas import ACTIVITIES
from waymeter.sources.export import scan_table

# Cells are about 200 m wide, so recordings of the same path fall into the same cells.
_GRID = Grid(cells_per_degree=500)

# Runs with higher usage compare greater.
_RUN_RANK_KEY = "struct(use, activity_id, run_no)"

# Approximate crossings held in memory per task, and the number of sampled runs representing them.
_TASK_CROSSINGS = 1_000_000
_BAR_PLACE = 500

# A path forks where at least this fraction of its athletes join or leave it.
_FORK_FRACTION = 0.05


def discover_unlisted_routes(
    spark: SparkSession,
    source: str,
    least_athletes: int = 3,
    least_m: float = 1000.0,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Propose new routes from popular paths outside all existing route corridors.

    A grid cell is popular if at least ``least_athletes`` have crossed it. Paths follow athletes'
    runs through these cells but use the mean position in each cell, so no individual track is
    exposed. Virtual activities and GPS jumps are excluded. Returns each branch of at least
    ``least_m`` that ``least_athletes`` or more have followed for at least half its length, with
    the corresponding ``athletes`` and ``activities`` counts.
    """
    real_activities = scan_table(spark, source, ACTIVITIES).filter(
        "startswith(activity_type, 'Virtual') IS NOT TRUE"
    )
    capsules = index_capsules_by_cell(
        read_network(spark, source).tracks, radius_m, WGS84, _GRID
    )
    route_cells = materialize_lookup(capsules.select("cell").distinct())
    stored_crossings = measured(
        _find_cell_crossings(
            get_activity_tracks(real_activities, "athlete_id"), route_cells
        ),
        scratch_table,
    )
    crossings = stored_crossings.rows
    # Average integer microdegrees so the result does not depend on summation order.
    centre = point("avg(bigint(lon * 1e6)) / 1e6", "avg(bigint(lat * 1e6)) / 1e6")
    cells = crossings.groupBy("cell").agg(
        *aliased_exprs(athletes="count(DISTINCT athlete_id)", centre=centre)
    )
    popular_cells = measured(
        _with_area(checkpoint(cells.filter(f"athletes >= {least_athletes}")))
    )
    popular_crossings = popular_cells.join_to(
        crossings.drop("lon", "lat"), "cell", "activity_id"
    )
    paths = checkpoint(
        _select_popular_paths(
            Counted(popular_crossings, stored_crossings.count), least_m
        )
    )
    branches = measured(_split_at_forks(paths, crossings, least_athletes, least_m))

    branch_tracks = branches.rows.groupBy("path_id").agg(
        *aliased_exprs(track="sort_array(collect_list(struct(at_m, centre))).centre")
    )
    branch_usage = (
        branches.join_to(crossings, "cell", "activity_id")
        .groupBy("path_id", "athlete_id", "activity_id")
        .agg(*aliased_exprs(follows="2 * count(DISTINCT cell) >= max(cells)"))
        .filter("follows")
        .groupBy("path_id")
        .agg(
            *aliased_exprs(athletes="count(DISTINCT athlete_id)", activities="count(*)")
        )
        .filter(f"athletes >= {least_athletes}")
    )
    return branch_tracks.join(branch_usage, "path_id").selectExpr(
        "path_id",
        "athletes",
        "activities",
        f"{line_length_m('track')} AS length_m",
        "track",
    )


def _find_cell_crossings(tracks: DataFrame, route_cells: DataFrame) -> DataFrame:
    """Return each track's crossings of cells outside ``route_cells``, with their mean positions.

    ``crossing_no`` increases along the track: by one between adjacent cells, by more across a gap.
    """
    edges = explode_track_edges(
        repartition_small_scan(tracks, "activity_id", always=True)
    )
    segments = _GRID.cut(
        edges.filter(f"{short_geodesic_m(*EDGE_COLUMNS)} <= {MAX_EDGE_LENGTH_M}")
    )
    track_window = "OVER (PARTITION BY activity_id ORDER BY edge_no, enters)"
    cell_deltas = ", ".join(
        f"abs(cell_{axis} - lag(cell_{axis}) {track_window})" for axis in "xy"
    )
    return (
        segments.join(route_cells, "cell", "anti")
        .selectExpr("*", f"greatest(0L, {cell_deltas}) AS moved")
        .selectExpr("*", f"sum(moved) {track_window} AS crossing_no")
        .groupBy("activity_id", "athlete_id", "crossing_no", "cell")
        .agg(*aliased_exprs(lon="avg((x1 + x2) / 2)", lat="avg((y1 + y2) / 2)"))
    )


def _with_area(cells: DataFrame) -> DataFrame:
    """Add ``area``, a connected component id shared by cells up to ``GAP_CELLS`` apart.

    Runs never span areas or border a run in another area, so areas can be processed independently.
    """
    tile_id = encode_cell_id(*(f"floor(cell_{axis} / {GAP_CELLS})" for axis in "xy"))
    tiled_cells = cells.selectExpr("*", *decode_cell_id("cell")).selectExpr(
        "*", f"{tile_id} AS tile"
    )
    tiles = checkpoint(tiled_cells.select("tile").distinct())
    neighbours = tiles.selectExpr(
        "tile AS origin", f"{_explode_neighbour_cells('tile')} AS tile"
    )
    areas = with_component(tiles, "tile", neighbours.join(tiles, "tile"), "area")
    return tiled_cells.join(areas, "tile").select(*cells.columns, "area")


def _explode_neighbour_cells(cell: str) -> str:
    return f"explode(array({', '.join(f'{cell} + {offset}L' for offset in NEIGHBOUR_OFFSETS)}))"


def _select_popular_paths(crossings: Counted, least_m: float) -> DataFrame:
    """Select runs covering the popular cells once, returning each ``run``'s cells and ``at_m``.

    A run with higher usage than all its neighbours becomes a path. Cells on or adjacent to new
    paths are removed from the remaining runs, which splits them into branches.

    A run's usage never increases, so runs above a threshold can be resolved without those below
    it. In each iteration, one task resolves an area's top runs and the rest are split in parallel.
    """
    partitioned = crossings.rows.repartition(
        crossings.tasks(20_000, _TASK_CROSSINGS), "activity_id"
    )
    activity_crossings = partitioned.groupBy("area", "activity_id").agg(
        *aliased_exprs(
            crossings="collect_list(struct(crossing_no, cell, athletes, centre.*))"
        )
    )
    crossing_arrays = activity_crossings.select(
        "area", "activity_id", *(f"crossings.{name}" for name in CROSSING_COLUMNS)
    )
    runs = scratch_table(
        crossing_arrays.mapInArrow(partial(first_runs, least_m), RUN_SCHEMA)
    )
    paths = []
    while True:
        thresholds = measured(_compute_area_thresholds(runs))
        top_runs = runs.join(thresholds.lookup, "area", "left").filter(
            f"bar IS NULL OR {_RUN_RANK_KEY} >= bar"
        )
        selected_runs = top_runs.groupBy("area").applyInArrow(
            lambda table: select_top_runs(least_m, table), RUN_SCHEMA
        )
        paths.append(scratch_table(selected_runs))
        if not thresholds.count:
            return _explode_run_cells(union_all(*paths))
        runs = scratch_table(_subtract_paths(runs, paths[-1], thresholds, least_m))


def _compute_area_thresholds(runs: DataFrame) -> DataFrame:
    """Estimate a bucket count (``lanes``) and rank threshold (``bar``) per area too big for a task.

    Runs at or above the threshold hold about one task's worth of crossings. Both estimates come
    from a sample of runs weighted by size.
    """
    sample_stride = _TASK_CROSSINGS // _BAR_PLACE
    sampled_runs = runs.filter(
        f"pmod(xxhash64(activity_id, run_no), {sample_stride}) < cells"
    )
    rank_keys = sampled_runs.selectExpr("area", f"{_RUN_RANK_KEY} AS bar")
    rank_expr = "row_number() OVER (PARTITION BY area ORDER BY bar DESC) AS place"
    bucket_counts = sampled_runs.groupBy("area").agg(
        *aliased_exprs(lanes=f"ceil(count(*) / {_BAR_PLACE})")
    )
    thresholds = rank_keys.selectExpr("*", rank_expr).filter(f"place = {_BAR_PLACE}")
    return thresholds.drop("place").join(bucket_counts, "area")


def _subtract_paths(
    runs: DataFrame, paths: DataFrame, thresholds: Measured, least_m: float
) -> DataFrame:
    """Remove cells covered by new paths from the runs in unfinished areas.

    Runs are salted into buckets (``lane``), and an area's paths are replicated to all its buckets.
    """
    bucket_counts = thresholds.lookup.drop("bar")
    salted_runs = runs.join(bucket_counts, "area").selectExpr(
        "*", "pmod(xxhash64(activity_id), lanes) AS lane"
    )
    replicated_paths = paths.join(bucket_counts, "area").selectExpr(
        "area", "cell", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    num_partitions = thresholds.rows.selectExpr("sum(lanes)").first()[0]
    num_partitions += runs.sparkSession.sparkContext.defaultParallelism
    grouped_runs, grouped_paths = (
        df.repartition(num_partitions, "area", "lane").groupBy("area", "lane")
        for df in (salted_runs, replicated_paths)
    )
    return grouped_runs.cogroup(grouped_paths).applyInArrow(
        lambda left, right: subtract_path_cells(least_m, left, right), RUN_SCHEMA
    )


def _explode_run_cells(runs: DataFrame) -> DataFrame:
    """Return one row per cell of each ``run``, with ``centre`` and cumulative distance ``at_m``."""
    run_window = "OVER (PARTITION BY run ORDER BY crossing_no)"
    step_m = short_geodesic_m("last.lon", "last.lat", "centre.lon", "centre.lat")
    return (
        runs.selectExpr(
            f"{_RUN_RANK_KEY} AS run",
            f"inline(arrays_zip({', '.join(CROSSING_COLUMNS)}))",
        )
        .selectExpr("*", f"{point('lon', 'lat')} AS centre")
        .selectExpr("*", f"lag(centre) {run_window} AS last")
        .selectExpr(
            "cell", "run", "centre", f"sum(nvl({step_m}, 0)) {run_window} AS at_m"
        )
    )


def _split_at_forks(
    paths: DataFrame, crossings: DataFrame, least_athletes: int, least_m: float
) -> DataFrame:
    """Split paths where many athletes join or leave, keeping branches at least ``least_m`` long.

    Returns one row per branch cell, with the branch's ``path_id`` and cell count ``cells``.
    """
    min_length_m = double(least_m)
    traversals = (
        measured(paths.drop("centre"))
        .join_to(crossings, "cell", "activity_id")
        .groupBy("run", "athlete_id", "activity_id")
        .agg(*aliased_exprs(ends="array(min(at_m), max(at_m))"))
        .filter(f"ends[1] - ends[0] >= {min_length_m} / 2")
    )
    nearby_window = "OVER (PARTITION BY run ORDER BY at_m RANGE BETWEEN 250 PRECEDING AND 250 FOLLOWING)"
    fork_threshold = f"greatest({least_athletes}, {double(_FORK_FRACTION)} * followers)"
    fork_points = (
        traversals.selectExpr("run", "athlete_id", "explode(ends) AS at_m")
        .groupBy("run", "at_m")
        .agg(*aliased_exprs(turning="count(DISTINCT athlete_id)"))
        .selectExpr("*", "sum(turning) OVER (PARTITION BY run) / 2 AS followers")
        .selectExpr(
            "*",
            f"sum(turning) {nearby_window} AS around",
            f"max(turning) {nearby_window} AS peak",
        )
        .filter(f"turning = peak AND around >= {fork_threshold}")
    )
    forks = fork_points.groupBy("run").agg(
        *aliased_exprs(forks="sort_array(collect_list(at_m))")
    )
    points_expr = "sort_array(collect_list(struct(at_m, cell, centre)))"
    boundaries_expr = f"""array_append(aggregate(nvl(forks, array()), array(0D), (cuts, fork) -> if(
        least(fork - element_at(cuts, -1), end_m - fork) >= {min_length_m}, array_append(cuts, fork), cuts
    )), end_m)"""
    branches_expr = """transform(sequence(1, size(cuts) - 1),
        n -> filter(points, point -> point.at_m >= cuts[n - 1] AND point.at_m <= cuts[n]))"""
    return (
        paths.groupBy("run")
        .agg(*aliased_exprs(points=points_expr, end_m="max(at_m)"))
        .join(forks, "run", "left")
        .selectExpr("points", f"{boundaries_expr} AS cuts")
        .selectExpr(f"explode({branches_expr}) AS points")
        .selectExpr(
            "points[0].cell AS path_id", "size(points) AS cells", "inline(points)"
        )
    )
