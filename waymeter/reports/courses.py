"""Reports on activities with similar tracks."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import (
    checkpoint,
    materialize_lookup,
    measured,
    scratch_table,
    repartition_small_scan,
    union_all,
    with_group_aggregates,
)
from waymeter.functions.geodesy import SPHERE
from waymeter.functions.offsets import max_offset_m
from waymeter.functions.sql import double, aliased_exprs
from waymeter.operators.components import with_component
from waymeter.operators.grid import Grid
from waymeter.operators.ordered import with_place
from waymeter.operators.similar_sets import find_most_similar_sets
from waymeter.operators.tracks import get_activity_tracks, explode_track_edges
from waymeter.schemas import ACTIVITIES
from waymeter.sources.export import scan_table

# Compare all remaining candidate pairs once there are at most this many per track.
_PAIRS_PER_TRACK = 8

_SLACK_BY_SIDE = {
    "west": "lon_slack",
    "east": "lon_slack",
    "south": "lat_slack",
    "north": "lat_slack",
}

# Number of 64-bit words in the bitmap sketch of a cell set. Each cell hashes to one bit.
_SKETCH_WORDS = 8

_FOOTPRINT_GRID = Grid(cells_per_degree=200)
MIN_SIMILARITY = 0.5


def repeated_courses(
    spark: SparkSession, source: str, within_m: float = 100.0
) -> DataFrame:
    """Group each athlete's activities by course and rank the efforts on each course.

    Two tracks match if every vertex of each lies ``within_m`` of the other. A course is a connected
    component of matches, identified by its lowest activity id. ``place`` ranks by positive moving
    time.
    """
    moving_time_expr = "if(moving_time > 0, moving_time, NULL) AS moving_s"
    tracks = get_activity_tracks(
        scan_table(spark, source, ACTIVITIES), "athlete_id", moving_time_expr
    )
    efforts = tracks.drop("track")
    efforts = checkpoint(
        with_component(
            efforts, "activity_id", _find_course_links(tracks, within_m), "course_id"
        )
    )
    efforts_with_counts = with_group_aggregates(
        efforts, ["course_id"], efforts="count(*)"
    )
    ranked = with_place(efforts_with_counts, ["course_id"], "moving_s")
    return ranked.select("activity_id", "athlete_id", "course_id", "efforts", "place")


def _find_course_links(tracks: DataFrame, within_m: float) -> DataFrame:
    """Return enough matching pairs to connect every course, without an all-pairs comparison.

    A track's match has nearly the same bounding box and passes near even its rarest vertex cell, so
    candidates are blocked on both. While there are too many candidates, as for a daily commute, a
    few pivots per block are compared with all their candidates and removed from the active set.
    This links most tracks, and tracks in the same component need no comparison.
    """
    members, probes = _assign_blocking_keys(tracks, within_m)
    max_pairs = _PAIRS_PER_TRACK * members.count()
    active = members.selectExpr("id", "id AS course")
    links, pivots_per_block = [], 1
    while True:
        active_members = members.join(active, "id")
        active_probes = probes.join(active, "id")
        if _count_unlinked_pairs(active_probes, active_members) <= max_pairs:
            remaining_pairs = _find_unlinked_pairs(
                active_probes, active_members
            ).filter("one < other")
            return union_all(
                *links, _filter_matching_pairs(remaining_pairs, tracks, within_m)
            )
        bucket_cols = aliased_exprs(lot=f"pmod(xxhash64(id), {pivots_per_block})")
        pivots = active_members.groupBy("block", *bucket_cols).agg(
            *aliased_exprs(id="min_by(id, xxhash64(id))")
        )
        pairs = _find_unlinked_pairs(
            active_probes, active_members.join(pivots, "id", "semi")
        )
        links.append(_filter_matching_pairs(pairs, tracks, within_m))
        remaining_ids = active.join(pivots, "id", "anti").select("id")
        active = scratch_table(
            with_component(remaining_ids, "id", union_all(*links), "course")
        )
        pivots_per_block *= 2


def _assign_blocking_keys(
    tracks: DataFrame, within_m: float
) -> tuple[DataFrame, DataFrame]:
    """Return ``(members, probes)``: each track's own block, and every block a match could be in.

    ``block`` combines a bounding-box bucket with the track's rarest vertex cell, the one that the
    fewest tracks pass near. Both outputs include ``box``, the bounding box with bitmap sketches of
    the ``visited`` and ``near`` cells.
    """
    tolerance_deg = 1.01 * math.degrees(within_m / SPHERE.radius_m)
    members, probes = _assign_bbox_blocking_keys(tracks, tolerance_deg)
    shared_blocks = probes.groupBy("block").count().filter("count > 1")
    members = checkpoint(members.join(shared_blocks, "block", "semi"))

    grid = Grid(1 / (4 * tolerance_deg))
    member_tracks = members.join(
        tracks.selectExpr("activity_id AS id", "track"), "id"
    ).repartition("id")
    edge_cells = grid.cover(
        explode_track_edges(member_tracks), "box.lon_slack", "box.lat_slack"
    )
    has_vertex = f"bool_or(cell IN ({grid.cell('x1', 'y1')}, {grid.cell('x2', 'y2')}))"
    cells = checkpoint(
        edge_cells.groupBy("id", "cell").agg(*aliased_exprs(has_vertex=has_vertex))
    )
    sketches = cells.groupBy("id").agg(
        *aliased_exprs(
            visited=_cell_bitmap_expr("has_vertex"), near=_cell_bitmap_expr("true")
        )
    )

    def split_blocks_by_cell(boxes: DataFrame, cell_filter: str) -> DataFrame:
        box_cells = boxes.join(sketches, "id").join(cells.filter(cell_filter), "id")
        return box_cells.selectExpr(
            "id",
            "struct(box.*, visited, near) AS box",
            "xxhash64(block, cell) AS block",
        )

    probes = split_blocks_by_cell(probes, "true")
    block_counts = measured(probes.groupBy("block").count())
    rarest_block = aliased_exprs(block="min(struct(count, block)).block")
    vertex_blocks = block_counts.join_to(
        split_blocks_by_cell(members, "has_vertex"), "block", "id"
    )
    members = checkpoint(vertex_blocks.groupBy("id", "box").agg(*rarest_block))
    member_blocks = materialize_lookup(members.select("block").distinct())
    return members, checkpoint(probes.join(member_blocks, "block", "semi"))


def _cell_bitmap_expr(condition: str) -> str:
    """Return a SQL aggregate that builds a bitmap of the cells matching ``condition``."""
    word_index = f"pmod(xxhash64(cell), {_SKETCH_WORDS})"
    bit_mask = "shiftleft(1L, hash(cell) & 63)"
    words = (
        f"bit_or(if({condition} AND {word_index} = {n}, {bit_mask}, 0L))"
        for n in range(_SKETCH_WORDS)
    )
    return f"array({', '.join(words)})"


def _assign_bbox_blocking_keys(
    tracks: DataFrame, tolerance_deg: float
) -> tuple[DataFrame, DataFrame]:
    bbox_fields = """array_min(track.lon) AS west, array_max(track.lon) AS east,
        array_min(track.lat) AS south, array_max(track.lat) AS north"""
    max_abs_lat = (
        f"least(89D, greatest(-sides.south, sides.north) + {double(tolerance_deg)})"
    )
    boxes = checkpoint(
        tracks.selectExpr(
            "activity_id AS id", "athlete_id", f"struct({bbox_fields}) AS sides"
        ).selectExpr(
            "id",
            "athlete_id",
            f"""struct(sides.*, {double(tolerance_deg)} AS lat_slack,
                {double(tolerance_deg)} / cos(radians({max_abs_lat})) AS lon_slack) AS box""",
        )
    )
    bucket_exprs, probes = [], boxes
    for side, tolerance_field in _SLACK_BY_SIDE.items():
        grid = Grid(1 / (tolerance_deg * (16 if tolerance_field == "lon_slack" else 8)))
        bucket_exprs.append(f"{grid.index(f'box.{side}')} AS {side}")
        bucket_range = ", ".join(
            grid.index(f"box.{side} {sign} box.{tolerance_field}") for sign in "-+"
        )
        probes = probes.selectExpr("*", f"explode(sequence({bucket_range})) AS {side}")
    block_expr = f"struct(athlete_id, {', '.join(_SLACK_BY_SIDE)}) AS block"
    members = boxes.selectExpr("*", *bucket_exprs)
    return members.selectExpr("id", "box", block_expr), probes.selectExpr(
        "id", "box", block_expr
    )


def _count_unlinked_pairs(probes: DataFrame, members: DataFrame) -> int:
    """Count the probe-member pairs that share a block but not a course, without joining them."""
    counts = (
        union_all(
            probes.selectExpr("*", "1D AS probes"),
            members.selectExpr("*", "1D AS members"),
        )
        .groupBy("block", "course")
        .agg(*aliased_exprs(probes="sum(probes)", members="sum(members)"))
        .groupBy("block")
        .agg(*aliased_exprs(pairs="sum(probes) * sum(members) - sum(probes * members)"))
    )
    return int(counts.selectExpr("sum(pairs)").first()[0] or 0)


def _find_unlinked_pairs(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Return pairs with similar bounding boxes and cells, without generating same-course pairs."""
    targets = members.selectExpr(
        "block", "course AS other_course", "id AS other", "box AS other_box"
    )
    conditions = [
        f"abs(box.{side} - other_box.{side}) <= box.{tolerance_field}"
        for side, tolerance_field in _SLACK_BY_SIDE.items()
    ]
    for left, right in (("box", "other_box"), ("other_box", "box")):
        conditions += [
            f"({left}.visited[{n}] & ~{right}.near[{n}]) = 0"
            for n in range(_SKETCH_WORDS)
        ]
    return (
        probes.join(targets.select("block", "other_course").distinct(), "block")
        .filter("course != other_course")
        .join(targets, ["block", "other_course"])
        .filter(" AND ".join(conditions))
        .selectExpr("id AS one", "other")
    )


def _filter_matching_pairs(
    candidates: DataFrame, tracks: DataFrame, within_m: float
) -> DataFrame:
    canonical_pairs = candidates.selectExpr("least(one, other)", "greatest(one, other)")
    pairs = measured(canonical_pairs.toDF("one", "other").distinct())
    track_pairs = pairs.rows
    for id_col in ("one", "other"):
        aliased_tracks = tracks.selectExpr(
            f"activity_id AS {id_col}", f"track AS {id_col}_track"
        )
        track_pairs = track_pairs.join(aliased_tracks.hint("merge"), id_col)
    # Track comparison is the expensive step, so repartition by pair to avoid skew.
    track_pairs = track_pairs.repartition(pairs.tasks(200, 50_000), "one", "other")
    forward_offset = max_offset_m("one_track", "other_track")
    reverse_offset = max_offset_m("other_track", "one_track")
    distances = scratch_table(
        track_pairs.select(
            "one", "other", F.greatest(forward_offset, reverse_offset).alias("apart_m")
        )
    )
    return distances.filter(f"apart_m <= {double(within_m)}").drop("apart_m")


def approx_similar_tracks(spark: SparkSession, source: str) -> DataFrame:
    """For each activity, find another athlete's activity with a similar track.

    ``similarity`` is the exact Jaccard index of the two tracks' sets of vertex grid cells. The
    search is approximate: regardless of track density, it runs until a match that is better by more
    than 0.1, with a similarity of at least 0.7, would have been found with 95% probability.
    """
    tracks = repartition_small_scan(
        get_activity_tracks(scan_table(spark, source, ACTIVITIES), "athlete_id"),
        "activity_id",
    )
    cells_expr = f"array_distinct(transform(track, v -> {_FOOTPRINT_GRID.cell('v.lon', 'v.lat')}))"
    footprints = tracks.selectExpr(
        "activity_id AS id", "athlete_id AS owner", f"{cells_expr} AS items"
    )
    matches = find_most_similar_sets(
        footprints, MIN_SIMILARITY, wanted=0.7, slack=0.1, miss=0.05
    )
    return matches.withColumnRenamed("id", "activity_id")
