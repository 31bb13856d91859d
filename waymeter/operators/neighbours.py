"""Fixed-radius neighbour search in space and, optionally, time.

Points have an ``id`` and Earth-centred coordinates ``x``, ``y``, ``z`` in metres, so great-circle
distances can be compared using Euclidean distance. Time is ``t``, in microseconds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from waymeter.execution import (
    Measured,
    materialize_lookup,
    measured,
    scratch_table,
    union_all,
)
from waymeter.functions.geodesy import arc_to_chord, sphere_xyz
from waymeter.functions.lines import is_valid_position
from waymeter.functions.sql import double, aliased_exprs
from waymeter.settings import CLUSTER_POINTS

SPATIAL_AXES = ("x", "y", "z")

# Side length of a grid block, in search radii. A probe searches 1.5 blocks per axis on average.
_BLOCK_SIDE = 4


def get_start_points(activities: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and the start coordinates of activities with a valid start position."""
    coordinates = zip(sphere_xyz("start_latlng.lon", "start_latlng.lat"), SPATIAL_AXES)
    valid_activities = activities.filter(is_valid_position("start_latlng"))
    return valid_activities.selectExpr(
        *columns, *(f"{expr} AS {axis}" for expr, axis in coordinates)
    )


def bounding_box(axes: tuple[str, ...] = SPATIAL_AXES) -> dict[str, str]:
    """Return aggregate expressions for a group's bounding box: ``min_x``, ``max_x`` and so on."""
    return {
        f"{agg}_{axis}": f"{agg}({axis})" for axis in axes for agg in ("min", "max")
    }


def axis_distance_to_box(axis: str, prefix: str = "") -> str:
    return f"greatest(0, min_{axis} - {prefix}{axis}, {prefix}{axis} - max_{axis})"


def squared_length(offsets: list[str]) -> str:
    return f"({' + '.join(f'({offset}) * ({offset})' for offset in offsets)})"


@dataclass(frozen=True)
class SearchRange:
    """Inclusive neighbour thresholds: ``radius_m`` in space and optionally ``window_us`` in time."""

    radius_m: float
    window_us: int | None = None

    @property
    def limits(self) -> dict[str, float]:
        spatial_limits = dict.fromkeys(SPATIAL_AXES, arc_to_chord(self.radius_m))
        return (
            spatial_limits
            if self.window_us is None
            else spatial_limits | {"t": self.window_us}
        )

    def spans(self, offsets: list[str]) -> str:
        """Return a SQL predicate for whether ``offsets``, one per axis, are within range."""
        in_radius = f"{squared_length(offsets[:3])} <= {double(arc_to_chord(self.radius_m) ** 2)}"
        return (
            in_radius
            if self.window_us is None
            else f"{in_radius} AND abs({offsets[3]}) <= {self.window_us}"
        )


@dataclass(frozen=True)
class Neighbourhoods:
    """Each probe's neighbours, without duplicates and without expanding dense clusters into pairs.

    ``sightings`` (``probe``, ``cluster`` and the probe's position) maps each probe to the ``small``
    clusters (``cluster``, ``points``) to compare it with. ``crowds`` (``probe``, ``cluster``) maps
    it to large clusters whose ``members`` (``cluster``, ``id``) are all its neighbours.
    """

    sightings: DataFrame
    small: Measured
    crowds: DataFrame
    members: DataFrame
    reach: SearchRange

    @property
    def in_sight(self) -> DataFrame:
        """Candidate probe-cluster pairs whose bounding box is in range, with their ``points``."""
        box_distances = [
            axis_distance_to_box(axis, "from_") for axis in self.reach.limits
        ]
        return self.small.join_to(self.sightings, "cluster", "probe").filter(
            self.reach.spans(box_distances)
        )

    @property
    def is_neighbour(self) -> str:
        return _is_near_origin(self.reach)

    @property
    def pairs(self) -> DataFrame:
        """The (``probe``, ``id``) pairs for neighbours in small clusters."""
        candidates = self.in_sight.selectExpr(*self.sightings.columns, "inline(points)")
        return candidates.filter(self.is_neighbour).select("probe", "id")


def find_pairs_in_range(
    probes: DataFrame, points: DataFrame, search_range: SearchRange
) -> DataFrame:
    """Pair each point with the ID of every ``probe`` in range. Intended for sparse probes.

    Points in skewed blocks are salted into buckets of bounded size, and probes are replicated to
    every bucket.
    """
    blocked = _assign_blocks(points, [], search_range)
    bucket_size = CLUSTER_POINTS.read(points.sparkSession)
    bucket_counts = blocked.groupBy("cluster").agg(
        *aliased_exprs(lanes=f"ceil(count(*) / {bucket_size})")
    )
    skewed_blocks = measured(bucket_counts.filter("lanes > 1"))
    salted_points = skewed_blocks.join_to(blocked, "cluster", "id", "left").selectExpr(
        *blocked.columns, "pmod(xxhash64(id), nvl(lanes, 1)) AS lane"
    )
    origins = _rename_as_origins(
        _explode_probe_blocks(probes, [], search_range), search_range
    )
    replicated_probes = origins.join(
        skewed_blocks.lookup, "cluster", "left"
    ).selectExpr(*origins.columns, "explode(sequence(0, nvl(lanes, 1) - 1)) AS lane")
    candidates = replicated_probes.join(salted_points, ["cluster", "lane"])
    return candidates.filter(_is_near_origin(search_range)).selectExpr(
        "probe", *points.columns
    )


def find_neighbourhoods(
    probes: DataFrame, points: DataFrame, keys: list[str], search_range: SearchRange
) -> Neighbourhoods:
    """Find the points within range of each probe that have the same ``keys``.

    Points are clustered by grid block. Small clusters are compared point by point. Large clusters
    are tested by bounding box: accepted if fully in range, pruned if out of range, and otherwise
    bisected along every axis and tested again. A dense cluster at one location therefore produces
    one row per probe instead of one per pair.
    """
    axes = tuple(search_range.limits)
    max_cluster_size = CLUSTER_POINTS.read(points.sparkSession)
    probes = _explode_probe_blocks(probes, keys, search_range)
    points = _assign_blocks(points, keys, search_range).select("cluster", "id", *axes)
    max_offsets = [
        f"greatest({axis} - min_{axis}, max_{axis} - {axis})" for axis in axes
    ]
    child_suffix = ", ".join(
        f"string(int({axis} - min_{axis} > max_{axis} - {axis}))" for axis in axes
    )
    candidate_dfs, small_cluster_dfs = [], []
    full_match_dfs = [probes.selectExpr("id AS probe", "cluster").limit(0)]
    member_dfs = [points.select("cluster", "id").limit(0)]
    while True:
        boxes = points.groupBy("cluster").agg(
            *aliased_exprs(size="count(*)", **bounding_box(axes))
        )
        probed_clusters = probes.select("cluster").distinct()
        large_clusters = measured(
            boxes.filter(f"size > {max_cluster_size}").join(
                probed_clusters, "cluster", "semi"
            )
        )
        small_cluster_dfs.append(points.join(large_clusters.lookup, "cluster", "anti"))
        candidate_dfs.append(_rename_as_origins(probes, search_range))
        if not large_clusters.count:
            break

        bisected = scratch_table(
            points.join(large_clusters.lookup, "cluster").selectExpr(
                "cluster", "id", *axes, f"concat(cluster, '/', {child_suffix}) AS half"
            )
        )
        box_matches = measured(
            probes.join(large_clusters.lookup, "cluster")
            .filter(search_range.spans([axis_distance_to_box(axis) for axis in axes]))
            .selectExpr(
                "cluster",
                "id",
                *axes,
                f"{search_range.spans(max_offsets)} AS takes_all",
            ),
            scratch_table,
        )
        full_match_dfs.append(
            box_matches.rows.filter("takes_all").selectExpr("id AS probe", "cluster")
        )
        member_dfs.append(bisected.select("cluster", "id"))
        partial_matches = box_matches.rows.filter("NOT takes_all").repartition(
            box_matches.tasks(500, 100_000), *axes
        )
        children = materialize_lookup(bisected.select("cluster", "half").distinct())
        probes = partial_matches.join(children, "cluster").selectExpr(
            "half AS cluster", "id", *axes
        )
        points = bisected.selectExpr("half AS cluster", "id", *axes)

    aggregates = aliased_exprs(
        points=f"collect_list(struct(id, {', '.join(axes)}))", **bounding_box(axes)
    )
    small_clusters = measured(
        union_all(*small_cluster_dfs).groupBy("cluster").agg(*aggregates)
    )
    return Neighbourhoods(
        union_all(*candidate_dfs),
        small_clusters,
        union_all(*full_match_dfs),
        union_all(*member_dfs),
        search_range,
    )


def _block_index(position: str, limit: float) -> str:
    return f"floor(({position}) / {double(_BLOCK_SIDE * max(limit, 1))})"


def _cluster_key(parts: list[str]) -> str:
    return (
        f"concat_ws(',', {', '.join(f'string({part})' for part in parts)}) AS cluster"
    )


def _assign_blocks(
    points: DataFrame, keys: list[str], search_range: SearchRange
) -> DataFrame:
    block_exprs = [
        _block_index(axis, limit) for axis, limit in search_range.limits.items()
    ]
    return points.selectExpr("*", _cluster_key([*keys, *block_exprs]))


def _explode_probe_blocks(
    probes: DataFrame, keys: list[str], search_range: SearchRange
) -> DataFrame:
    """Explode each probe into one row per block that its search range overlaps."""
    for axis, limit in search_range.limits.items():
        bounds = ", ".join(
            _block_index(f"{axis} {sign} {double(limit)}", limit) for sign in "-+"
        )
        probes = probes.selectExpr("*", f"explode(sequence({bounds})) AS block_{axis}")
    block_cols = [f"block_{axis}" for axis in search_range.limits]
    return probes.selectExpr(
        _cluster_key([*keys, *block_cols]), "id", *search_range.limits
    )


def _rename_as_origins(probes: DataFrame, search_range: SearchRange) -> DataFrame:
    column_mapping = {"id": "probe"} | {
        axis: f"from_{axis}" for axis in search_range.limits
    }
    return probes.withColumnsRenamed(column_mapping)


def _is_near_origin(search_range: SearchRange) -> str:
    return search_range.spans([f"{axis} - from_{axis}" for axis in search_range.limits])
