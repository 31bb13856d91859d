"""Route measurements and the lookup tables used to join against routes.

A position on a route is expressed as a *mark* (distance in metres from the start of the route) or
a *fraction* (proportion of the route before that position, measured in planar degrees).
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.execution import (
    Measured,
    checkpoint,
    computed_once,
    with_pushdown_barrier,
    materialize_lookup,
    measured,
    repartition_small_scan,
)
from waymeter.functions.chainage import chainage
from waymeter.functions.geodesy import geodesic_m
from waymeter.functions.lines import (
    between,
    edge_lengths_m,
    is_valid_line,
    point_on_edge,
    remove_repeated_points,
)
from waymeter.functions.sql import double, aliased_exprs, unit_clamp
from waymeter.operators.balancing import salted_join

_IDS_PER_BLOCK = 1000
_MARK_BUCKET_M = 1000.0
_VERTICES_PER_CHUNK = 64


class RouteNetwork:
    """Tables derived from ``routes``, each computed on first access and memoized."""

    def __init__(self, routes: DataFrame):
        self.spark = routes.sparkSession
        self._routes = routes

    def restricted_to(self, df: DataFrame) -> "RouteNetwork":
        """Return a network of only the routes referenced by ``route_id`` in ``df``."""
        return RouteNetwork(
            self._routes.join(df.selectExpr("route_id AS id"), "id", "semi")
        )

    @computed_once
    def ids(self) -> DataFrame:
        """The ``route_id`` of every route, including those with invalid tracks."""
        return self._routes.selectExpr("id AS route_id")

    @computed_once
    def tracks(self) -> DataFrame:
        """The ``route_id`` and ``track`` of each valid route, with repeated vertices removed."""
        valid_routes = repartition_small_scan(self._routes, "id").filter(
            is_valid_line("track")
        )
        return valid_routes.selectExpr(
            "id AS route_id", f"{remove_repeated_points('track')} AS track"
        )

    @computed_once
    def measures(self) -> Measured:
        """``tracks`` with their ``chainage`` fields and total length ``route_m``."""
        routes = with_pushdown_barrier(self.tracks, "lengths", edge_lengths_m("track"))
        routes = routes.withColumn("chainage", chainage("track", "lengths"))
        length_expr = "element_at(chainage.marks, -1) AS route_m"
        return measured(
            routes.selectExpr("route_id", "track", "chainage.*", length_expr)
        )

    @computed_once
    def _summaries(self) -> Measured:
        """``measures`` without per-vertex arrays; may be broadcastable when ``measures`` is not."""
        df = self.measures.rows.select("route_id", "route_m", "ground_m", "passes")
        return (
            replace(self.measures, rows=df)
            if self.measures.fits_broadcast
            else measured(df)
        )

    def with_lengths(self, df: DataFrame) -> DataFrame:
        """Add ``route_m`` and ``ground_m`` (repeated stretches counted once) to athlete rows."""
        return self._summaries.join_to(df, "route_id", "athlete_id").drop("passes")

    @computed_once
    def edges(self) -> DataFrame:
        """One row per edge, with its endpoints' marks and fractions and the preceding vertex."""
        vertex_arrays = {
            ("x1", "x2"): "track.lon",
            ("y1", "y2"): "track.lat",
            ("start_m", "end_m"): "marks",
            ("start_frac", "end_frac"): "fractions",
            ("previous_x",): "array_prepend(track.lon, track[0].lon)",
            ("previous_y",): "array_prepend(track.lat, track[0].lat)",
        }
        edge_arrays = {
            name: f"slice({array_expr}, {start}, size(track) - 1)"
            for names, array_expr in vertex_arrays.items()
            for start, name in enumerate(names, 1)
        }
        return (
            self.measures.rows.repartition(self.measures.tasks(4, 1000), "route_id")
            .select(
                "route_id", *aliased_exprs(last_no="size(track) - 2", **edge_arrays)
            )
            .selectExpr(
                "*",
                f"posexplode(arrays_zip({', '.join(edge_arrays)})) AS (edge_no, edge)",
            )
            .selectExpr("route_id", "edge_no", "edge.*", "edge_no = last_no AS is_last")
        )

    def with_every_route(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with every ``route_id``, for tables that are dense by definition.

        Route ids are joined in bounded-size blocks, so this scales to any number of routes.
        """
        blocks, num_blocks = self._id_blocks
        replicated = df.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        return replicated.join(blocks, "block").selectExpr(
            *df.columns, "explode(ids) AS route_id"
        )

    @computed_once
    def _id_blocks(self) -> tuple[DataFrame, int]:
        num_blocks = self.ids.count() // _IDS_PER_BLOCK + 1
        blocks = self.ids.groupBy(
            F.expr(f"pmod(xxhash64(route_id), {num_blocks}) AS block")
        )
        return (
            materialize_lookup(blocks.agg(F.expr("collect_list(route_id) AS ids"))),
            num_blocks,
        )

    def on_ground(self, intervals: DataFrame) -> DataFrame:
        """Map intervals (``start_m`` to ``end_m``) onto the route's first pass over each stretch,
        so that merging them counts repeated stretches once. An interval may split into several.
        """
        other_cols = [
            name for name in intervals.columns if name not in ("start_m", "end_m")
        ]
        overlaps = (
            self._summaries.join_to(
                intervals, "route_id", ", ".join(["start_m", *other_cols])
            )
            .selectExpr(*intervals.columns, "inline(passes)")
            .filter("start_m < to_m AND end_m > from_m")
        )
        endpoints = """offset_m + direction * greatest(start_m, from_m),
            offset_m + direction * least(end_m, to_m)"""
        return overlaps.selectExpr(
            *other_cols,
            f"least({endpoints}) AS start_m",
            f"greatest({endpoints}) AS end_m",
        )

    def with_place(self, df: DataFrame, mark_col: str, output_col: str) -> DataFrame:
        """Add the route location at ``mark_col`` as ``struct<edge_no, at: point>``."""
        bucketed = df.selectExpr(
            "*", f"floor({mark_col} / {double(_MARK_BUCKET_M)}) AS bucket"
        )
        salt_col = "athlete_id" if "athlete_id" in df.columns else mark_col
        matched_edges = (
            salted_join(bucketed, self._edges_by_mark, ["route_id", "bucket"], salt_col)
            .selectExpr(*df.columns, "inline(edges)")
            .filter(f"{mark_col} >= from_m AND ({mark_col} < to_m OR is_last)")
        )
        return with_interpolated_point(
            matched_edges, f"{mark_col} - from_m", "to_m - from_m", output_col
        ).select(*df.columns, output_col)

    @computed_once
    def _edges_by_mark(self) -> Measured:
        first_bucket, last_bucket = (
            f"floor({mark} / {double(_MARK_BUCKET_M)})" for mark in ("start_m", "end_m")
        )
        edge_struct = (
            "struct(edge_no, x1, y1, x2, y2, start_m AS from_m, end_m AS to_m, is_last)"
        )
        return measured(
            self.edges.selectExpr(
                "*", f"explode(sequence({first_bucket}, {last_bucket})) AS bucket"
            )
            .groupBy("route_id", "bucket")
            .agg(F.expr(f"collect_list({edge_struct}) AS edges"))
        )

    def with_end_places(self, intervals: DataFrame) -> DataFrame:
        """Add ``head`` and ``tail``, the route locations at ``start_m`` and ``end_m``."""
        return self.with_place(
            self.with_place(intervals, "start_m", "head"), "end_m", "tail"
        )

    def cut_route(self, bounds: DataFrame, output_col: str) -> DataFrame:
        """Replace the ``head`` and ``tail`` locations with the route geometry between them.

        If the routes are small enough to broadcast, they are sliced without a shuffle. Otherwise
        each row is joined to only the vertex chunks it spans.
        """
        other_cols = [
            column for column in bounds.columns if column not in ("head", "tail")
        ]
        spans = bounds.selectExpr(
            "*",
            "head.edge_no + 1 AS first_no",
            "greatest(tail.edge_no - head.edge_no, 0) AS span",
        )
        if self.measures.fits_broadcast:
            tracks = spans.join(
                self.measures.lookup.select("route_id", "track"), "route_id"
            )
            sliced = tracks.selectExpr(
                "*", "slice(track, first_no + 1, span) AS vertices"
            )
        else:
            sliced = self._with_vertices_of_chunks(checkpoint(spans))
        # Avoid a duplicate point when an endpoint coincides with a vertex.
        offset = "int(get(vertices, 0) <=> head.at)"
        num_vertices = (
            f"greatest(span - {offset} - int(get(vertices, span - 1) <=> tail.at), 0)"
        )
        line = f"concat(array(head.at), slice(vertices, {offset} + 1, {num_vertices}), array(tail.at))"
        return sliced.selectExpr(*other_cols, f"{line} AS {output_col}")

    def _with_vertices_of_chunks(self, spans: DataFrame) -> DataFrame:
        """Add ``vertices`` via a range join: ``span`` route vertices starting at ``first_no``."""
        size = _VERTICES_PER_CHUNK
        chunk_starts = f"sequence(first_no - first_no % {size}, first_no + greatest(span - 1, 0), {size})"
        exploded = spans.selectExpr(
            "struct(*) AS row", "*", f"explode({chunk_starts}) AS chunk_start"
        )
        keyed = exploded.selectExpr(
            "row",
            "struct(route_id, chunk_start) AS chunk",
            "greatest(first_no - chunk_start, 0) AS low",
            "first_no + span - chunk_start AS high",
        )
        chunk_slice = "struct(chunk.chunk_start, slice(vertices, low + 1, high - low) AS vertices)"
        aggregates = aliased_exprs(
            vertices=f"flatten(sort_array(collect_set({chunk_slice})).vertices)",
            copies="count_if(chunk.chunk_start <= row.first_no)",
        )
        reassembled = (
            self._chunks.join_to(keyed, "chunk", "row").groupBy("row").agg(*aggregates)
        )
        return reassembled.selectExpr(
            "row.*", "vertices", "explode(sequence(1, copies)) AS copy_no"
        )

    @computed_once
    def _chunks(self) -> Measured:
        chunk_starts = f"explode(sequence(0, size(track) - 1, {_VERTICES_PER_CHUNK})) AS chunk_start"
        chunks = self.measures.rows.selectExpr(
            "route_id", "track", chunk_starts
        ).selectExpr(
            "struct(route_id, chunk_start) AS chunk",
            f"slice(track, chunk_start + 1, {_VERTICES_PER_CHUNK}) AS vertices",
        )
        return measured(chunks)


def with_interpolated_point(
    edges: DataFrame, offset_m: str, length_m: str, output_col: str
) -> DataFrame:
    """Add the location ``offset_m`` metres from the start of each edge.

    Edges are linear in degrees, so distance in metres is not uniform along them. The initial
    linear estimate is corrected using its actual geodesic distance from the start.
    """
    estimated = edges.selectExpr(
        "*", f"{unit_clamp(f'try_divide({offset_m}, {length_m})')} AS guess"
    )
    with_distance = estimated.selectExpr(
        "*",
        f"{between('x1', 'x2', 'guess')} AS guess_x",
        f"{between('y1', 'y2', 'guess')} AS guess_y",
    ).selectExpr("*", f"{geodesic_m('x1', 'y1', 'guess_x', 'guess_y')} AS guess_m")
    fraction = unit_clamp(f"guess + try_divide({offset_m} - guess_m, {length_m})")
    return with_distance.selectExpr("*", f"{fraction} AS share").selectExpr(
        *edges.columns,
        f"struct(edge_no, {point_on_edge('share')} AS at) AS {output_col}",
    )


def diff_routes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed ``route_id`` with its ``change``: 'added', 'edited' or 'removed'."""
    before, after = (
        routes.selectExpr("id AS route_id", f"struct(track) AS {name}")
        for routes, name in ((old, "before"), (new, "after"))
    )
    change_expr = (
        "if(before IS NULL, 'added', if(after IS NULL, 'removed', 'edited')) AS change"
    )
    changed_routes = before.join(after, "route_id", "full").filter(
        "NOT before <=> after"
    )
    return changed_routes.selectExpr("route_id", change_expr)
