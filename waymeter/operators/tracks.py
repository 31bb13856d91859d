"""Narrow transformations on track DataFrames. None of them requires a shuffle."""

from pyspark.sql import DataFrame

from waymeter.functions.lines import sub_edge_columns, edge_endpoints, is_valid_line
from waymeter.functions.noding import noded_parts
from waymeter.functions.simplify import simplify_line

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]


def get_activity_tracks(activities: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``activity_id``, ``track`` and ``extra_cols`` from activities with a valid track."""
    valid_activities = activities.filter(is_valid_line("summary_track"))
    return valid_activities.selectExpr(
        "id AS activity_id", "summary_track AS track", *extra_cols
    )


def simplify_tracks(tracks: DataFrame, tolerance_deg: float) -> DataFrame:
    """Simplify each valid ``track``. Tracks that collapse entirely become null."""
    if tolerance_deg == 0:
        return tracks
    return tracks.withColumn("track", simplify_line("track", tolerance_deg))


def node_tracks(tracks: DataFrame) -> DataFrame:
    """Replace each valid ``track`` with ``parts`` by splitting it at its self-intersections and
    deduplicating exactly retraced segments."""
    return tracks.withColumn("parts", noded_parts("track")).drop("track")


def explode_parts(noded_tracks: DataFrame) -> DataFrame:
    """Explode ``parts`` into one ``track`` per row, with a 1-based ``part_no``."""
    # With an inner explode, Catalyst would add a filter that re-evaluates the `parts` UDF.
    exploded = noded_tracks.selectExpr(
        "* EXCEPT (parts)", "posexplode_outer(parts) AS (position, track)"
    )
    return exploded.filter("position IS NOT NULL").selectExpr(
        "* EXCEPT (position)", "position + 1 AS part_no"
    )


def explode_track_edges(tracks: DataFrame, **edge_arrays: str) -> DataFrame:
    """Explode ``track`` into edges from ``x1, y1`` to ``x2, y2``, dropping zero-length edges.

    ``edge_no`` is the 0-based index of the edge's first vertex in the track. Each array in
    ``edge_arrays`` becomes a column holding its element at that index.
    """
    zipped = (
        f"arrays_zip({', '.join([edge_endpoints('track'), *edge_arrays.values()])})"
    )
    return (
        tracks.selectExpr(
            "* EXCEPT (track)", f"posexplode({zipped}) AS (edge_no, ends)"
        )
        .selectExpr(
            "* EXCEPT (ends)",
            "ends.`0`.lon AS x1",
            "ends.`0`.lat AS y1",
            "ends.`1`.lon AS x2",
            "ends.`1`.lat AS y2",
            *(f"ends.`{index}` AS {name}" for index, name in enumerate(edge_arrays, 2)),
        )
        .filter("x1 != x2 OR y1 != y2")
    )


def split_edges(edges: DataFrame, num_pieces: str) -> DataFrame:
    """Split each edge into equal parts. ``num_pieces`` is a SQL expression and is rounded up."""
    with_counts = edges.selectExpr("*", f"greatest(1L, ceil({num_pieces})) AS pieces")
    exploded = with_counts.selectExpr("*", "explode(sequence(0L, pieces - 1)) AS piece")
    endpoints = sub_edge_columns("(piece / pieces)", "((piece + 1) / pieces)")
    return exploded.selectExpr("* EXCEPT (x1, y1, x2, y2, piece, pieces)", *endpoints)
