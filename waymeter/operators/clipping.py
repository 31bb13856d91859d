"""Clipping tracks to route corridors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.functions.lines import between, line_length_m, point
from waymeter.functions.pieces import SPAN_COLUMNS, joined_spans
from waymeter.functions.sql import PRECEDING_ROWS_FRAME, double, aliased_exprs
from waymeter.operators.corridors import Corridors
from waymeter.operators.tracks import EDGE_COLUMNS, explode_track_edges
from waymeter.schemas import LINE_TYPE

# An edge with less than this fraction of its length inside a capsule only counts as touching it.
_TOUCH_TOLERANCE = "1e-11"


def clip_tracks(
    parts: DataFrame,
    corridors: Corridors,
    key: str = "activity_id",
    wanted: str = "true",
    carried: Sequence[str] = (),
    lines: bool = True,
) -> DataFrame:
    """Return one row per maximal contiguous piece of a line inside a route's corridor.

    ``parts`` holds lines without repeated vertices as ``track``, identified by ``key`` and
    ``part_no``. The result has ``key``, ``route_id``, ``piece_no`` (from 1, in track order), the
    piece's ``entry`` and ``exit`` points and, with ``lines``, its geometry as ``track`` and its
    ``length_m``. The ``carried`` columns are passed through and must depend only on ``key``.

    Every step is grouped by ``key``, so each group is limited to one track. Input that is already
    partitioned by ``key`` is not shuffled again as long as the corridors are broadcast.
    """
    group_keys = [key, *carried, "route_id"]
    spans = _clip_edges_to_capsules(
        corridors.meet(explode_track_edges(parts), wanted, key),
        corridors.radius_m,
        group_keys,
    )
    order_by = "edge_no, enters, leaves"
    part_window = f"PARTITION BY {', '.join(group_keys)}, part_no ORDER BY {order_by}"
    track_window = f"PARTITION BY {', '.join(group_keys)} ORDER BY part_no, {order_by}"
    extending_spans = spans.selectExpr(
        "*",
        f"coalesce(max(edge_no + leaves) OVER ({part_window} {PRECEDING_ROWS_FRAME}), -1D) AS reached",
    ).filter("edge_no + leaves > reached")
    is_piece_start = "edge_no + enters > reached"
    numbered_spans = extending_spans.selectExpr(
        "*",
        f"int(count_if({is_piece_start}) OVER ({track_window} ROWS UNBOUNDED PRECEDING)) AS piece_no",
    )
    if lines:
        # A piece's interior vertices are the start vertices of the edges that it continues onto.
        sorted_spans = numbered_spans.sortWithinPartitions(
            *group_keys, "part_no", *order_by.split(", ")
        ).selectExpr(
            "*",
            f"{is_piece_start} AS opens",
            "enters = 0 AND reached = edge_no AS passes",
        )
        return _merge_spans_into_lines(sorted_spans, [*group_keys, "piece_no"])

    def build_endpoint_expr(agg_func: str, fraction: str) -> str:
        lon = between("x1", "x2", fraction)
        lat = between("y1", "y2", fraction)
        return point(
            f"{agg_func}({lon}, edge_no + {fraction})",
            f"{agg_func}({lat}, edge_no + {fraction})",
        )

    return numbered_spans.groupBy(*group_keys, "piece_no").agg(
        *aliased_exprs(
            entry=build_endpoint_expr("min_by", "enters"),
            exit=build_endpoint_expr("max_by", "leaves"),
        )
    )


def _merge_spans_into_lines(spans: DataFrame, piece_keys: list[str]) -> DataFrame:
    """Merge presorted spans into lines, avoiding another sort and a collect aggregation."""
    key_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in spans.select(*piece_keys).dtypes
    )
    schema = f"{key_schema}, track {LINE_TYPE}, length_m double"
    return (
        spans.select(*piece_keys, *SPAN_COLUMNS)
        .mapInArrow(joined_spans, schema)
        .selectExpr(
            *piece_keys,
            "track[0] AS entry",
            "element_at(track, -1) AS exit",
            "track",
            f"coalesce(length_m, {line_length_m('track')}) AS length_m",
        )
    )


def _clip_edges_to_capsules(
    candidates: DataFrame, radius_m: float, group_keys: list[str]
) -> DataFrame:
    """Return each edge's spans inside capsules, as length fractions ``enters`` to ``leaves``.

    A capsule is convex, so an edge's line intersects it in one span: the hull of the line's spans
    in the two discs and in the rectangle, each of which is null if there is no intersection.
    """
    radius = double(radius_m)
    # Replace zero with an epsilon so that axis-parallel edges can use the general formula.
    edges_with_deltas = candidates.selectExpr(
        "*",
        "if(along2 = along1, 1e-30, along2 - along1) AS d_along",
        "if(across2 = across1, 1e-30, across2 - across1) AS d_across",
    )
    squared_length = "(d_along * d_along + d_across * d_across)"

    def build_disc_span_exprs(prefix: str, along: str) -> list[str]:
        cross_product = f"({along} * d_across - across1 * d_along)"
        sqrt_discriminant = f"sqrt({radius} * {radius} * {squared_length} - {cross_product} * {cross_product})"
        return [
            f"-({along} * d_along + across1 * d_across) / {squared_length} AS {prefix}_middle",
            f"nanvl({sqrt_discriminant} / {squared_length}, NULL) AS {prefix}_half",
        ]

    end_crossings = "-along1 / d_along, (axis_m - along1) / d_along"
    side_crossings = (
        f"(-{radius} - across1) / d_across, ({radius} - across1) / d_across"
    )
    intersections = edges_with_deltas.selectExpr(
        "*",
        *build_disc_span_exprs("head", "along1"),
        *build_disc_span_exprs("tail", "(along1 - axis_m)"),
        f"greatest(least({end_crossings}), least({side_crossings})) AS box_in",
        f"least(greatest({end_crossings}), greatest({side_crossings})) AS box_out",
    )
    spans = intersections.selectExpr(
        "*",
        """greatest(0D, least(1D, head_middle - head_half, tail_middle - tail_half,
            if(box_in <= box_out, box_in, NULL))) AS enters""",
        """least(1D, greatest(0D, head_middle + head_half, tail_middle + tail_half,
            if(box_in <= box_out, box_out, NULL))) AS leaves""",
    )
    # An edge intersects many capsules. Merge spans that share its start, midpoint or end in a hash
    # aggregate, so that the downstream sort only handles a few rows per edge.
    is_inside = f"leaves - enters > {_TOUCH_TOLERANCE}"
    shared_point_expr = f"""CASE WHEN NOT {is_inside} THEN -1D
        WHEN enters <= 0.5D AND leaves >= 0.5D THEN 0.5D
        WHEN leaves = 1 THEN 1D ELSE enters END AS shared_point"""
    return (
        spans.groupBy(*group_keys, "part_no", "edge_no", F.expr(shared_point_expr))
        .agg(
            *aliased_exprs(
                enters=f"min(if({is_inside}, enters, NULL))", leaves="max(leaves)"
            ),
            *aliased_exprs(**{name: f"max({name})" for name in EDGE_COLUMNS}),
        )
        .filter("enters IS NOT NULL")
    )
