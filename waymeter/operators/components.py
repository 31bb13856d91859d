"""Connected components."""

from itertools import count

from pyspark.sql import DataFrame

from waymeter.execution import (
    Measured,
    checkpoint,
    measured,
    scratch_table,
    with_group_aggregates,
)
from waymeter.functions.graphs import label_components, thin_links
from waymeter.functions.sql import aliased_exprs
from waymeter.settings import GROUP_ROWS


def connected_components(edges: DataFrame, sql_only: bool = False) -> DataFrame:
    """Label each non-isolated ``node`` with the lowest node id in its ``component``.

    ``edges`` has two bigint columns. The graph is contracted iteratively: every node merges into
    the neighbour with the lowest hash, which shrinks the graph by a constant factor regardless of
    topology (Łącki, Mirrokni and Włodarczyk, 2018). Once the edge count is small enough, a single
    task labels the remainder. With ``sql_only``, contraction runs to completion and no Python runs
    on the executors.
    """
    max_local_edges = 0 if sql_only else GROUP_ROWS.read(edges.sparkSession)
    graph = measured(_deduplicate_edges(edges))
    if graph.count <= max_local_edges:
        return checkpoint(_label_in_single_partition(graph))

    labels = graph.rows.selectExpr("explode(array(a, b)) AS member").distinct()
    labels = labels.selectExpr("member", "member AS node")
    for iteration in count():
        if graph.count <= max_local_edges:
            break
        neighbours = graph.rows.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        target_exprs = aliased_exprs(
            target=f"min_by(near, xxhash64({iteration}, near))"
        )
        merge_targets = measured(
            neighbours.groupBy("node").agg(*target_exprs), scratch_table
        ).lookup
        labels = scratch_table(_remap_column(labels, "node", merge_targets))
        contracted_edges = _remap_column(
            _remap_column(graph.rows, "a", merge_targets), "b", merge_targets
        )
        graph = measured(_deduplicate_edges(contracted_edges), scratch_table)
    labels = checkpoint(
        _remap_column(labels, "node", _label_in_single_partition(graph))
    )
    labels = with_group_aggregates(labels, ["node"], component="min(member)")
    return checkpoint(labels.selectExpr("member AS node", "component"))


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of ``node_col`` as ``output_col``. Isolated nodes use their own id."""
    components = connected_components(edges)
    return _remap_column(
        df.selectExpr("*", f"{node_col} AS {output_col}"), output_col, components
    )


def build_spanning_forests(edges: DataFrame) -> DataFrame:
    """Reduce each partition to about one edge per node while preserving connectivity."""
    return edges.toDF("a", "b").mapInArrow(thin_links, "node bigint, component bigint")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    return non_loop_edges.selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b"
    ).distinct()


def _label_in_single_partition(graph: Measured) -> DataFrame:
    if not graph.count:
        return graph.rows.toDF("node", "component")
    return graph.rows.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` using a two-column ``mapping``, keeping unmapped values."""
    return df.join(mapping.toDF(column, "new_name"), column, "left").selectExpr(
        *(
            f"coalesce(new_name, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
