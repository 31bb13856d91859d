"""Shard rows by weighted rendezvous hashing over regions, racks and shards, using only Spark SQL.

At each level of the tree, every child draws an exponential waiting time from the hash of the key
and its own name, with its weight as the rate. The key is assigned to the child with the smallest
time (as in CRUSH: Weil et al., 2006). Draws are independent of siblings, so changing weights never
moves a key between two subtrees whose weights are unchanged.

A shard can be closed without being removed from the tree. Its subtree then uses the waiting time of
its first open shard. Because the exponential distribution is memoryless, assignment probabilities
stay exactly proportional to the weights of the open shards. Opening or closing a shard therefore
only moves keys into or out of that shard.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.llm.frames import (
    SPLIT_SCAN,
    bind,
    quoted_col,
    wrap_row,
    read_table,
    unwrap_row,
    text_or_empty,
)

_TOPOLOGY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. Rack and region weights sum all their shards, open or closed."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    is_open: bool = True


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build ``num_shards`` open shards of equal weight, padding the last region with closed ones.

    Adding a shard only moves rows into the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            n,
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            is_open=n < num_shards,
        )
        for n in range(math.ceil(num_shards / shards_per_region) * shards_per_region)
    ]


def get_shard_placement(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return a struct with the ``region``, ``rack`` and ``shard`` assigned to a key.

    Keys are hashed as strings, so their type does not matter. Null is treated like any other key.
    """
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("Shard numbers must differ.")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError("Shard weights must be positive and finite.")
    if not any(shard.is_open for shard in layout):
        raise ValueError("At least one shard must be open.")

    def descend(key_hash: Column, nodes: Column, path: list[Column]) -> Column:
        def visit_node(node: Column) -> Column:
            if len(path) < len(_TOPOLOGY_LEVELS) - 1:
                return descend(key_hash, node["children"], [*path, node["name"]])
            return F.struct(*path, node["name"])

        wait_times = F.transform(
            nodes,
            lambda node, i: F.struct(_time_to_open_shard(key_hash, node, len(path)), i),
        )
        earliest = F.array_min(wait_times).cast("struct<time:double,child:int>")
        return bind(nodes[earliest["child"]], visit_node)

    placement = bind(
        _hash_key(key, seed),
        lambda key_hash: descend(key_hash, _build_topology_tree(layout), []),
    )
    return placement.cast("struct<region:string,rack:string,shard:int>")


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``region``, ``rack`` and ``shard``, and its ``slot`` within the shard.

    Slots are contiguous, zero-based and ordered by key hash. Rows with the same key, including
    null, share a shard and get consecutive slots ordered by content hash. Other columns pass
    through unchanged, except that those with the same names as the new ones are overwritten. Empty
    input produces empty output. No single task has to process an entire shard.
    """
    with_placement = wrap_row(
        df,
        place=get_shard_placement(quoted_col(key), layout, seed),
        draw=_hash_key(quoted_col(key), seed),
    ).selectExpr("row", "place.*", "draw", "xxhash64(to_json(row)) AS tie")
    numbered = SPLIT_SCAN.with_row_number(
        with_placement, ["shard"], ["draw", "tie"], "slot"
    )
    with_slots = numbered.withColumn("slot", F.col("slot") - 1)
    return unwrap_row(with_slots, "region", "rack", "shard", "slot")


def find_moved_rows(
    df: DataFrame,
    old_layout: Sequence[Shard],
    new_layout: Sequence[Shard],
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows moved by a layout change, with their ``old_place`` and ``new_place``."""
    old, new = (
        get_shard_placement(quoted_col(key), layout, seed)
        for layout in (old_layout, new_layout)
    )
    return df.withColumns({"old_place": old, "new_place": new}).filter(
        "old_place != new_place"
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new Parquet dataset partitioned by region/rack/shard."""
    repartitioned = sharded_df.repartition("shard", F.expr(f"slot DIV {rows_per_file}"))
    writer = repartitioned.sortWithinPartitions("region", "rack", "shard", "slot").write
    writer.option("maxRecordsPerFile", rows_per_file)
    writer.partitionBy("region", "rack", "shard").parquet(output_dir)


def document_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    content = text_or_empty("text").cast("binary")
    documents = read_table(spark, source, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(documents, build_uniform_layout(shards)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        get_shard_placement(F.col("doc_id"), build_uniform_layout(shards + 1))[
            "shard"
        ].alias("grown_shard"),
        "region",
        "rack",
    )


def _hash_key(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key.cast("string"))


def _build_topology_tree(shards: Sequence[Shard], path: tuple = ()) -> Column:
    """Build a literal array of the children of the node at ``path``."""
    groups = defaultdict(list)
    for shard in shards:
        groups[getattr(shard, _TOPOLOGY_LEVELS[len(path)])].append(shard)
    nodes = []
    for name, members in sorted(groups.items()):
        fields = [
            F.lit(name).alias("name"),
            F.lit("/".join(map(str, (*path, name)))).alias("path"),
            F.lit(math.fsum(shard.weight for shard in members)).alias("weight"),
            F.lit(all(shard.is_open for shard in members)).alias("all_open"),
        ]
        if len(path) < len(_TOPOLOGY_LEVELS) - 1:
            fields.append(
                _build_topology_tree(members, (*path, name)).alias("children")
            )
        nodes.append(F.struct(*fields))
    return F.array(*nodes)


def _draw_exponential(key_hash: Column, node: Column) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(key_hash, node["path"]), 12) + 0.5
    ) / 2**52
    return -F.ln(uniform) / node["weight"]


def _time_to_open_shard(key_hash: Column, node: Column, depth: int) -> Column:
    """Return a node's exponential draw plus the delay from its first shard to its first open one."""
    if depth == len(_TOPOLOGY_LEVELS) - 1:
        delay = F.lit(math.inf)
    else:
        wait_times = F.transform(
            node["children"],
            lambda child: _time_to_open_shard(key_hash, child, depth + 1),
        )
        draws = F.transform(
            node["children"], lambda child: _draw_exponential(key_hash, child)
        )
        delay = F.array_min(wait_times) - F.array_min(draws)
    return _draw_exponential(key_hash, node) + F.when(node["all_open"], 0.0).otherwise(
        delay
    )
