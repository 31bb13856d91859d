"""Blockwise similarity join for long posting lists, without materializing candidate pairs as rows.

Thousands of texts can be similar yet below the threshold, such as pages built from one template.
No filter prunes those pairs, but a task can compute all overlaps between two blocks with a single
matrix product.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waymeter.execution import Measured, checkpoint, measured
from waymeter.functions.graphs import label_components
from waymeter.functions.sql import aliased_exprs
from waymeter.llm.arrays import gathered
from waymeter.llm.frames import SPLIT_SCAN
from waymeter.llm.inverted_lists import JaccardThreshold

# Posting lists with at most this many sets are left to the pairwise join.
_SHORT_LIST_THRESHOLD = 128

# Approximate upper bounds on the number of sets and passages in a block.
_SETS_PER_BLOCK = 1024
_PASSAGES_PER_BLOCK = 2**20

_PASSAGES_PER_CHUNK = 2048


def find_dense_sets(pruned_entries: DataFrame) -> DataFrame:
    """Return the ``id`` of each set whose cluster (``crowd``) appears in a long posting list.

    Sets with the same ``anchor`` share their longest posting list and their ``scans`` flag on it.
    """
    clusters = measured(
        pruned_entries.filter(f"length > {_SHORT_LIST_THRESHOLD}")
        .select("crowd")
        .distinct()
    )
    anchor = aliased_exprs(anchor="max_by(struct(key, scans), struct(length, key))")
    return clusters.join_to(pruned_entries, "crowd", "id").groupBy("id").agg(*anchor)


def find_links_blockwise(
    dense_sets: Measured,
    pruned_entries: DataFrame,
    sets: Measured,
    threshold: JaccardThreshold,
    spanning: bool,
) -> DataFrame:
    """Return the links among ``dense_sets`` as ``id``, ``other_id`` and ``similarity``.

    Each task handles a pair of blocks and receives only the sets that share a posting list with the
    other block. With ``spanning``, it returns just enough links to preserve connectivity, with null
    similarities.
    """
    cost_expr = (
        f"greatest(size(passages), {_PASSAGES_PER_BLOCK // _SETS_PER_BLOCK}) AS cost"
    )
    costs = checkpoint(
        sets.rows.join(dense_sets.lookup, "id").selectExpr("id", "anchor", cost_expr)
    )
    offsets = SPLIT_SCAN.with_earlier(
        costs, [], ["anchor", "id"], before=("sum", "cost")
    )
    blocks = measured(
        offsets.selectExpr("id", f"nvl(before, 0) DIV {_PASSAGES_PER_BLOCK} AS block")
    )

    entries = pruned_entries.join(blocks.lookup, "id").select(
        "key", "id", "scans", "block"
    )
    blocks_by_key = entries.groupBy("key", *aliased_exprs(met="block")).agg(
        *aliased_exprs(is_scanned="bool_or(scans)")
    )
    candidates = (
        measured(blocks_by_key)
        .join_to(entries, "key", "id")
        .filter("scans OR is_scanned")
    )
    tile_assignments = checkpoint(candidates.select("id", "block", "met").distinct())
    tiles = sets.join_to(tile_assignments, "id", "met").selectExpr(
        "least(block, met) AS low",
        "greatest(block, met) AS high",
        "block",
        "id",
        "size",
        "passages",
        "weights",
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        links = _compute_tile_links(tile, threshold)
        if not spanning:
            return pa.table(links)
        (labels,) = label_components([links.rename_columns(["a", "b", "similarity"])])
        return pa.table(
            [*labels.columns, pa.nulls(len(labels), pa.float64())], links.schema.names
        )

    schema = "id bigint, other_id bigint, similarity double"
    return tiles.groupBy("low", "high").applyInArrow(link_tile, schema)


def _compute_tile_links(tile: pa.Table, threshold: JaccardThreshold) -> pa.RecordBatch:
    ids, sizes, blocks = (tile[name].to_numpy() for name in ("id", "size", "block"))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    passages, weights = gathered(tile, "passages", "weights")
    row_idx = np.repeat(
        np.arange(len(ids)), tile["passages"].combine_chunks().value_lengths()
    )
    _, inverse, counts = np.unique(passages, return_inverse=True, return_counts=True)
    col_idx = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    overlap = np.zeros((len(left), len(right)))
    for first in range(0, col_idx.max() + 1, _PASSAGES_PER_CHUNK):
        in_chunk = (col_idx >= first) & (col_idx < first + _PASSAGES_PER_CHUNK)
        weight_matrix = np.zeros((len(ids), col_idx[in_chunk].max() - first + 1))
        weight_matrix[row_idx[in_chunk], col_idx[in_chunk] - first] = weights[in_chunk]
        overlap += weight_matrix[left] @ np.sign(weight_matrix[right]).T

    union = sizes[left, None] + sizes[right] - overlap
    is_link = threshold.whole * overlap >= threshold.part * union
    rows, columns = np.nonzero(np.triu(is_link, 1) if low == high else is_link)
    first, second = np.sort([ids[left[rows]], ids[right[columns]]], axis=0)
    similarity = overlap[rows, columns] / union[rows, columns]
    return pa.record_batch({"id": first, "other_id": second, "similarity": similarity})
