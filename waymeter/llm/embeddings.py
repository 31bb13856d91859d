"""Detect near-duplicate embeddings by counting collisions on one-dimensional projections.

See ``projections`` for the search algorithm. A cell too large for one task is split into blocks,
and each task processes one pair of blocks, a *tile*. Vectors within half the threshold angle of a
dense region's centroid form a *cluster* (the ``crowd`` column). All pairs in a cluster are linked,
so they are counted without being compared. Links are never materialized as rows; each tile emits
a link count and the lowest connected id per vector.

Only sketches are shuffled for each hash table. A full vector is sent only to the tiles where its
sketch has enough collisions with another. Identical vectors are searched once, weighted by their
``copies``.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import Measured, checkpoint, measured
from waymeter.functions.graphs import label_components
from waymeter.functions.sql import aliased_exprs
from waymeter.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from waymeter.llm.frames import (
    limit_arrow_batch_size,
    quoted_col,
    is_finite,
    deduplicate_by_id,
    read_table,
)
from waymeter.llm.projections import (
    SKETCH_BYTES,
    Calibration,
    count_collisions,
    pairwise_cosine_similarity,
    iter_matrices_by_dimension,
)
from waymeter.operators.components import with_component

# Only this many of the largest sub-cells are searched for clusters. The rest are compared by tile.
_MAX_CLUSTER_CENTROIDS = 256
_PARTS_PER_CELL = 16

# Approximate sample size for choosing the search pivot, which affects cost but not recall.
_PIVOT_SAMPLE_SIZE = 400

_TILE_KEYS = ["cell", "low", "high"]

_NONZERO_VECTOR_FILTER = (
    "id IS NOT NULL AND (array_max(vector) > 0 OR array_min(vector) < 0)"
)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    cell_vectors: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns each integer ``id`` with its ``n_links``, the lowest id in its connected component as
    ``component_id``, and a ``kept`` flag that is true for that lowest id. A pair exactly at the
    threshold is found with probability ``recall``. Identical vectors are always linked, and pairs
    below the threshold never are.

    Vectors that are null, empty, zero or contain a null or non-finite element have no links, and
    vectors of different dimensions are never linked. Rows are deduplicated by id, keeping the
    greatest vector. Rows with a null id are kept, with no links and a null component. Empty input
    gives empty output, and other columns are not read.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1.")
    df = embeddings.select(
        quoted_col(id_column).cast("bigint").alias("id"),
        quoted_col(vector).alias("vector"),
    )
    df = deduplicate_by_id(df, "id", "vector")
    valid_vectors = df.filter(is_finite(F.col("vector"))).filter(_NONZERO_VECTOR_FILTER)
    digest_expr = "struct(xxhash64(vector), xxhash64(1, vector)) AS digest"
    digests = checkpoint(valid_vectors.selectExpr("id", digest_expr))
    classes = digests.groupBy("digest").agg(
        *aliased_exprs(class_id="min(id)", copies="count(*)")
    )
    duplicates = measured(
        measured(classes.filter("copies > 1")).join_to(digests, "digest", "id")
    )
    class_lookup = duplicates.lookup.select("id", "class_id", "copies")
    unique_vectors = valid_vectors.join(class_lookup, "id", "left").filter(
        "nvl(class_id = id, true)"
    )
    unique_vectors = unique_vectors.selectExpr(
        "id", "vector", "nvl(copies, 1) AS copies"
    )

    limit_arrow_batch_size(df.sparkSession)
    num_unique = classes.count()
    block_size = 2 * cell_vectors
    calibration = Calibration.for_recall(
        recall, threshold, num_unique / cell_vectors, seed
    )
    calibration = _calibrate_pivot(calibration, unique_vectors, num_unique)
    centroids = _compute_cluster_centroids(
        _index_vectors(unique_vectors, calibration, []), block_size
    )
    indexed = checkpoint(
        _index_vectors(unique_vectors, calibration, centroids).drop("vector")
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, _ = _candidates(tile, calibration)
        return tile.take(np.union1d(left, right))

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, calibration)

    sketches = _tiles(indexed, block_size)
    candidates = measured(
        sketches.groupBy(_TILE_KEYS).applyInArrow(filter_candidates, sketches.schema)
    )
    tiles = _with_vectors(candidates, df).groupBy(_TILE_KEYS)
    tile_links = tiles.applyInArrow(
        link_tile, "id bigint, relative bigint, n_links bigint"
    )
    links = checkpoint(tile_links.union(_link_cluster_members(indexed)))

    link_counts = links.groupBy("id").agg(*aliased_exprs(n_links="sum(n_links)"))
    components = with_component(
        link_counts, "id", links.select("id", "relative"), "component_id"
    )
    with_classes = df.join(class_lookup, "id", "left").selectExpr(
        "id", "copies", "nvl(class_id, id) AS class_id"
    )
    class_components = measured(components.withColumnRenamed("id", "class_id"))
    labelled = class_components.join_to(
        with_classes, "class_id", "id", "left"
    ).selectExpr(
        "id",
        "nvl(n_links, 0) + nvl(copies - 1, 0) AS n_links",
        "nvl(component_id, class_id) AS component_id",
    )
    return labelled.selectExpr("*", "id <=> component_id AS kept")


def duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group at a cosine similarity threshold of 0.9."""
    linked = link_embeddings(read_table(spark, source, "embeddings"))
    return linked.withColumnRenamed("id", "vec_id")


def _calibrate_pivot(
    calibration: Calibration, vectors: DataFrame, count: int
) -> Calibration:
    """Tune the search pivot on a sample of the vectors with the most common dimension."""
    sampled = vectors.filter(
        f"pmod(xxhash64(id), {count // _PIVOT_SAMPLE_SIZE + 1}) = 0"
    )
    sample_array = (
        sampled.limit(2 * _PIVOT_SAMPLE_SIZE)
        .toArrow()
        .sort_by("id")["vector"]
        .combine_chunks()
    )
    matrices = [matrix for _, matrix in iter_matrices_by_dimension(sample_array)]
    return calibration.suited_to(max(matrices, key=len)) if matrices else calibration


def _index_vectors(
    df: DataFrame, calibration: Calibration, centroids: list[np.ndarray]
) -> DataFrame:
    """Add each vector's ``cells``, ``sketch`` and ``crowd`` (index of the first close centroid)."""
    min_similarity = math.cos(math.acos(calibration.threshold) / 2) + 1e-9

    @F.arrow_udf("cells array<bigint>, sketch binary, crowd int")
    def index_batch(vectors: pa.Array) -> pa.Array:
        num_tables = np.zeros(len(vectors), np.int64)
        by_dimension = list(iter_matrices_by_dimension(vectors))
        for rows, matrix in by_dimension:
            num_tables[rows] = calibration.tables(matrix)
        cells = np.zeros(num_tables.sum(), np.int64)
        offsets = sizes_to_offsets(num_tables)
        sketches = np.zeros((len(vectors), SKETCH_BYTES), np.uint8)
        cluster_ids = np.full(len(vectors), -1, np.int32)
        for rows, matrix in by_dimension:
            centred, sketches[rows] = calibration.centred(matrix), calibration.sketches(
                matrix
            )
            for table in range(num_tables[rows].max()):
                in_table = np.flatnonzero(num_tables[rows] > table)
                cells[offsets[rows[in_table]] + table] = calibration.cells(
                    centred[in_table], table
                )
            same_dim = np.flatnonzero(
                [len(centroid) == matrix.shape[1] for centroid in centroids]
            )
            if len(same_dim):
                is_close = (
                    pairwise_cosine_similarity(
                        matrix, np.stack([centroids[i] for i in same_dim])
                    )
                    >= min_similarity
                )
                cluster_ids[rows] = np.where(
                    is_close.any(axis=1), same_dim[is_close.argmax(axis=1)], -1
                )
        bounds = np.arange(len(vectors) + 1)
        fields = {
            "cells": to_list_array(cells, offsets),
            "sketch": pack_bytes(sketches.ravel(), SKETCH_BYTES * bounds).cast(
                pa.binary()
            ),
            "crowd": pa.array(cluster_ids, mask=cluster_ids < 0),
        }
        return pa.record_batch(fields).to_struct_array()

    return df.withColumn("place", index_batch("vector")).select(*df.columns, "place.*")


def _compute_cluster_centroids(located: DataFrame, block: int) -> list[np.ndarray]:
    """Return the mean direction of each oversized sub-cell of the first hash table, largest first.

    The second hash table defines the sub-cells. It keeps a cluster together while spreading out the
    cell's other vectors.
    """
    subcell_expr = f"struct(cells[0], get(cells, 1) % {_PARTS_PER_CELL}) AS cell"
    with_subcell = located.selectExpr("id", "vector", subcell_expr)
    sizes = (
        with_subcell.groupBy("cell")
        .count()
        .filter(f"count > {2 * block // _PARTS_PER_CELL}")
    )
    largest = measured(
        sizes.orderBy(F.desc("count"), "cell").limit(_MAX_CLUSTER_CENTROIDS)
    )
    if not largest.count:
        return []
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length"
    )
    members = largest.join_to(with_subcell, "cell", "id").selectExpr("*", norm_expr)
    means = (
        members.selectExpr("count", "cell", "length", "posexplode(vector) AS (axis, x)")
        .groupBy("count", "cell", "axis")
        .agg(*aliased_exprs(mean="nvl(avg(try_divide(x, length)), 0)"))
        .groupBy("count", "cell")
        .agg(*aliased_exprs(centre="sort_array(collect_list(struct(axis, mean))).mean"))
    )
    centroid_rows = means.orderBy(F.desc("count"), "cell").take(_MAX_CLUSTER_CENTROIDS)
    return [np.array(row.centre) for row in centroid_rows if any(row.centre)]


def _link_cluster_members(located: DataFrame) -> DataFrame:
    members = located.filter("crowd IS NOT NULL").select("id", "copies", "crowd")
    clusters = measured(
        members.groupBy("crowd").agg(
            *aliased_exprs(relative="min(id)", size="sum(copies)")
        )
    )
    return clusters.join_to(members, "crowd", "id").selectExpr(
        "id", "relative", "size - copies"
    )


def _tiles(located: DataFrame, block: int) -> DataFrame:
    """Replicate each sketch to every tile (``low``, ``high``) that includes its ``block``.

    A cell's largest cluster gets dedicated blocks, numbered last and never paired with each other.
    """
    payload_cols = ["id", "copies", "crowd", "sketch"]
    entries = located.selectExpr(*payload_cols, "posexplode(cells) AS (table, number)")
    entries = entries.selectExpr(*payload_cols, "struct(table, number) AS cell")
    cluster_sizes = entries.groupBy("cell", "crowd").count()
    cell_sizes = cluster_sizes.groupBy("cell").agg(
        *aliased_exprs(
            total="sum(count)", main="max(struct(nvl2(crowd, count, 0) AS size, crowd))"
        )
    )
    oversized_cells = cell_sizes.filter(f"total > {block}").selectExpr(
        "cell",
        "main.crowd AS main",
        f"ceil(main.size / {block}) AS crowded",
        f"ceil((total - main.size) / {block}) AS loose",
    )
    with_block_counts = measured(oversized_cells).join_to(entries, "cell", "id", "left")
    with_blocks = with_block_counts.fillna({"crowded": 0, "loose": 1}).selectExpr(
        "*",
        "if(crowd = main, loose + pmod(xxhash64(id), crowded), pmod(xxhash64(id), loose)) AS block",
        "if(crowd = main, loose, loose + crowded) AS partners",
    )
    replicated = with_blocks.filter("partners > 0").selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS met"
    )
    tile_cols = aliased_exprs(low="least(block, met)", high="greatest(block, met)")
    return replicated.select("cell", *tile_cols, "block", *payload_cols)


def _with_vectors(screened: Measured, rows: DataFrame) -> DataFrame:
    return rows.join(screened.lookup, "id")


def _candidates(
    tile: pa.Table, calibration: Calibration
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate row indices of each block and a boolean mask of the pairs to verify."""
    sketches = unpack_bytes(tile["sketch"].combine_chunks())[0].reshape(
        -1, SKETCH_BYTES
    )
    cluster_ids = tile["crowd"].fill_null(-1).to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block_id) for block_id in (low, high)
    )

    pair_mask = (
        count_collisions(sketches[left], sketches[right])
        >= calibration.least_collisions
    )
    pair_mask &= (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] < 0
    )
    if low == high:
        pair_mask = np.triu(pair_mask, 1)
    row_mask = pair_mask.any(axis=1)
    col_mask = pair_mask.any(axis=0)
    return left[row_mask], right[col_mask], pair_mask[row_mask][:, col_mask]


def _link_tile(tile: pa.Table, calibration: Calibration) -> pa.Table:
    ((_, vectors),) = iter_matrices_by_dimension(tile["vector"].combine_chunks())
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right, pair_mask = _candidates(tile, calibration)
    pair_mask &= (
        pairwise_cosine_similarity(vectors[left], vectors[right])
        >= calibration.threshold
    )
    (src, dst), centred = np.nonzero(pair_mask), calibration.centred(vectors)
    src, dst = left[src], right[dst]
    # Count each pair only in the first hash table where it shares a cell.
    for table in range(tile["cell"][0]["table"].as_py()):
        if not len(src):
            break
        cells = calibration.cells(centred, table)
        is_new = cells[src] != cells[dst]
        src, dst = src[is_new], dst[is_new]

    (labels,) = label_components([pa.record_batch({"a": ids[src], "b": ids[dst]})])
    _, node_idx = np.unique(ids[np.r_[src, dst]], return_inverse=True)
    n_links = np.bincount(node_idx, copies[np.r_[dst, src]]).astype(np.int64)
    return pa.table(
        {"id": labels["node"], "relative": labels["component"], "n_links": n_links}
    )
