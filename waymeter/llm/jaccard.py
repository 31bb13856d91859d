"""Exact document similarity join using the Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed into one equivalence class. Those with too many
exclusive shingles (found in no other document) cannot reach the threshold and are pruned. The rest
go through a size-aware join (Deng, Tao and Li, 2018) on their rarest shingles: small sets are
joined on their two-element subsets, large sets scan inverted lists and count matches, and a cost
model picks the size boundary. Every candidate pair is then verified against the full sets. Sets
with very many candidates in an inverted list scan it in blocks rather than pairwise.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import Measured, checkpoint, with_pushdown_barrier, measured
from waymeter.functions.sql import aliased_exprs
from waymeter.llm.dense_lists import find_dense_sets, find_links_blockwise
from waymeter.llm.frames import (
    limit_arrow_batch_size,
    quoted_col,
    wrap_row,
    deduplicate_by_id,
    read_table,
    text_or_empty,
)
from waymeter.llm.inverted_lists import (
    JaccardThreshold,
    prune_entries,
    join_candidate_pairs,
    spanning_links,
    with_both_sets,
    with_class_id,
    with_component_label,
)
from waymeter.llm.shingles import (
    summarize_shingle_sets,
    count_exclusive_shingles,
    find_shared_passages,
)

# Subset cost model: assumed fraction of the sets containing a shingle that also share a second one.
_SECOND_SHINGLE_FRACTION = 0.25


class JaccardJoin:
    """Self-join of documents whose shingle sets have a similarity of at least ``threshold``.

    Each shingle has ``shingle_size`` words. IDs must be integers. Texts that are null or have no
    words produce an empty set and no links. Rows are deduplicated by ID, keeping the maximum text.
    Rows with a null ID have no links and a null class and component. The threshold is inclusive.
    Long texts are not truncated, empty input gives empty output, and other columns are not read.

    ``size_boundary`` overrides the cost model's maximum small-set size; it never affects results.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        shingle_size: int = 5,
        id_column: str = "doc_id",
        text: str = "text",
        size_boundary: int | None = None,
    ):
        if shingle_size < 1:
            raise ValueError("A shingle has at least one word.")
        limit_arrow_batch_size(documents.sparkSession)
        self._threshold = JaccardThreshold(threshold)
        self._size_boundary = size_boundary
        texts = documents.select(
            quoted_col(id_column).cast("bigint").alias("id"),
            text_or_empty(text).cast("binary").alias("text"),
        )
        texts = deduplicate_by_id(texts, "id", "text")
        self._members = checkpoint(
            with_class_id(checkpoint(summarize_shingle_sets(texts, shingle_size)))
        )
        self._sets = self._linkable_sets(texts.filter("id IS NOT NULL"), shingle_size)

    def members(self) -> DataFrame:
        """Return each document's ``id``, ``n_shingles`` and ``class_id`` (lowest ID with its set)."""
        return self._members.selectExpr("id", "size AS n_shingles", "class_id")

    def links(self) -> DataFrame:
        """Return all links between classes as ``id`` < ``other_id``, with their ``similarity``."""
        entries = self._entries().selectExpr("* EXCEPT (rarity)", "id AS crowd")
        return self._between_crowds(entries, spanning=False)

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the lowest ID in each connected component.

        Pairs already known to be connected are skipped, so unlike in ``links``, the cost of a
        large near-duplicate cluster is roughly linear in its size.
        """
        entries = self._entries()
        links = spanning_links(
            entries, self._threshold, self._verified, self._between_crowds
        )
        labelled = with_component_label(
            self.members(), "class_id", links, "component_id"
        )
        return labelled.select("id", "n_shingles", "component_id", "class_id")

    def _linkable_sets(self, texts: DataFrame, shingle_size: int) -> Measured:
        exclusive_counts = count_exclusive_shingles(
            texts, shingle_size, self._threshold, _count_shingles(self._members)
        )
        classes = self._members.filter("id = class_id AND size > 0").join(
            exclusive_counts, "id", "left"
        )
        candidates = checkpoint(
            classes.filter(self._threshold.possible("size - nvl(private, 0)", "size"))
        )
        candidate_texts = texts.join(
            measured(candidates.select("id")).lookup, "id", "semi"
        )
        return measured(
            find_shared_passages(
                candidate_texts,
                shingle_size,
                self._threshold,
                _count_shingles(candidates),
            )
        )

    def _entries(self) -> DataFrame:
        """Return the prefix entries. ``reach`` adds one as an entry may be a pair's second match."""
        entries = self._sets.rows.selectExpr("id", "size", "rarity", "inline(prefix)")
        return checkpoint(entries.selectExpr("*", "least(tail + 1, size) AS reach"))

    def _between_crowds(self, entries: DataFrame, spanning: bool = True) -> DataFrame:
        pruned = checkpoint(prune_entries(entries, self._threshold))
        dense_sets = measured(find_dense_sets(pruned))
        if not dense_sets.count:
            return self._verified(self._candidates(pruned))
        dense_links = find_links_blockwise(
            dense_sets, pruned, self._sets, self._threshold, spanning
        )
        # Links among the dense sets are already known, so treat them as one group from here on.
        group_id = F.expr(f"nvl2(anchor, {dense_sets.id_range[0]}L, crowd)")
        regrouped = pruned.join(dense_sets.lookup, "id", "left").withColumn(
            "crowd", group_id
        )
        pruned = checkpoint(
            prune_entries(regrouped.select(*entries.columns), self._threshold)
        )
        return self._verified(self._candidates(pruned)).union(dense_links)

    def _candidates(self, entries: DataFrame) -> DataFrame:
        boundary = (
            choose_size_boundary(entries)
            if self._size_boundary is None
            else self._size_boundary
        )
        return self._small_pairs(entries, boundary).union(
            self._large_pairs(entries, boundary)
        )

    def _small_pairs(self, entries: DataFrame, boundary: int) -> DataFrame:
        """Return candidate pairs of small sets that share a two-shingle subset.

        A multi-shingle passage counts as such a subset and represents all subsets starting in it.
        A single shingle also counts if the set is small enough for one match to meet the threshold.
        """
        small = entries.filter(f"size <= {boundary}")
        standalone = small.filter(
            f"weight > 1 OR {self._threshold.possible('1', 'size')}"
        )
        first_shingles = small.filter("weight = 1").selectExpr(
            "id", "key AS first", "tail AS first_tail"
        )
        paired = small.join(first_shingles.hint("merge"), "id").filter(
            "tail < first_tail"
        )
        columns = ["id", "size", "reach", "crowd"]
        subsets = standalone.select("key", *columns).union(
            paired.selectExpr("xxhash64(first, key)", *columns)
        )
        candidates = join_candidate_pairs(
            prune_entries(checkpoint(subsets), self._threshold), self._threshold
        )
        return candidates.select("id", "other_id").distinct()

    def _large_pairs(self, entries: DataFrame, boundary: int) -> DataFrame:
        """Return candidate pairs with a large set whose overlap upper bound meets the threshold.

        The bound is the matched weight plus everything that follows the last match.
        """
        eligible = entries.filter(self._threshold.possible("size", f"{boundary + 1}L"))
        matches = join_candidate_pairs(
            eligible, self._threshold, f"greatest(one.size, other.size) > {boundary}"
        )
        overlap_bounds = matches.groupBy("id", "other_id").agg(
            *aliased_exprs(
                most="sum(one.weight) + min(least(one.tail, other.tail) - one.weight)",
                sizes="max(one.size + other.size)",
            )
        )
        return overlap_bounds.filter(self._threshold.met("most", "sizes", "0")).select(
            "id", "other_id"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        overlap_udf = F.arrow_udf(_intersection_weight, "bigint")
        overlaps = with_both_sets(pairs, self._sets).select(
            *aliased_exprs(
                id="one.id", other_id="other.id", sizes="one.size + other.size"
            ),
            overlap_udf("one.passages", "one.weights", "other.passages").alias(
                "overlap"
            ),
        )
        return (
            with_pushdown_barrier(overlaps, "shared", "overlap")
            .filter(self._threshold.met("shared", "sizes", "0"))
            .selectExpr("id", "other_id", "shared / (sizes - shared) AS similarity")
        )


def choose_size_boundary(entries: DataFrame) -> int:
    """Return the set size cutoff at which subset enumeration saves the most rows over list scans.

    Costs are computed over all entries. Sizes are bucketed on a log scale with four buckets per
    power of two, so there are fewer than 256 candidate cutoffs.
    """
    set_costs = entries.groupBy("id", "size").agg(
        *aliased_exprs(
            entries="count(*)",
            scanning="sum(if(weight = 1, 1 + partners, 0))",
            per_second=f"sum(if(weight = 1, 1 + partners * {_SECOND_SHINGLE_FRACTION}D, 0))",
        )
    )
    buckets = set_costs.groupBy(F.expr("floor(4 * log2(size))")).agg(
        *aliased_exprs(
            size="max(size)", saved="sum(scanning - per_second * (entries - 1) / 2)"
        )
    )
    cumulative = buckets.selectExpr("size", "sum(saved) OVER (ORDER BY size) AS saved")
    return (
        cumulative.filter("saved >= 0")
        .selectExpr("max(struct(saved, size)).size")
        .first()[0]
        or 0
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of the ``JaccardJoin``.

    Rows are also deduplicated by ID. Rows with a null ID or no words are all kept.
    """
    components = JaccardJoin(
        documents, threshold, shingle_size, id_column, text
    ).components()
    duplicate_ids = measured(components.filter("id != component_id").select("id"))
    deduplicated = deduplicate_by_id(documents, id_column, text)
    keyed = wrap_row(deduplicated, id=quoted_col(id_column).cast("bigint"))
    return keyed.join(duplicate_ids.lookup, "id", "anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a 0.75 threshold."""
    join = JaccardJoin(read_table(spark, source, "documents"))
    return join.components().withColumnRenamed("id", "doc_id")


def _count_shingles(sets: DataFrame) -> int:
    return sets.selectExpr("nvl(sum(size), 0)").first()[0]


def _intersection_weight(
    passages: pa.Array, weights: pa.Array, others: pa.Array
) -> pa.Array:
    rows = (
        [scalar.values.to_numpy() for scalar in row]
        for row in zip(passages, weights, others)
    )
    sums = [
        weight[np.isin(left, right, assume_unique=True)].sum()
        for left, weight, right in rows
    ]
    return pa.array(sums, pa.int64())
