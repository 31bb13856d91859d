"""Generate candidate pairs for Jaccard similarity joins from an inverted index.

An *entry* records that set ``id``, which has ``size`` elements, is in the posting list ``key``.
Its ``reach`` is an upper bound on the overlap with another set if this is the first list they
share in rarity order (the positional filter of Xiao et al., 2008). Sets in the same cluster (the
``crowd`` column) are already known to be connected and are not paired.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.execution import Measured, checkpoint, measured
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.components import connected_components

# Posting lists longer than this are searched for a cluster before candidate pairs are generated.
_LONG_LIST_THRESHOLD = 16

# Posting lists are salted across tasks, with about this many entries per salt (``lane``).
_ENTRIES_PER_SALT = 512

_EXAMINED_MARGIN = 0.15


class JaccardThreshold:
    """A minimum Jaccard similarity, checked with integer arithmetic so boundary cases are exact."""

    def __init__(self, value: float):
        if not 0 < value <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1.")
        self.value = value
        self.part, self.whole = (
            Fraction(value).limit_denominator(10**6).as_integer_ratio()
        )

    def met(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether two sets with this overlap meet the threshold."""
        return f"{self.whole + self.part}L * ({overlap}) >= {self.part}L * ({size} + {other_size})"

    def possible(self, overlap: str, size: str) -> str:
        """Return a SQL predicate for whether a set with this overlap could match any other set."""
        return f"{self.whole}L * ({overlap}) >= {self.part}L * {size}"

    def least_shared(self, size: int) -> int:
        return -(-size * self.part // self.whole)

    @property
    def examined_share(self) -> float:
        """Fraction of elements to examine to rule out most sets as having too many unique ones."""
        return min(1 - self.value + _EXAMINED_MARGIN, 1)

    @property
    def highest_examined(self) -> int:
        """Upper bound of the signed 64-bit hash range covered by ``examined_share``."""
        return min(int(self.examined_share * 2**64), 2**64 - 1) - 2**63


def with_class_id(sets: DataFrame) -> DataFrame:
    """Add ``class_id``, the lowest ``id`` with the same ``digest``. Null digests never match."""
    classes = sets.filter("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
    duplicates = classes.agg(
        *aliased_exprs(first_id="min(id)", copies="count(*)")
    ).filter("copies > 1")
    return (
        measured(duplicates.drop("copies"))
        .join_to(sets, "digest", "id", "left")
        .selectExpr(
            "* EXCEPT (digest, first_id)", "if(first_id < id, first_id, id) AS class_id"
        )
    )


def with_component_label(
    df: DataFrame,
    node_column: str,
    links: DataFrame,
    label_column: str,
    sql_only: bool = False,
) -> DataFrame:
    """Add the lowest node in each row's connected component. ``node_column`` may be skewed."""
    components = measured(
        connected_components(links, sql_only).toDF(node_column, label_column)
    )
    labelled = components.join_to(df, node_column, "id", "left")
    return labelled.withColumn(label_column, F.coalesce(label_column, node_column))


def prune_entries(entries: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Keep entries whose posting list can yield a pair, as input for ``join_candidate_pairs``.

    Every pair includes a set outside the list's largest cluster, and a set whose ``reach`` meets
    the threshold against a set of the same size. The smaller of these two groups is the probe side
    of the join, flagged by ``scans``. ``partners`` is the number of entries that an entry will be
    compared with, out of the list's ``length``.
    """
    flagged = entries.selectExpr(
        "*", f"{threshold.met('reach', 'size', 'size')} AS is_close"
    )
    cluster_stats = flagged.groupBy("key", "crowd").agg(
        *aliased_exprs(n="count(*)", close="count_if(is_close)")
    )
    list_stats = cluster_stats.groupBy("key").agg(
        *aliased_exprs(length="sum(n)", outside="sum(n) - max(n)", close="sum(close)"),
        *aliased_exprs(largest="max(struct(n, crowd)).crowd"),
    )
    pruned = measured(list_stats.filter("outside > 0 AND close > 0")).join_to(
        flagged, "key", "id"
    )
    return pruned.selectExpr(
        *entries.columns,
        "if(outside <= close, crowd != largest, is_close) AS scans",
        "if(scans, length - 1, least(outside, close)) AS partners",
        "length",
    )


def join_candidate_pairs(
    pruned_entries: DataFrame, threshold: JaccardThreshold, condition: str = "true"
) -> DataFrame:
    """Self-join entries into candidate pairs (``one``, ``other``), once per shared posting list."""
    entry = F.struct(*pruned_entries.drop("key", "partners", "length").columns)
    pruned_entries = pruned_entries.selectExpr(
        "*", f"ceil(length / {_ENTRIES_PER_SALT}) AS lanes"
    )
    probe_side = pruned_entries.filter("scans").select(
        "key", F.expr("explode(sequence(0L, lanes - 1)) AS lane"), entry.alias("one")
    )
    index_side = pruned_entries.select(
        "key", F.expr("pmod(xxhash64(id), lanes) AS lane"), entry.alias("other")
    )
    return (
        probe_side.join(index_side.hint("merge"), ["key", "lane"])
        .filter("one.crowd != other.crowd AND (one.id < other.id OR NOT other.scans)")
        .filter(_may_meet_threshold(threshold))
        .filter(condition)
        .select(*pair_id_columns(), "one", "other")
    )


def pair_id_columns() -> list:
    return aliased_exprs(
        id="least(one.id, other.id)", other_id="greatest(one.id, other.id)"
    )


def with_both_sets(pairs: DataFrame, sets: Measured) -> DataFrame:
    """Look up each pair's ``id`` and ``other_id`` in ``sets``, as structs ``one`` and ``other``."""
    set_struct = F.struct(*sets.rows.columns)
    with_first = sets.join_to(
        checkpoint(pairs.select("id", "other_id")), "id", "other_id"
    )
    rekeyed = with_first.select(F.col("other_id").alias("id"), set_struct.alias("one"))
    return sets.join_to(rekeyed, "id", "one.id").select(
        "one", set_struct.alias("other")
    )


def spanning_links(
    entries: DataFrame,
    threshold: JaccardThreshold,
    verify_pairs: Callable[[DataFrame], DataFrame],
    link_clusters: Callable[[DataFrame], DataFrame],
    sql_only: bool = False,
) -> DataFrame:
    """Return a subset of links that gives the same connected components as the full set.

    Thousands of near-duplicates produce millions of links. To avoid this, ``verify_pairs`` first
    compares the sets in a long posting list with only its representative, the set with the lowest
    ``rarity``. ``link_clusters`` then receives the entries labelled with the resulting clusters and
    finds the remaining links between them.
    """
    entry = F.struct("rarity", "id", "size", "reach")
    list_stats = entries.groupBy("key").agg(
        F.min(entry).alias("one"), *aliased_exprs(length="count(*)")
    )
    representatives = measured(
        list_stats.filter(f"length > {_LONG_LIST_THRESHOLD}").drop("length")
    )
    pairs = representatives.join_to(
        entries.select("key", entry.alias("other")), "key", "other.id"
    )
    candidates = (
        pairs.filter("one.id != other.id")
        .filter(_may_meet_threshold(threshold))
        .select(*pair_id_columns())
    )
    star_links = checkpoint(
        verify_pairs(candidates.distinct()).select("id", "other_id")
    )
    clustered = with_component_label(
        entries.drop("rarity"), "id", star_links, "crowd", sql_only
    )
    return star_links.union(link_clusters(clustered).select("id", "other_id"))


def _may_meet_threshold(threshold: JaccardThreshold) -> str:
    return threshold.met("least(one.reach, other.reach)", "one.size", "other.size")
