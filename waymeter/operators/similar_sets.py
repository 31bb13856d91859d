"""Approximate nearest-neighbour search between sets with different owners.

Uses an LSH Forest (Bawa, Condie and Ganesan, 2005): each *tree* is a sequence of MinHash values,
and sets sharing a prefix form a bucket. A query set descends until its bucket is small, then is
compared with every candidate in it. The depths reached bound the probability of missing a better
match, and trees are added until it is low enough (Aumueller et al., 2019). This gives a recall
guarantee at any data density.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.execution import Measured, checkpoint, measured, scratch_table, union_all
from waymeter.functions.minhash import minhash_prefixes
from waymeter.functions.sql import double, aliased_exprs

# A bucket counts as small for a query if it holds at most this many sets from other owners.
_MAX_SMALL_BUCKET_SIZE = 24

_INITIAL_TREES = 6
_MAX_TREES_PER_BATCH = 48
_INITIAL_LEVELS = 7

# Bucket searches per task: the minimum that justifies a separate task, and the maximum.
_SEARCHES_PER_TASK = 2000, 200_000

_SALTED_BUCKET_KEY = ["bucket", "lane"]


def find_most_similar_sets(
    sets: DataFrame, min_similarity: float, wanted: float, slack: float, miss: float
) -> DataFrame:
    """Return each ``id`` with its approximate best ``match_id`` and their Jaccard ``similarity``.

    ``sets`` has columns ``id``, ``owner`` and ``items`` (distinct values). If a match with
    similarity of at least ``wanted`` exists, one within ``slack`` of the best is found with
    probability at least ``1 - miss``. Both result columns are null below ``min_similarity``.
    """
    keyed = checkpoint(
        sets.selectExpr("*", "md5(array_join(sort_array(items), ' ')) AS digest")
    )
    # Deduplicate identical sets. Two representatives, with different owners where possible, are
    # enough to provide a match for any owner.
    member = "struct(owner, id)"
    distinct_sets = keyed.groupBy("digest").agg(
        *aliased_exprs(
            first=f"min({member})", last=f"max({member})", items="first(items)"
        )
    )
    sole_owner = "if(first.owner = last.owner, first.owner, NULL) AS owner"
    classes = measured(distinct_sets.selectExpr("first.id", sole_owner, "*"))

    search_state = classes.rows.selectExpr(
        "id",
        "if(owner IS NULL, struct(1D AS similarity, id), NULL) AS best",
        "0D AS log_miss",
    )
    target_similarity = f"greatest({double(wanted)}, best.similarity + {double(slack)})"
    is_pending = f"{target_similarity} < 1 AND log_miss > {double(math.log(miss))}"
    trees = range(_INITIAL_TREES)
    for num_levels in count(_INITIAL_LEVELS):
        if not (
            queries := measured(search_state.filter(is_pending).select("id"))
        ).count:
            break
        depths = [round(2 * 1.6**level) for level in range(num_levels)]
        batch_results = _search(classes, queries, trees, depths)
        batch_log_miss = f"aggregate(depths, 0D, (total, depth) -> total + log1p(-pow({target_similarity}, depth)))"
        search_state = scratch_table(
            search_state.join(batch_results, "id", "left")
            .selectExpr("id", "greatest(best, found) AS best", "log_miss", "depths")
            .selectExpr(
                "id", "best", f"log_miss + coalesce({batch_log_miss}, 0) AS log_miss"
            )
        )
        trees = range(
            trees.stop, trees.stop + min(3 * len(trees), _MAX_TREES_PER_BATCH)
        )

    matched = search_state.filter(f"best.similarity >= {double(min_similarity)}").join(
        classes.rows, "id"
    )
    best_matches = matched.selectExpr("digest AS own", "best.*")
    results = classes.join_to(best_matches, "id", "own").select(
        "own", "similarity", "first", "last"
    )
    return (
        measured(results.withColumnRenamed("own", "digest"))
        .join_to(keyed.drop("items"), "digest", "id", "left")
        .selectExpr(
            "id", "if(first.owner = owner, last.id, first.id) AS match_id", "similarity"
        )
    )


def _search(
    classes: Measured, asking: Measured, trees: range, depths: list[int]
) -> DataFrame:
    """Return the best match (``found``) and the bucket ``depths`` searched per query in ``asking``.

    Each set's items are shuffled to its buckets, where candidate pairs are generated and scored.
    The pairs themselves are never shuffled.
    """
    query_buckets, candidate_buckets = _find_candidate_buckets(
        _entries(classes, asking, trees, depths), asking
    )
    items = classes.lookup.select("id", "items")
    num_partitions = query_buckets.tasks(*_SEARCHES_PER_TASK)
    queries, candidates = (
        df.join(items, "id").repartition(num_partitions, *_SALTED_BUCKET_KEY)
        for df in (query_buckets.rows, candidate_buckets)
    )
    candidate_struct = "struct(id AS other, owner AS other_owner, items AS other_items)"
    candidates_by_bucket = candidates.groupBy(*_SALTED_BUCKET_KEY).agg(
        *aliased_exprs(others=f"collect_list({candidate_struct})")
    )
    best_matches = (
        _candidates(queries, candidates_by_bucket)
        .selectExpr("*", "size(array_intersect(items, other_items)) AS shared")
        .selectExpr(
            "*", "shared / (size(items) + size(other_items) - shared) AS similarity"
        )
        .groupBy("id")
        .agg(*aliased_exprs(found="max(struct(similarity, other AS id))"))
    )
    searched_depths = query_buckets.rows.groupBy("id").agg(
        *aliased_exprs(depths="collect_list(depth)")
    )
    return searched_depths.join(best_matches, "id", "left")


def _entries(
    classes: Measured, asking: Measured, trees: range, depths: list[int]
) -> DataFrame:
    """Return each set's ``bucket`` per ``tree`` and ``depth``, pruning unreachable buckets."""
    hashed = classes.rows.repartition(classes.tasks(500, 20_000), "id").select(
        "id", "owner", minhash_prefixes("items", trees, depths).alias("hashes")
    )
    tree_buckets = f"slice(hashes, tree * {len(depths)} + 1, {len(depths)}) AS buckets"
    tree_paths = hashed.selectExpr(
        "*", f"explode(sequence(0, {len(trees) - 1})) AS tree"
    ).selectExpr("id", "owner", "tree", tree_buckets)
    if 4 * asking.count < classes.count:
        query_roots = classes.rows.join(asking.lookup, "id", "semi").select(
            F.explode_outer(minhash_prefixes("items", trees, depths[:1])).alias("root")
        )
        with_root = tree_paths.selectExpr("*", "buckets[0] AS root")
        tree_paths = (
            measured(query_roots.distinct())
            .join_to(with_root, "root", "id")
            .drop("root")
        )

    depth_expr = f"array({', '.join(map(str, depths))})[level] AS depth"
    entries = (
        scratch_table(tree_paths)
        .selectExpr("*", "posexplode(buckets) AS (level, bucket)")
        .selectExpr(
            "id",
            "owner",
            "tree",
            depth_expr,
            "bucket",
            "get(buckets, level - 1) AS parent",
        )
    )
    root_entries = entries.filter("parent IS NULL")
    child_entries = entries.filter("parent IS NOT NULL")
    large_parents = (
        child_entries.groupBy("parent")
        .count()
        .filter(f"count > {_MAX_SMALL_BUCKET_SIZE}")
        .drop("count")
    )
    reachable_entries = measured(large_parents).join_to(child_entries, "parent", "id")
    return scratch_table(union_all(root_entries, reachable_entries).drop("parent"))


def _find_candidate_buckets(
    entries: DataFrame, asking: Measured
) -> tuple[Measured, DataFrame]:
    """Return the first small ``bucket`` per query and tree, and the candidates in those buckets.

    Large buckets are salted: queries are spread over the salt column ``lane``, and candidates are
    replicated to every salt value.
    """
    owner_counts = entries.groupBy("bucket", "owner").count()
    bucket_sizes = owner_counts.groupBy("bucket").agg(
        *aliased_exprs(size="sum(count)", main="max(struct(count, owner))")
    )
    large_buckets = measured(bucket_sizes.filter(f"size > {_MAX_SMALL_BUCKET_SIZE}"))
    # A large bucket dominated by one owner still counts as small for that owner's queries.
    small_buckets = scratch_table(
        large_buckets.join_to(entries, "bucket", "id", "left")
        .filter(f"size IS NULL OR size - main.count <= {_MAX_SMALL_BUCKET_SIZE}")
        .selectExpr("*", f"ceil(nvl(size, 1) / {_SEARCHES_PER_TASK[0]}) AS lanes")
    )
    query_buckets = measured(
        small_buckets.filter("size IS NULL OR owner = main.owner")
        .join(asking.lookup, "id", "semi")
        .groupBy("id", "owner", "tree")
        .agg(
            *aliased_exprs(
                depth="min(depth)", bucket="min_by(bucket, depth)", lanes="max(lanes)"
            )
        )
        .selectExpr(
            "id", "owner", "depth", "bucket", "pmod(xxhash64(id), lanes) AS lane"
        ),
        scratch_table,
    )
    probed_entries = small_buckets.join(
        query_buckets.numbers("bucket").lookup, "bucket", "semi"
    )
    candidates = probed_entries.filter("(owner = main.owner) IS NOT TRUE")
    salt_expr = "explode(sequence(0L, lanes - 1)) AS lane"
    return query_buckets, candidates.selectExpr("id", "owner", "bucket", salt_expr)


def _candidates(queries: DataFrame, candidates_by_bucket: DataFrame) -> DataFrame:
    pairs = queries.join(
        candidates_by_bucket.hint("merge"), _SALTED_BUCKET_KEY
    ).selectExpr("id", "owner", "items", "inline(others)")
    return pairs.filter("NOT owner <=> other_owner")
