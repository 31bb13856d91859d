"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008) implemented in pure Spark SQL.

A spot signature consists of a common word (the anchor) and the chain of content words after it.
Anchors are frequent in prose and rare in menus, lists and advertisements, so a document's
signature set captures its main text and ignores boilerplate.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import (
    checkpoint,
    with_pushdown_barrier,
    measured,
    scratch_table,
)
from waymeter.functions.sql import aliased_exprs
from waymeter.llm.frames import (
    bind,
    quoted_col,
    deduplicate_by_id,
    read_table,
    text_or_empty,
    expand_struct,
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

# Articles and auxiliary verbs of English, German, French and Spanish.
ANCHOR_WORDS = frozenset("""
    a an the this that is are was were be been has have had can will would do does did
    der die das den dem des ein eine ist sind war wird hat
    le la les un une du est sont était ont
    el los las una del es son fue ha
    """.split())

# Other function words of the same languages. Like anchors, they are skipped when building chains.
STOP_WORDS = frozenset("""
    and as at but by for from in it not of on or to with
    als auf für im mit nicht sich und von zu
    au avec dans de en et par pas pour que qui sur
    al con lo no para por se su y
    """.split())

# Bitmap sketch size in 64-bit words; each signature flips one bit. The Hamming distance between two
# sketches is a lower bound on the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
_SKETCH_WORDS = 8


@dataclass(frozen=True)
class SpotSigs:
    """Signature scheme taking every ``distance``-th content word after an anchor, up to ``chain``."""

    anchors: frozenset[str] = ANCHOR_WORDS
    skipped: frozenset[str] = STOP_WORDS
    distance: int = 1
    chain: int = 3

    def __post_init__(self):
        if not self.anchors or self.distance < 1 or self.chain < 1:
            raise ValueError(
                "SpotSigs needs anchors, and a distance and a chain of at least 1."
            )

    def signatures(self, text: Column) -> Column:
        """Return the sorted 64-bit hashes of a text's distinct signatures.

        Words are case-insensitive runs of letters and digits. Chains near the end may be truncated.
        If a text has no chains (e.g. its language has no configured anchors), every word is treated
        as both an anchor and a content word. A text without words is hashed as a whole, so the
        result is never empty.
        """
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)

        def build_signatures(words: Column) -> Column:
            return F.coalesce(
                bind(
                    self._spots(words),
                    lambda hashes: F.when(F.size(hashes) > 0, hashes),
                ),
                F.when(F.size(words) > 0, self._spots_everywhere(words)),
                F.array(F.xxhash64(text)),
            )

        return F.sort_array(F.array_distinct(bind(words, build_signatures)))

    def _spots(self, words: Column) -> Column:
        stop_words = sorted(self.anchors | self.skipped)
        content_words = F.filter(words, lambda word: ~word.isin(stop_words))
        positions = F.array_compact(
            F.transform(words, lambda w, i: F.when(w.isin(stop_words), i))
        )

        def hash_chain(
            content_words: Column, position: Column, stop_words_before: Column
        ) -> Column:
            # Subtracting the preceding stop words gives the chain's start index in content_words.
            offsets = range(
                self.distance - 1, self.distance * self.chain, self.distance
            )
            chain = [
                F.get(content_words, position - stop_words_before + offset)
                for offset in offsets
            ]
            has_signature = (
                words[position].isin(sorted(self.anchors)) & chain[0].isNotNull()
            )
            return F.when(has_signature, F.xxhash64(words[position], *chain))

        hashes = bind(
            content_words,
            lambda arr: F.transform(positions, lambda pos, i: hash_chain(arr, pos, i)),
        )
        return F.array_compact(hashes)

    def _spots_everywhere(self, words: Column) -> Column:
        offsets = range(0, self.distance * self.chain + 1, self.distance)
        return F.transform(
            words, lambda _, i: F.xxhash64(*(F.get(words, i + j) for j in offsets))
        )


def fingerprint_texts(
    df: DataFrame,
    text_column: str = "text",
    scheme: SpotSigs = SpotSigs(),
    prefix: str = "",
) -> DataFrame:
    """Add a ``signatures`` column for each full text, and its string form ``fingerprint``.

    ``prefix`` is prepended to both column names, and existing columns with those names are
    overwritten. Null text is treated as an empty string and still gets a fingerprint. Identical
    texts have identical fingerprints, duplicate rows are kept, and empty input yields empty output.
    """

    def build_struct(signatures: Column) -> Column:
        fingerprint = F.array_join(F.transform(signatures, lambda sig: F.hex(sig)), " ")
        return F.struct(
            signatures.alias(f"{prefix}signatures"),
            fingerprint.alias(f"{prefix}fingerprint"),
        )

    return expand_struct(
        df, bind(scheme.signatures(text_or_empty(text_column)), build_struct)
    )


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is skipped when the set sizes alone rule out reaching the threshold.
    """
    sizes = F.size(left), F.size(right)
    similarity = bind(
        F.size(F.array_intersect(left, right)), lambda n: n / (sum(sizes) - n)
    )
    thresholded = bind(
        similarity, lambda value: F.when(value >= threshold, value).otherwise(0.0)
    )
    return F.when(
        F.least(*sizes) / F.greatest(*sizes) >= threshold, thresholded
    ).otherwise(0.0)


def length_bucket(size: Column, threshold: float) -> Column:
    """Bucket sets by size so that similar sets fall in the same or adjacent buckets."""
    return F.floor(F.ln(size) / (1e-6 - math.log(threshold)))


def match_fingerprints(
    fingerprints_df: DataFrame, threshold: float = 0.75, id_column: str = "doc_id"
) -> DataFrame:
    """Cluster the output of ``fingerprint_texts`` by Jaccard similarity of at least ``threshold``.

    Returns each integer ``id`` with its ``class_id`` (the lowest id with the same fingerprint) and
    ``component_id`` (the lowest id in its connected component). There are no false negatives: sets
    are joined on their rarest signatures within their length bucket and the one below, and pairs
    are pruned only when the length, position or sketch filter rules them out.

    Rows are deduplicated by id, keeping the greatest fingerprint. A row with a null id is never
    matched and is null in all three columns. Empty input yields empty output.
    """
    jaccard = JaccardThreshold(threshold)
    signatures_df = fingerprints_df.select(
        quoted_col(id_column).cast("bigint").alias("id"),
        "signatures",
        F.size("signatures").alias("size"),
        F.md5("fingerprint").alias("digest"),
    )
    signatures_df = deduplicate_by_id(scratch_table(signatures_df), "id", "signatures")
    members_df = checkpoint(with_class_id(signatures_df.drop("signatures")))
    candidates = measured(
        _find_candidate_classes(
            signatures_df, members_df.filter("id = class_id"), jaccard
        )
    )
    candidate_sets = measured(
        signatures_df.drop("digest").join(candidates.lookup, "id", "semi"),
        scratch_table,
    )

    def verify_pairs(pairs_df: DataFrame) -> DataFrame:
        score = jaccard_similarity(
            F.col("one.signatures"), F.col("other.signatures"), threshold
        )
        scored_df = with_both_sets(pairs_df, candidate_sets).select(
            *aliased_exprs(id="one.id", other_id="other.id"), score.alias("value")
        )
        return with_pushdown_barrier(scored_df, "likeness", "value").filter(
            "likeness > 0"
        )

    def match_hot_keys(hot_entries_df: DataFrame) -> DataFrame:
        bit_diffs = (
            f"bit_count(one.sketch[{i}] ^ other.sketch[{i}])"
            for i in range(_SKETCH_WORDS)
        )
        max_overlap = f"(one.size + other.size - {' - '.join(bit_diffs)}) DIV 2"
        pruned_df = checkpoint(prune_entries(hot_entries_df, jaccard))
        pairs_df = join_candidate_pairs(
            pruned_df, jaccard, jaccard.met(max_overlap, "one.size", "other.size")
        )
        return verify_pairs(pairs_df.select("id", "other_id").distinct())

    entries_df = checkpoint(_entries(candidate_sets.rows, jaccard))
    edges_df = spanning_links(
        entries_df, jaccard, verify_pairs, match_hot_keys, sql_only=True
    )
    labelled_df = with_component_label(
        members_df, "class_id", edges_df, "component_id", sql_only=True
    )
    return labelled_df.select("id", "class_id", "component_id")


def fingerprint_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents whose spot signatures are at least 75% similar."""
    fingerprints_df = fingerprint_texts(read_table(spark, source, "documents"))
    return match_fingerprints(fingerprints_df).withColumnRenamed("id", "doc_id")


def _find_candidate_classes(
    sets_df: DataFrame, classes_df: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the ``id`` of each class that could still match, given the signatures unique to it."""
    max_hash = threshold.highest_examined
    postings_df = sets_df.selectExpr(
        "id", f"explode(filter(signatures, s -> s <= {max_hash}L)) AS signature"
    )
    doc_freq_df = postings_df.groupBy("signature").agg(
        *aliased_exprs(id="min(id)", holders="count(*)")
    )
    unique_counts_df = (
        doc_freq_df.filter("holders = 1")
        .groupBy("id")
        .agg(*aliased_exprs(private="count(*)"))
    )
    can_match = threshold.possible("size - nvl(private, 0)", "size")
    return (
        classes_df.join(unique_counts_df, "id", "left").filter(can_match).select("id")
    )


def _entries(sets_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build inverted index entries from each set's rarest signatures (prefix filtering).

    The sketch is joined last, when the entries are already partitioned by set id.
    """
    bit_mask = f"if(pmod(shiftright(s, 6), {_SKETCH_WORDS}) = word, shiftleft(1L, int(s & 63)), 0L)"
    sketch_expr = f"""transform(sequence(0, {_SKETCH_WORDS - 1}),
        word -> aggregate(signatures, 0L, (bits, s) -> bits ^ {bit_mask})) AS sketch"""
    postings_df = sets_df.selectExpr("id", "size", "explode(signatures) AS signature")
    doc_freq_df = (
        postings_df.groupBy("signature")
        .agg(*aliased_exprs(holders="count(*)"))
        .filter("holders > 1")
    )
    ranked_df = measured(doc_freq_df).join_to(postings_df, "signature", "id")
    ranked_df = ranked_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY id ORDER BY holders DESC, signature) AS reach",
        "1 - sum(1 - 1 / holders) OVER (PARTITION BY id) / size AS rarity",
    )
    bucket = length_bucket(F.col("size"), threshold.value)
    return (
        ranked_df.filter(threshold.possible("reach", "size"))
        .join(sets_df.selectExpr("id", sketch_expr).hint("merge"), "id")
        .withColumn("partition", F.explode(F.array(bucket - 1, bucket)))
        .withColumn("key", F.xxhash64("partition", "signature"))
        .select("key", "id", "size", "reach", "rarity", "sketch")
    )
