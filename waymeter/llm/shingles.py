"""Build shingle sets from texts and prune them for a similarity join.

A corpus has about one shingle per word, so shingles are shuffled as packed arrays and deduplicated
within each task before the shuffle. Shingles are represented as 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_hexdigest

from waymeter.functions.vertices import differs_from_previous
from waymeter.llm.arrays import (
    to_list_array,
    gathered,
    sizes_to_offsets,
    release_memory,
    sum_by_key,
)
from waymeter.llm.buckets import Buckets
from waymeter.llm.inverted_lists import JaccardThreshold

_SHINGLES_PER_BATCH = 2**19
_ODD_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words produces a single shingle of all its words.
    """
    tokens = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens)).view(
        np.int64
    )
    num_shingles = max(len(hashes) - shingle_size + 1, 1)
    shingles = hashes[:num_shingles].copy()
    for offset in range(1, min(shingle_size, len(hashes))):
        shingles *= _ODD_MULTIPLIER
        shingles += hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[differs_from_previous(shingles)]


def summarize_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return the ``id``, shingle set ``size`` and ``digest`` (null if empty) of each ``text``."""

    @F.arrow_udf("size bigint, digest string")
    def summarize_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = (hash_shingles(text.as_py(), shingle_size) for text in batch)
        rows = [
            (len(shingles), xxh3_128_hexdigest(shingles) if len(shingles) else None)
            for shingles in shingle_sets
        ]
        return pa.array(rows, pa.struct({"size": pa.int64(), "digest": pa.string()}))

    return texts.select("id", summarize_batch("text").alias("set")).select(
        "id", "set.*"
    )


def count_exclusive_shingles(
    texts: DataFrame,
    shingle_size: int,
    threshold: JaccardThreshold,
    total_shingles: int,
) -> DataFrame:
    """Count the shingles known to occur in no other text, as ``private`` for each ``id``.

    Only part of the hash range is examined, the same for all texts, so the count is a lower bound
    that can prove a text has no match. ``total_shingles`` is the approximate sum of all set sizes.
    """
    buckets = Buckets.holding(
        int(threshold.examined_share * total_shingles), texts.sparkSession
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shingles, doc_ids in _iter_shingle_batches(
            batches, shingle_size, threshold.highest_examined
        ):
            _, first_indices, doc_freqs = np.unique(
                shingles, return_index=True, return_counts=True
            )
            # Preserve document order so the ids form runs that compress well.
            counts = np.zeros(len(shingles), np.int8)
            counts[first_indices] = np.minimum(doc_freqs, 2)
            shingles = shingles[counts > 0]
            doc_ids = doc_ids[counts > 0]
            counts = counts[counts > 0]
            yield buckets.deal(
                shingles, shingle=shingles, owner=doc_ids, holders=counts
            )

    def count_exclusive(table: pa.Table) -> pa.Table:
        shingles, doc_ids, doc_freqs = gathered(table, "shingle", "owner", "holders")
        _, inverse, totals = sum_by_key(shingles, doc_freqs)
        doc_ids, exclusive_counts = np.unique(
            doc_ids[totals[inverse] == 1], return_counts=True
        )
        return pa.table(
            buckets.deal(_splitmix64(doc_ids), id=doc_ids, private=exclusive_counts)
        )

    def merge_counts(table: pa.Table) -> pa.Table:
        doc_ids, _, exclusive_counts = sum_by_key(*gathered(table, "id", "private"))
        return pa.table({"id": doc_ids, "private": exclusive_counts})

    partitioned = texts.mapInArrow(
        partition_shingles,
        buckets.ddl(shingle="bigint", owner="bigint", holders="tinyint"),
    )
    partial_counts = buckets.group(partitioned).applyInArrow(
        count_exclusive, buckets.ddl(id="bigint", private="bigint")
    )
    return buckets.group(partial_counts).applyInArrow(
        merge_counts, "id bigint, private bigint"
    )


def find_shared_passages(
    texts: DataFrame,
    shingle_size: int,
    threshold: JaccardThreshold,
    total_shingles: int,
) -> DataFrame:
    """Return the shared passages of each text with enough shared shingles for a possible match.

    A *passage* groups the shingles that occur in exactly the same texts. Its key is the sum of
    those texts' id hashes, and its weight is its shingle count. Each row has ``id``, the full set
    ``size``, the ``passages`` and their ``weights``, and ``rarity``, the mean reciprocal document
    frequency of its shingles.

    ``prefix`` lists the rarest passages, which contain the first two shingles shared with any
    similar set. Each entry's ``tail`` is its weight plus the weights of all more frequent passages.
    """
    buckets = Buckets.holding(total_shingles, texts.sparkSession)

    @F.arrow_udf("array<bigint>")
    def extract_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = [hash_shingles(text.as_py(), shingle_size) for text in batch]
        return to_list_array(
            np.concatenate(shingle_sets), sizes_to_offsets(list(map(len, shingle_sets)))
        )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingles, row_indices, _ = _members(block)
        id_hashes = _splitmix64(block["id"].to_numpy())[row_indices]
        shingles, _, doc_freqs, id_hashes = sum_by_key(
            shingles, np.ones(len(row_indices), np.int64), id_hashes
        )
        source_buckets = np.full(len(shingles), block["bucket"][0].as_py(), np.int32)
        columns = {
            "shingle": shingles,
            "holders": doc_freqs,
            "passage": id_hashes,
            "home": source_buckets,
        }
        return pa.table(buckets.deal(shingles, **columns))

    def merge_counts(table: pa.Table) -> pa.Table:
        shingles, doc_freqs, passage_keys, source_buckets = gathered(
            table, "shingle", "holders", "passage", "home"
        )
        _, inverse, doc_freqs, passage_keys = sum_by_key(
            shingles, doc_freqs, passage_keys
        )
        is_shared = doc_freqs[inverse] > 1
        columns = {
            "holders": doc_freqs[inverse[is_shared]],
            "passage": passage_keys[inverse[is_shared]],
        }
        return pa.table(
            buckets.deal(
                source_buckets[is_shared], shingle=shingles[is_shared], **columns
            )
        )

    def reduce_block(block: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        return _build_passage_sets(block, shingle_counts, threshold)

    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets.count)).alias("bucket")
    blocks = texts.select(
        bucket, "id", extract_shingles("text").alias("shingles")
    ).groupBy("bucket")
    count_schema = {"shingle": "bigint", "holders": "bigint", "passage": "bigint"}
    partial_counts = blocks.applyInArrow(
        count_block_shingles, buckets.ddl(**count_schema, home="int")
    )
    global_counts = buckets.group(partial_counts).applyInArrow(
        merge_counts, buckets.ddl(**count_schema)
    )
    return blocks.cogroup(buckets.group(global_counts)).applyInArrow(
        reduce_block,
        "id bigint, size bigint, rarity double, passages array<bigint>, weights array<bigint>, "
        "prefix array<struct<key:bigint,weight:bigint,tail:bigint>>",
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_size: int, max_hash: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a task's shingles up to ``max_hash`` and their document ids, batched across texts."""
    doc_ids, shingle_sets, buffer_size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
            shingles = hash_shingles(text.as_py(), shingle_size)
            doc_ids.append(doc_id)
            shingle_sets.append(shingles[shingles <= max_hash])
            if (
                buffer_size := buffer_size + len(shingle_sets[-1]) + 1
            ) >= _SHINGLES_PER_BATCH:
                yield np.concatenate(shingle_sets), np.repeat(
                    doc_ids, list(map(len, shingle_sets))
                )
                doc_ids, shingle_sets, buffer_size = [], [], 0
    if shingle_sets:
        yield np.concatenate(shingle_sets), np.repeat(
            doc_ids, list(map(len, shingle_sets))
        )


def _splitmix64(ids: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each id (Steele, Lea and Flood, 2014)."""
    bits = ids.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def _members(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's flattened shingles, their row indices, and the shingle count per row."""
    release_memory()
    shingle_sets = block["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    return (
        shingle_sets.flatten().to_numpy(),
        np.repeat(np.arange(len(sizes)), sizes),
        sizes,
    )


def _build_passage_sets(
    block: pa.Table, shingle_counts: pa.Table, threshold: JaccardThreshold
) -> pa.Table:
    shingles, row_indices, sizes = _members(block)
    shared_shingles, doc_freqs, passage_keys = gathered(
        shingle_counts, "shingle", "holders", "passage"
    )
    lookup_indices = (
        pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()
    )
    row_indices = row_indices[lookup_indices >= 0]
    lookup_indices = lookup_indices[lookup_indices >= 0]
    order = np.lexsort(
        (passage_keys[lookup_indices], doc_freqs[lookup_indices], row_indices)
    )
    row_indices = row_indices[order]
    lookup_indices = lookup_indices[order]
    starts = np.flatnonzero(
        differs_from_previous(row_indices)
        | differs_from_previous(passage_keys[lookup_indices])
    )
    weights = np.diff(starts, append=len(row_indices))
    row_indices = row_indices[starts]
    doc_freqs = doc_freqs[lookup_indices[starts]]
    passage_keys = passage_keys[lookup_indices[starts]]

    row_offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(sizes)))
    cumulative_weights = sizes_to_offsets(weights)
    suffix_weights = (
        cumulative_weights[row_offsets[row_indices + 1]] - cumulative_weights[:-1]
    )
    shared_counts = np.diff(cumulative_weights[row_offsets])
    min_overlap = threshold.least_shared(sizes)
    in_prefix = suffix_weights + 1 >= min_overlap[row_indices]
    prefix = pa.record_batch(
        {
            "key": passage_keys[in_prefix],
            "weight": weights[in_prefix],
            "tail": suffix_weights[in_prefix],
        }
    )
    columns = {
        "id": block["id"],
        "size": sizes,
        "rarity": (
            sizes
            - shared_counts
            + np.bincount(row_indices, weights / doc_freqs, len(sizes))
        )
        / sizes,
        "passages": to_list_array(passage_keys, row_offsets),
        "weights": to_list_array(weights, row_offsets),
        "prefix": to_list_array(
            prefix.to_struct_array(), sizes_to_offsets(in_prefix)[row_offsets]
        ),
    }
    return pa.table(columns).filter(shared_counts >= min_overlap)
