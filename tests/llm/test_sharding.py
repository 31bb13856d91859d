"""Tests for shard balance, data movement after layout changes, and slot assignment."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.checks import assert_table, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    TEXT_SCHEMA,
    create_test_df,
    spark_hash,
)
from waymeter.llm import sharding
from waymeter.llm.sharding import Shard, build_uniform_layout, get_shard_placement

NUM_KEYS = 20_000

UNEVEN_LAYOUT = [
    Shard(0, "east", "a", 1),
    Shard(1, "east", "a", 3),
    Shard(2, "east", "b", 2),
    Shard(3, "west", "a", 1),
    Shard(4, "west", "b", 2),
    Shard(5, "west", "b", 4, is_open=False),
    Shard(6, "north", "a", 1),
]


def reference_placement(key, layout):
    """Rank shards by hierarchical rendezvous hashing and return the placement of the first open one."""
    key_hash = spark_hash(bytes(4), None if key is None else str(key))

    def score_shards(shards, path):
        if len(path) == 3:
            return [(0.0, shards[0].is_open, path)]
        children, scores = defaultdict(list), []
        for shard in shards:
            children[(shard.region, shard.rack, shard.number)[: len(path) + 1]].append(
                shard
            )
        for child, members in children.items():
            uniform = (
                (spark_hash(key_hash, "/".join(map(str, child))) % 2**64 >> 12) + 0.5
            ) / 2**52
            child_score = -math.log(uniform) / sum(shard.weight for shard in members)
            subtree_scores = score_shards(members, child)
            scores += [
                (child_score + score - min(subtree_scores)[0], *rest)
                for score, *rest in subtree_scores
            ]
        return scores

    return next(
        placement
        for _, is_open, placement in sorted(score_shards(layout, ()))
        if is_open
    )


def assert_in_proportion(shards, weights):
    counts = Counter(shards)
    assert set(counts) == set(weights)
    for shard_number, weight in weights.items():
        expected = NUM_KEYS * weight / sum(weights.values())
        assert abs(counts[shard_number] - expected) < 4 * expected**0.5


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_keeps_balance_and_moves_rows_only_to_new_shard(spark):
    shard_counts = range(1, 11)
    columns = (
        get_shard_placement(F.col("id"), build_uniform_layout(n))["shard"].alias(str(n))
        for n in shard_counts
    )
    shards = spark.range(NUM_KEYS).select(*columns).toArrow().to_pydict()
    for old_count, new_count in pairwise(shard_counts):
        assert_in_proportion(shards[str(new_count)], dict.fromkeys(range(new_count), 1))
        assert all(
            new in (old, old_count)
            for old, new in zip(shards[str(old_count)], shards[str(new_count)])
        )


@pytest.mark.parametrize("layout", [UNEVEN_LAYOUT, build_uniform_layout(9)])
def test_placements_match_reference(spark, layout):
    keys = [None, *range(-500, 500)]
    df = create_test_df(spark, "doc_id bigint", zip(keys))
    placements = df.select(get_shard_placement(F.col("doc_id"), layout)).collect()
    assert [tuple(placement) for (placement,) in placements] == [
        reference_placement(key, layout) for key in keys
    ]


def test_distribution_follows_open_shard_weights(spark):
    rows = rows_of(
        spark.range(NUM_KEYS).select(
            get_shard_placement(F.col("id"), UNEVEN_LAYOUT).alias("place")
        )
    )
    weights = {shard.number: shard.weight for shard in UNEVEN_LAYOUT if shard.is_open}
    assert_in_proportion([row["place"]["shard"] for row in rows], weights)
    valid_placements = {
        (shard.region, shard.rack, shard.number) for shard in UNEVEN_LAYOUT
    }
    assert {tuple(row["place"].values()) for row in rows} <= valid_placements


def test_increasing_weight_moves_rows_only_into_shard_or_its_ancestors(spark):
    reweighted_layout = [replace(UNEVEN_LAYOUT[0], weight=3), *UNEVEN_LAYOUT[1:]]
    moves = rows_of(
        sharding.find_moved_rows(
            spark.range(NUM_KEYS), UNEVEN_LAYOUT, reweighted_layout, "id"
        )
    )
    assert 0 < len(moves) < NUM_KEYS / 3
    for move in moves:
        levels = zip(
            move["old_place"].values(), move["new_place"].values(), ("east", "a", 0)
        )
        assert next(new == reweighted for old, new, reweighted in levels if old != new)


def test_edge_case_rows_are_assigned_slots_and_written(spark, folder):
    input_rows = [(None, "no id"), (None, None), (1, "x" * 500_000), *[(2, "")] * 40]
    input_rows += [(n, "text") for n in range(3, 60)]
    assigned_df = sharding.assign_shards(
        create_test_df(spark, f"{TEXT_SCHEMA}, slot string", input_rows),
        build_uniform_layout(3),
    )
    sharding.write_shards(assigned_df, folder, rows_per_file=10)
    rows = rows_of(spark.read.parquet(folder))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(dict(input_rows))
    assert all(row[column] == "extra" for row in rows for column in CONFLICTING_COLUMNS)
    assert_contiguous_slots(rows)


def test_empty_input(spark):
    assert (
        rows_of(
            sharding.assign_shards(
                create_test_df(spark, TEXT_SCHEMA, []), build_uniform_layout(2)
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "layout", [[], [UNEVEN_LAYOUT[5]], [UNEVEN_LAYOUT[0]] * 2, [Shard(0, "r", "k", 0)]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        get_shard_placement(F.col("id"), layout)


def test_null_and_empty_text_have_same_size_and_checksum(spark, tmp_path):
    create_test_df(spark, TEXT_SCHEMA, [(1, None), (2, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = dict.fromkeys([1, 2], {"size": 1, "text_crc32": 0})
    assert_table(sharding.document_shards(spark, str(tmp_path)), "doc_id", expected)


def test_document_shards_on_sample_data(spark, data_dir):
    rows = rows_of(sharding.document_shards(spark, str(data_dir / "sf0.001")))
    documents = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    contents = {row["doc_id"]: row["text"].encode() for row in documents}
    expected = {
        doc_id: {"size": len(data) + 1, "text_crc32": zlib.crc32(data)}
        for doc_id, data in contents.items()
    }
    assert_table(rows, "doc_id", expected)
    assert {row["shard"] for row in rows} == set(range(8))
    assert all(row["grown_shard"] in (row["shard"], 8) for row in rows)
    assert_contiguous_slots(rows)
