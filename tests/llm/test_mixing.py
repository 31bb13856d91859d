"""Tests for source mixing: token targets against iterative reallocation, and schedule balance."""

import random
import re
from collections import Counter, defaultdict
from glob import glob
from itertools import count, cycle

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.checks import LARGE_SCALE_CONF, assert_table, configured, rows_of
from tests.llm.corpus import create_test_df, spark_hash
from waymeter.llm import mixing

TOKEN_COUNT_SCHEMA = "doc_id bigint, source string, tokens bigint"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    while weights:
        tokens_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if tokens_per_weight * weights[source] > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                tokens_per_weight * weights.pop(source), 2 * sizes[source]
            )
    return targets


def reference_mix(documents):
    """Return the default mix as one (slot, doc_id, epoch, word index in the document) tuple per word."""
    by_source, blocks = defaultdict(dict), {}
    for row in documents:
        by_source[row["source"]][row["doc_id"]] = len(
            re.findall(r"[^\x20\x09-\x0D]+", row["text"])
        )
    targets = reference_targets(
        {source: sum(sizes.values()) for source, sizes in by_source.items()}
    )
    for source, sizes in sorted(by_source.items()):
        order = sorted(
            (epoch, spark_hash(0, epoch, doc_id), doc_id)
            for doc_id in sizes
            for epoch in (0, 1)
        )
        stream = [
            (doc_id, epoch, word_index)
            for epoch, _, doc_id in order
            for word_index in range(sizes[doc_id])
        ]
        stream = stream[: int(targets[source] + 0.5)]
        blocks[source] = [
            stream[start : start + 2048] for start in range(0, len(stream), 2048)
        ]
    block_sources = [source for source in blocks for _ in blocks[source]]
    slots = []
    for step in count():
        radical_inverse = sum(
            int(bit) / 2**position for position, bit in enumerate(f"{step:b}"[::-1], 1)
        )
        if (
            index := int(radical_inverse * 2 ** (len(block_sources) - 1).bit_length())
        ) < len(block_sources):
            slots.append(blocks[block_sources[index]].pop(0))
        if len(slots) == len(block_sources):
            return [(slot, *word) for slot, block in enumerate(slots) for word in block]


def assert_standard_mix(rows, sizes):
    targets = reference_targets(sizes)
    sampled_tokens = Counter()
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_tokens[row["source"]] += row["taken"]
    assert all(
        abs(sampled_tokens[source] - target) <= 0.501
        for source, target in targets.items()
    )


def test_sample_data_meets_token_targets(spark, data_dir):
    documents = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
    rows = rows_of(mixing.mixed_word_counts(spark, str(data_dir / "sf0.001")))
    assert len(rows) == len(documents)
    assert_standard_mix(rows, sizes)


def test_slots_and_output_order_match_reference(spark, data_dir, folder):
    path = str(data_dir / "sf0.001/documents.parquet")
    documents = pq.read_table(path).to_pylist()
    mix = reference_mix(documents)
    slots_by_doc = {row["doc_id"]: [] for row in documents}
    for slot, doc_id, *_ in mix:
        slots_by_doc[doc_id].append(slot)
    expected = {
        doc_id: {"taken": len(slots)}
        | {
            "first_slot": min(slots, default=None),
            "last_slot": max(slots, default=None),
        }
        for doc_id, slots in slots_by_doc.items()
    }
    assert_table(
        mixing.mixed_word_counts(spark, str(data_dir / "sf0.001")), "doc_id", expected
    )

    documents_df = spark.read.parquet(path)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixing.materialize_mix(
            documents_df, mixing.plan_default_mix(documents_df)
        ).write.parquet(folder)
    partitions = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in sorted(glob(f"{folder}/part*"))
    ]
    assert sum(partitions, []) == [
        doc_id for _, doc_id, _, word_index in mix if word_index == 0
    ]
    assert max(map(len, partitions)) < 0.5 * sum(map(len, partitions))


def test_edge_case_rows_with_large_scale_config(spark):
    input_rows = [
        (1, "é", "word " * 20_000),
        (2, None, "a b c\vd"),
        (3, "Z", None),
        (4, "a", ""),
        (5, "a", "twice the same"),
        (5, "a", "twice the same"),
        (None, "", "no id"),
        *((10 + n, f"s{n}", "word " * 3000 * n) for n in range(5)),
    ]
    documents_df = create_test_df(
        spark, "doc_id bigint, source string, text string", input_rows
    )
    sizes = {"é": 20_000, None: 3, "Z": 0, "a": 6, "": 2} | {
        f"s{n}": 3000 * n for n in range(5)
    }
    with configured(spark, LARGE_SCALE_CONF):
        mix = mixing.plan_default_mix(documents_df)
        rows = rows_of(mix.documents)
        mixed_df = mixing.materialize_mix(documents_df, mix)
        copy_counts = Counter(row["doc_id"] for row in rows_of(mixed_df))
    assert len(rows) == len(input_rows) and mixed_df.columns == documents_df.columns
    assert_standard_mix(rows, sizes)
    assert [copy_counts[doc_id] for doc_id in (2, 3, 4, 5, None)] == [2, 0, 0, 4, 2]


def test_every_schedule_prefix_follows_source_weights(spark):
    rng = random.Random(3)
    weights = {"big": 5, "mid": 2, None: 1}
    sources = ["big"] * 6 + ["mid", "mid", None, "unweighted"]
    input_rows = [(n, sources[n % 10], rng.randrange(1, 200)) for n in range(600)]

    def collect_pieces(df):
        mix = mixing.mix_sources(
            df, F.col("tokens"), weights, max_epochs=3, block_tokens=50
        )
        return sorted(
            rows_of(mix.pieces), key=lambda row: (row["slot"], row["slot_offset"])
        )

    pieces = collect_pieces(create_test_df(spark, TOKEN_COUNT_SCHEMA, input_rows))
    assert pieces == collect_pieces(
        create_test_df(spark, TOKEN_COUNT_SCHEMA, input_rows[::-1]).repartition(5)
    )

    slots, tokens_used = defaultdict(list), Counter()
    for row in pieces:
        assert row["slot_offset"] == sum(
            piece["token_count"] for piece in slots[row["slot"]]
        )
        assert row["token_start"] == tokens_used[row["id"], row["epoch"]]
        slots[row["slot"]].append(row)
        tokens_used[row["id"], row["epoch"]] += row["token_count"]
    assert list(slots) == list(range(len(slots)))
    assert (
        sum(
            sum(piece["token_count"] for piece in slot) != 50 for slot in slots.values()
        )
        <= 3
    )
    assert (
        sum(
            n_tokens != input_rows[doc_id][2]
            for (doc_id, _), n_tokens in tokens_used.items()
        )
        <= 3
    )

    slot_counts = Counter()
    for slot_index, slot in slots.items():
        (slot_source,) = {piece["source"] for piece in slot}
        slot_counts[slot_source] += 1
        assert all(
            abs(slot_counts[source] - (slot_index + 1) * weights[source] / 8) < 5
            for source in weights
        )
    order = [
        doc_id
        for doc_id, epoch in tokens_used
        if input_rows[doc_id][1] == "big" and epoch == 0
    ]
    assert order != sorted(order)


def test_oversized_budget_is_capped_at_max_epochs(spark):
    df = create_test_df(
        spark,
        TOKEN_COUNT_SCHEMA,
        [(1, "a", 10), (2, "b", 5), (3, "b", None), (4, "b", -4)],
    )
    mix = mixing.mix_sources(df, F.col("tokens"), [1], budget=9, max_epochs=2)
    assert {row["id"]: row["taken"] for row in rows_of(mix.documents)} == {
        1: 20,
        2: 10,
        3: 0,
        4: 0,
    }


def test_empty_input(spark):
    mix = mixing.mix_sources(
        create_test_df(spark, TOKEN_COUNT_SCHEMA, []), F.col("tokens"), [1]
    )
    assert rows_of(mix.documents) == rows_of(mix.pieces) == []
