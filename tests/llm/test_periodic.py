"""Tests for periodic run detection against a brute-force reference. All texts are synthetic."""

import random
import re
import time
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import rows_of
from tests.llm.corpus import CONFLICTING_COLUMNS, TEXT_SCHEMA, create_test_df, words
from waymeter.llm import periodic
from waymeter.llm.periodic import collapsed_documents, find_periodic_runs
from waymeter.llm.squares import Runs, TandemRepeatDetector

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_runs(symbols, min_words=1, min_repeats=3):
    """Return all periodic runs as (start, length, period) by trying every period."""
    symbols = np.unique(np.array(symbols, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(symbols) // min_repeats + 1):
        match_mask = np.r_[False, symbols[period:] == symbols[:-period], False]
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_result(text, *limits):
    runs = reference_runs(re.findall(WORD_PATTERN, text or ""), *limits)
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    word_indices = iter(range(len(text or "")))
    collapsed = text and re.sub(
        rf"[\x20\x09-\x0D]*{WORD_PATTERN}",
        lambda match: "" if next(word_indices) in dropped else match[0],
        text,
    )
    return len(re.findall(WORD_PATTERN, text or "")), runs, len(dropped), collapsed


def row_to_result(row):
    runs = [tuple(run.values()) for run in row["runs"]]
    return row["n_words"], runs, row["dropped_words"], row["collapsed_text"]


def detect_cubic_runs(symbols, batch_size, detector_cls=TandemRepeatDetector):
    detector = detector_cls(len(symbols) // 3)
    terminated = np.array([*symbols, -1], np.int32)
    batches = (
        terminated[offset : offset + batch_size]
        for offset in range(0, len(terminated), batch_size)
    )
    runs = zip(*Runs.joined(*map(detector.append, batches)))
    cubic_runs = [
        (start, end - start, period)
        for start, end, period in runs
        if end - start >= 3 * period
    ]
    return sorted(cubic_runs, key=lambda run: run[::2])


def generate_morphic_word(rules, length):
    symbols = [0]
    while len(symbols) < length:
        symbols = [new for old in symbols for new in rules[old]]
    return symbols[:length]


NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=4),
    lambda children: st.builds(
        lambda parts, repeats, offset: (sum(parts, []) * repeats)[offset:][:700],
        st.lists(children, min_size=1, max_size=3),
        st.integers(1, 9),
        st.integers(0, 3),
    ),
)


def test_all_short_binary_sequences_match_reference():
    for symbols in product((0, 1), repeat=10):
        assert detect_cubic_runs(symbols, 100) == reference_runs(symbols)


@given(NESTED_REPEATS_STRATEGY, st.sampled_from([7, 64, 1000]))
@settings(max_examples=100, deadline=None)
def test_nested_repeats_match_reference_across_batch_sizes(symbols, batch_size):
    assert detect_cubic_runs(symbols, batch_size) == reference_runs(symbols)


@pytest.mark.parametrize("period", [*range(1, 27), 47, 48, 49, 95, 96, 97, 191, 192])
def test_detects_exactly_three_repeats_at_any_offset(period):
    for unit, offset in product(
        (range(period), [0] * (period - 1) + [1]), range(0, 66, 5)
    ):
        symbols = [*range(1000, 1000 + offset), *unit, *unit, *unit]
        assert (offset, 3 * period, period) in detect_cubic_runs(symbols, 10**6)


@pytest.mark.parametrize(
    "symbols",
    [
        generate_morphic_word([[0, 1], [0]], 5000),
        generate_morphic_word([[0, 1], [1, 0]], 4096) * 3,
        ([0] * 700 + [1]) * 5,
    ],
    ids=["fibonacci", "thue-morse", "sparse"],
)
def test_adversarial_sequences_match_reference(symbols):
    assert (
        detect_cubic_runs(symbols, 10**6)
        == detect_cubic_runs(symbols, 999)
        == reference_runs(symbols)
    )


@given(NESTED_REPEATS_STRATEGY, st.sampled_from([13, 1000]))
@settings(max_examples=30, deadline=None)
def test_fingerprint_collisions_do_not_affect_results(symbols, batch_size):
    class CollidingDetector(TandemRepeatDetector):
        def _fingerprints(self, starts, width):
            return super()._fingerprints(starts, width) % 2

    assert detect_cubic_runs(symbols, batch_size, CollidingDetector) == reference_runs(
        symbols
    )


def test_tandem_repeat_is_reported_as_soon_as_it_completes():
    symbols = [*range(100, 105), *[*range(37)] * 3, 7]
    detector = TandemRepeatDetector(50)
    reports = []
    for symbol in symbols:
        finished_runs = detector.append(np.array([symbol], np.int32))
        reports.append(
            (detector.suffix_squares.period.tolist(), list(zip(*finished_runs)))
        )
    stages = [(report, len(list(group))) for report, group in groupby(reports)]
    assert stages == [(([], []), 5 + 73), (([37], []), 38), (([], [(5, 116, 37)]), 1)]


def test_long_runs_do_not_take_quadratic_time():
    start_time = time.process_time()
    expected = (0, 300_003, 100_001)
    assert expected in detect_cubic_runs(([0] * 100_000 + [1]) * 3, 2**18)
    assert detect_cubic_runs([0] * 300_000, 2**18) == [(0, 300_000, 1)]
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("limits", [(24, 3), (4, 4)])
def test_edge_case_texts_match_reference(spark, monkeypatch, limits):
    monkeypatch.setattr(periodic, "_SLICE_BYTES", 3000)
    monkeypatch.setattr(periodic, "_WORDS_PER_APPEND", 500)
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "a",
        "a " * 23,
        "a " * 24,
        "a " * 24,
        "a",
        "\tx\ny\r\n" * 12 + " z ",
    ]
    texts += [
        "A a " * 12,
        "é\xa0😀 \0 " * 15,
        " ".join(words(0, 1500) * 3 + ["z"] * 30),
        None,
    ]
    texts += [
        " ".join(rng.choices(["a", "b", "a b a"], [9, 1, 3], k=300)) for _ in range(40)
    ]
    df = create_test_df(
        spark, f"{TEXT_SCHEMA}, runs string", [(None, text, "old") for text in texts]
    )
    rows = rows_of(find_periodic_runs(df, "text", *limits))
    assert [row_to_result(row) for row in rows] == [
        reference_result(text, *limits) for text in texts
    ]
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"extra"}


def test_empty_and_all_null_input(spark):
    assert rows_of(find_periodic_runs(create_test_df(spark, TEXT_SCHEMA, []))) == []
    (row,) = rows_of(
        find_periodic_runs(create_test_df(spark, TEXT_SCHEMA, [(1, None)]))
    )
    assert row_to_result(row) == (0, [], 0, None)


def test_collapsed_sample_data_matches_reference(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    texts = [
        row["text"]
        for row in rows_of(spark.read.parquet(f"{source_dir}/documents.parquet"))
    ]
    collapsed = [row["text"] for row in rows_of(collapsed_documents(spark, source_dir))]
    assert collapsed == [reference_result(text, 24)[-1] for text in texts]
