"""Test the forward algorithm against brute-force enumeration, and check held-out accuracy."""

import base64
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import index_by_key, rows_of
from tests.llm.corpus import CONFLICTING_COLUMNS, TEXT_SCHEMA, create_test_df
from waymeter.llm import language
from waymeter.llm.lattice import Lattice, PieceTrie
from waymeter.llm.vocabularies import read_ranks

PIECES = [b"a", b"b", b"c", b"aa", b"ab", b"abc", b"bca", b"cccc"]
PROBABILITIES = np.array([0.2, 0.1, 0.05, 0.15, 0.2, 0.1, 0.12, 0.08])
LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"

# Synthetic training sentences.
TRAINING_ROWS = [
    (1, "the weather is fine and the children are playing in the garden", "en"),
    (2, "das Wetter ist schön und die Kinder spielen im Garten", "de"),
    (3, "погода хорошая и дети играют в саду", "ru"),
    (3, "погода хорошая и дети играют в саду", "ru"),
    (4, "今天天气很好孩子们在花园里玩", "zh"),
    (None, "unlabelled", None),
    (5, None, "null text"),
    (6, "12 + 34", "no letter"),
]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        create_test_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), iterations=2
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text("abc", max_size=10).map(str.encode), min_size=1, max_size=6))
def test_likelihoods_and_expected_counts_match_brute_force(words):
    trie = PieceTrie(PIECES)
    lattice = Lattice(trie, pa.array(words))
    frequencies = np.arange(len(words)) + 1
    likelihoods, piece_counts = [], Counter()
    for word, frequency in zip(words, frequencies):
        paths = [(path, PROBABILITIES[path].prod()) for path in segmentations(word)]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece_id in path:
                piece_counts[piece_id] += frequency * probability / likelihoods[-1]
    assert lattice.log_likelihoods(trie, PROBABILITIES) == pytest.approx(
        np.log(likelihoods)
    )
    expected = [piece_counts[piece_id] for piece_id in range(len(PIECES))]
    assert lattice.expected_counts(trie, PROBABILITIES, frequencies) == pytest.approx(
        expected
    )


def test_scores_long_word_without_truncation():
    trie, length = PieceTrie(PIECES), 64_007
    (score,) = Lattice(trie, pa.array([b"b" * length])).log_likelihoods(
        trie, np.full(8, 2e-8)
    )
    assert score == pytest.approx(length * math.log(2e-8))


def forward_backward(word, piece_ids, probabilities):
    """Compute a word's log likelihood and expected piece counts with naive forward-backward."""
    spans = (
        (i, j)
        for i in range(len(word))
        for j in range(i + 1, min(len(word), i + 99) + 1)
    )
    edges = [(i, j, piece_ids[word[i:j]]) for i, j in spans if word[i:j] in piece_ids]
    log_alpha = [0.0] + [-math.inf] * len(word)
    log_beta = [-math.inf] * len(word) + [0.0]
    for i, j, piece_id in edges:
        log_alpha[j] = np.logaddexp(
            log_alpha[j], log_alpha[i] + math.log(probabilities[piece_id])
        )
    piece_counts = np.zeros(len(piece_ids))
    for i, j, piece_id in reversed(edges):
        suffix_log_prob = math.log(probabilities[piece_id]) + log_beta[j]
        log_beta[i] = np.logaddexp(log_beta[i], suffix_log_prob)
        piece_counts[piece_id] += math.exp(
            log_alpha[i] + suffix_log_prob - log_alpha[-1]
        )
    return log_alpha[-1], piece_counts


def test_unspaced_texts_match_reference_forward_backward(model):
    # Synthetic texts: one without spaces, and two in which some piece spans every position.
    rng = random.Random(0)
    piece_ids = {piece: n for n, piece in enumerate(sorted(read_ranks(None)))}
    chinese = "".join(
        rng.choices(["今天", "天气", "很好", "我们", "在", "花园里", "，"], k=1950)
    )
    texts = [
        chinese,
        "thegardenisfine" * 300,
        "a" * 3000,
        f"Die 2 Kinder, {chinese[:99]}-schön!",
    ]
    assert len(chinese.encode()) > 10_000
    actual = language.log_likelihoods(model.trie, model.probabilities, pa.array(texts))
    for text, scores in zip(texts, actual):
        words = [
            f" {word}".encode()
            for word in re.findall("[a-z\x80-\uffff]+", text.lower())
        ]
        lattice = Lattice(model.trie, pa.array(words))
        for piece_probs, score in zip(model.probabilities[1::2], scores[1::2]):
            word_scores, piece_counts = zip(
                *(forward_backward(word, piece_ids, piece_probs) for word in words)
            )
            assert score == pytest.approx(sum(word_scores), rel=1e-11)
            actual_counts = lattice.expected_counts(
                model.trie, piece_probs, np.ones(len(words))
            )
            assert np.allclose(actual_counts, sum(piece_counts), rtol=1e-7, atol=1e-12)


def test_supports_high_cardinality_labels(spark, tmp_path):
    ranks_path = tmp_path / "bytes.tiktoken"
    ranks_path.write_text(
        "".join(f"{base64.b64encode(bytes([n])).decode()} {n}\n" for n in range(256))
    )
    df = create_test_df(
        spark, LABELLED_SCHEMA, [(n, chr(0x4E00 + n), str(n)) for n in range(1200)]
    )
    assert (
        len(
            language.fit_language_model(
                df, ranks=str(ranks_path), iterations=1
            ).languages
        )
        == 1200
    )


def test_held_out_accuracy(spark, data_dir):
    documents = pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist()
    predicted = index_by_key(
        language.predicted_languages(spark, str(data_dir / "sf0.01")), "doc_id"
    )
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert len(predicted) == len(documents)
    assert {row["doc_id"] for row in held_out} == {
        n for n in predicted if predicted[n]["held_out"]
    }
    num_correct = sum(
        predicted[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    )
    assert num_correct >= 0.98 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predicted.values())


def test_handles_edge_case_texts(spark, model):
    assert model.languages == ["de", "en", "ru", "zh"]
    cases = [
        (None, "und"),
        ("", "und"),
        ("123 … !!! 😀", "und"),
        ("THE CHILDREN ARE FINE", "en"),
        ("die Kinder spielen", "de"),
        ("die Kinder spielen", "de"),
        ("Дети в саду", "ru"),
        ("天气很好" * 50_000, "zh"),
        ("the garden " * 2000 + "die Kinder spielen im Garten " * 200_000, "de"),
    ]
    df = create_test_df(spark, "text string, lang string", cases)
    rows = rows_of(language.identify_languages(df, model))
    assert len(rows) == len(cases)
    for row in rows:
        assert row["lang_pred"] == row["lang"]
        assert row["score"] == 0 if row["lang"] == "und" else row["score"] > 0.9
        assert all(row[name] == "extra" for name in CONFLICTING_COLUMNS)


def test_unseen_languages_and_gibberish_score_low(spark, model):
    texts = ["Dzień dobry, to jest zupełnie inny język", "καλημέρα σας", "qzx kjv wpf"]
    rows = rows_of(
        language.identify_languages(
            create_test_df(spark, TEXT_SCHEMA, enumerate(texts)), model
        )
    )
    assert all(
        row["lang_pred"] in model.languages and row["score"] < 0.01 for row in rows
    )


def test_breaks_ties_alphabetically(spark):
    df = create_test_df(
        spark, LABELLED_SCHEMA, [(1, "same words", "b"), (2, "same words", "a")]
    )
    model = language.fit_language_model(df, iterations=1)
    actual = rows_of(language.identify_languages(df, model))
    assert [(row["lang_pred"], row["score"]) for row in actual] == [
        ("a", pytest.approx(0.5))
    ] * 2


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = create_test_df(spark, LABELLED_SCHEMA, [])
    model = language.fit_language_model(empty_df)
    assert rows_of(language.identify_languages(empty_df, model)) == []
    (row,) = rows_of(
        language.identify_languages(
            create_test_df(spark, TEXT_SCHEMA, [(1, "words")]), model
        )
    )
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_training_sample_is_capped_and_deduplicated(spark):
    rows = [("x", f"text {n}") for n in [*range(900), *[0] * 900]] + [("y", "rare")] * 5
    examples_df = create_test_df(spark, "label string, text string", rows)
    sample = rows_of(
        language._sample_per_language(examples_df, {"x": 900, "y": 1}, most=30)
    )
    assert Counter(
        row["language"] for row in index_by_key(sample, "text").values()
    ) == {0: 30, 1: 1}


def test_model_save_load_round_trip(spark, model, folder):
    model.save(spark, folder)
    loaded = language.LanguageModel.load(spark, folder)
    assert loaded.languages == model.languages and (loaded.priors == model.priors).all()
    assert (loaded.probabilities == model.probabilities).all()
