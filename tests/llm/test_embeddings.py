"""Test embedding linking against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.checks import assert_table, index_by_key, configured, rows_of
from tests.llm.corpus import NO_BROADCAST_CONF, components, create_test_df
from waymeter.llm import embeddings
from waymeter.llm.projections import (
    NUM_PROJECTIONS,
    Calibration,
    count_collisions,
    pairwise_cosine_similarity,
    l2_normalize,
)

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def random_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_link_embeddings(spark, vectors, **options):
    df = create_test_df(spark, EMBEDDING_SCHEMA, enumerate(vectors.tolist()))
    return index_by_key(embeddings.link_embeddings(df, **options), "id")


def test_collision_counts_separate_threshold_pairs_from_random_pairs():
    rng = np.random.default_rng(1)
    calibration = Calibration.for_recall(0.99, 0.9, cells=1)
    base = l2_normalize(rng.standard_normal((1000, 64)))
    counts = count_collisions(
        calibration.sketches(base),
        calibration.sketches(random_vectors_at_cosine(base, 0.9, rng)),
    )
    is_candidate = counts >= calibration.least_collisions
    assert (
        is_candidate.diagonal().mean() >= 0.98
        and np.triu(is_candidate, 1).mean() < 0.00002
    )
    scaled_counts = count_collisions(
        calibration.sketches(base[:9]), calibration.sketches(5 * base[:9])
    )
    assert (scaled_counts.diagonal() == NUM_PROJECTIONS).all()


@pytest.mark.parametrize("count", [0, 1, 255, 256, 300])
def test_projections_collide_within_two_quantization_levels(count):
    rng = np.random.default_rng(count)
    sketches = [
        rng.integers(0, 256, (n, NUM_PROJECTIONS // 2), np.uint8) for n in (40, count)
    ]
    queries, candidates = (
        np.hstack([packed >> 4, packed & 15]).astype(int) for packed in sketches
    )
    assert np.array_equal(
        count_collisions(*sketches),
        (abs(queries[:, None] - candidates) <= 2).sum(axis=2),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.9, 0.999])
def test_min_collision_count_meets_target_recall_across_thresholds(threshold):
    rng = np.random.default_rng(5)
    calibration = Calibration.for_recall(0.99, threshold, cells=1)
    base = l2_normalize(rng.standard_normal((3000, 128)))
    counts = count_collisions(
        calibration.sketches(base),
        calibration.sketches(random_vectors_at_cosine(base, threshold, rng)),
    )
    assert (counts.diagonal() >= calibration.least_collisions).mean() >= 0.99


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((1500, 64)))
    above = random_vectors_at_cosine(base[:1000], 0.9001, rng)
    below = random_vectors_at_cosine(base[1000:], 0.8999, rng)
    actual = run_link_embeddings(
        spark, np.vstack([base, above, below]), cell_vectors=256
    )
    assert sum(actual[1500 + n]["component_id"] == n for n in range(1000)) >= 970
    assert all(
        actual[n]["n_links"] == actual[1500 + n]["n_links"] <= 1 for n in range(1000)
    )
    assert all(actual[n]["n_links"] == 0 for n in range(1000, 1500))


def random_correlated_vectors(count, mean_cosine, rng):
    """Generate random unit vectors with a common component along the first axis."""
    vectors = math.sqrt((1 - mean_cosine) / 64) * rng.standard_normal((count, 64))
    return l2_normalize(vectors + math.sqrt(mean_cosine) * np.eye(64)[0])


def test_correlated_vectors_need_far_fewer_comparisons_than_brute_force():
    vectors = random_correlated_vectors(400_000, 0.5, np.random.default_rng(7))
    calibration = Calibration.for_recall(0.99, 0.9, len(vectors) / 1024).suited_to(
        vectors[:400]
    )
    centred = calibration.centred(vectors)
    table_counts = calibration.tables(vectors)
    num_pairs = 0
    for table in range(table_counts.max()):
        cell_sizes = np.bincount(
            calibration.cells(centred[table_counts > table], table)
        )
        num_pairs += (cell_sizes * (cell_sizes - 1)).sum()
    assert num_pairs < 0.15 * len(vectors) ** 2


def test_meets_recall_near_pivot(spark):
    rng = np.random.default_rng(8)
    base = random_correlated_vectors(3000, 0.5, rng)
    axis = np.eye(64)[[0] * 200]
    near_pivot = random_vectors_at_cosine(axis, math.cos(math.acos(0.9001) / 2), rng)
    calibration = Calibration.for_recall(0.99, 0.9, cells=400).suited_to(base[:400])
    left = calibration.centred(near_pivot)
    right = calibration.centred(2 * axis * near_pivot - near_pivot)
    same_cell = [
        calibration.cells(left, n) == calibration.cells(right, n)
        for n in range(calibration.tables(near_pivot)[0])
    ]
    assert (
        np.linalg.norm(calibration.pivot) > 0.4
        and np.any(same_cell, axis=0).mean() >= 0.97
    )

    vectors = np.vstack([base, random_vectors_at_cosine(base[:1000], 0.9001, rng)])
    actual = run_link_embeddings(spark, vectors, cell_vectors=128)
    assert sum(actual[3000 + n]["component_id"] == n for n in range(1000)) >= 970


def test_skewed_cells_count_each_link_once(spark):
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.standard_normal((2, 16)))
    cluster_specs = [(0, 150, 0.995), (0, 40, 0.93), (0, 30, 1.0), (1, 70, 0.95)]
    clusters = [
        random_vectors_at_cosine(centres[[centre] * size], cosine, rng)
        for centre, size, cosine in cluster_specs
    ]
    vectors = rng.permutation(np.vstack([*clusters, rng.standard_normal((100, 16))]))
    adjacency = (pairwise_cosine_similarity(vectors, vectors) >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = {
        n: {"n_links": adjacency[n].sum(), "component_id": label, "kept": label == n}
        for n, label in labels.items()
    }
    with configured(spark, NO_BROADCAST_CONF):
        actual = run_link_embeddings(spark, vectors, recall=1 - 1e-7, cell_vectors=25)
    assert_table(list(actual.values()), "id", expected)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = embeddings._tiles

    def spy_tiles(*args):
        tile_row_counts.append((df := original_tiles(*args)).count())
        return df

    monkeypatch.setattr(embeddings, "_tiles", spy_tiles)
    rng = np.random.default_rng(4)
    actual = run_link_embeddings(
        spark,
        random_vectors_at_cosine(l2_normalize(np.ones((5000, 32))), 0.995, rng),
        cell_vectors=50,
    )
    assert {(row["n_links"], row["component_id"]) for row in actual.values()} == {
        (4999, 0)
    }
    # Across all hash tables, only the few vectors in non-skewed cells are assigned to a tile.
    assert sum(tile_row_counts) < 500


def test_shuffles_only_candidate_vectors(spark, monkeypatch):
    shuffled_ids = set()
    original_with_vectors = embeddings._with_vectors

    def spy_with_vectors(*args):
        df = original_with_vectors(*args)
        shuffled_ids.update(row["id"] for row in rows_of(df))
        return df

    monkeypatch.setattr(embeddings, "_with_vectors", spy_with_vectors)
    rng = np.random.default_rng(6)
    base = l2_normalize(rng.standard_normal((2000, 64)))
    actual = run_link_embeddings(
        spark,
        np.vstack([base, random_vectors_at_cosine(base[:20], 0.97, rng)]),
        cell_vectors=256,
    )
    near_duplicate_ids = {*range(20), *range(2000, 2020)}
    assert {n for n, row in actual.items() if row["n_links"]} == near_duplicate_ids
    assert near_duplicate_ids <= shuffled_ids and len(shuffled_ids) < 60


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
    ]
    rows += [(21, [1e300, 2e300]), (22, [1e-300, 2e-300])]
    rows += [(23, [1.0, 2.0, 0.0]), (24, [-1.0, -2.0])]
    singletons = {
        n: {"n_links": 0, "component_id": n, "kept": True}
        for n in [*range(12), None, 23, 24]
    }
    linked = {
        n: {"n_links": 2, "component_id": 20, "kept": n == 20} for n in (20, 21, 22)
    }
    assert_table(
        embeddings.link_embeddings(create_test_df(spark, EMBEDDING_SCHEMA, rows)),
        "id",
        singletons | linked,
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors = np.array([[1.0, 0, 0, 0], [9, 3, 3, 1]])
    assert run_link_embeddings(spark, vectors, recall=0.9999)[1]["component_id"] == 0


@pytest.mark.parametrize("given", [[], [(1, None)]])
def test_preserves_row_count_without_valid_vectors(spark, given):
    assert len(
        rows_of(
            embeddings.link_embeddings(create_test_df(spark, EMBEDDING_SCHEMA, given))
        )
    ) == len(given)
