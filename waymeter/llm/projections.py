"""Locality-sensitive hashing (LSH) of unit vectors by collision counting on random projections.

For two vectors at distance d, the difference between their Gaussian projections is N(0, d^2). Close
vectors therefore fall within a query-centred window in most projections, and distant ones in few
(Huang et al., 2015). Because a window covers a fixed fraction of all vectors, collisions are only
counted within *cells* (hash buckets): each hash *table* partitions the space with enough random
hyperplanes to keep the expected cell size constant.

Embeddings often share a dominant direction, so hyperplanes through the origin would put most of
them in one cell. The hyperplanes instead pass through a *pivot* shifted towards the mean. A similar
pair subtends a larger angle the closer it is to the pivot, so the number of tables per vector
depends on its distance from the pivot. The pivot therefore affects only cost; the recall guarantee
holds for every pair regardless of position.

Collision counting needs only a vector's *sketch*: its projections, each quantized to 16 levels. A
sketch takes 32 bytes regardless of the vector's dimension.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa

NUM_PROJECTIONS = 64
SKETCH_BYTES = NUM_PROJECTIONS // 2

_QUANTIZATION_LEVELS = np.arange(16)

# Quantization step, in standard deviations of the projected difference of a pair at the threshold.
_STDDEVS_PER_LEVEL = 0.6

# Number of levels the collision window covers on each side of the query's level.
_WINDOW_LEVELS = 2

# Candidate pivots, as fractions of the distance from the origin to the mean.
_PIVOT_FRACTIONS = (0, 0.4, 0.6, 0.8, 0.9, 1)


@dataclass(frozen=True)
class Calibration:
    """LSH parameters: hyperplanes per table, miss rate across all tables and minimum collisions."""

    threshold: float
    cuts: int
    misses: float
    least_collisions: int
    seed: int
    pivot: np.ndarray = field(default_factory=lambda: np.zeros(0))
    _drawn: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def for_recall(
        cls, recall: float, threshold: float, cells: float, seed: int = 0
    ) -> "Calibration":
        """Calibrate for the given ``recall`` at the threshold; closer pairs have higher recall.

        The miss rate is split evenly between never sharing a cell and having too few collisions.
        """
        miss_rate = (1 - recall) / 2
        num_hyperplanes = math.ceil(math.log2(max(cells, 2)))
        # The distance to the window edge depends on the query's position within its level.
        edge_distances = (_WINDOW_LEVELS + np.linspace(0, 1, 101)) * _STDDEVS_PER_LEVEL
        collision_prob = np.mean(
            [math.erf(distance / math.sqrt(2)) for distance in edge_distances]
        )
        binomial_pmf = [
            math.comb(NUM_PROJECTIONS, n)
            * collision_prob**n
            * (1 - collision_prob) ** (NUM_PROJECTIONS - n)
            for n in range(NUM_PROJECTIONS + 1)
        ]
        return cls(
            threshold,
            num_hyperplanes,
            miss_rate,
            int(np.cumsum(binomial_pmf).searchsorted(miss_rate)),
            seed,
        )

    def suited_to(self, sample: np.ndarray) -> "Calibration":
        """Return a copy with the pivot that minimizes the estimated cost on ``sample``."""
        pivots = np.outer(_PIVOT_FRACTIONS, l2_normalize(sample).mean(axis=0))
        valid_pivots = pivots[np.linalg.norm(pivots, axis=1) < self.threshold]
        return min(
            (replace(self, pivot=pivot) for pivot in valid_pivots),
            key=lambda c: c._cost(sample),
        )

    def tables(self, vectors: np.ndarray) -> np.ndarray:
        """Return the number of tables per vector, based on its maximum pivot angle to a match.

        A pair is only compared in the tables both vectors use, and the smaller count is sufficient.
        """
        half_angle = math.acos(self.threshold) / 2
        pivot_norm = np.linalg.norm(self._pivot_for(vectors))
        global_max_angle = 2 * math.atan2(
            math.sin(half_angle), math.cos(half_angle) - pivot_norm
        )
        sine = 2 * math.sin(half_angle) / np.linalg.norm(self.centred(vectors), axis=1)
        max_angle = np.minimum(
            np.where(sine < 1, np.arcsin(sine.clip(max=1)), np.pi), global_max_angle
        )
        same_cell_prob = (1 - max_angle / np.pi) ** self.cuts
        return np.ceil(math.log(self.misses) / np.log1p(-same_cell_prob)).astype(
            np.int64
        )

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) - self._pivot_for(vectors)

    def cells(self, centred: np.ndarray, table_index: int) -> np.ndarray:
        """Hash ``centred`` vectors to a table's cells. Different dimensions never share a cell."""
        sign_bits = (
            centred @ self._directions(centred, self.cuts, purpose=table_index + 1) > 0
        )
        return sign_bits @ (1 << np.arange(self.cuts)) + (centred.shape[1] << self.cuts)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return one sketch per vector, packing two quantized projections into each byte."""
        level_width = _STDDEVS_PER_LEVEL * math.sqrt(2 - 2 * self.threshold)
        projected = self.centred(vectors) @ self._directions(
            vectors, NUM_PROJECTIONS, purpose=0
        )
        levels = (
            (projected / level_width + len(_QUANTIZATION_LEVELS) / 2)
            .clip(0, _QUANTIZATION_LEVELS[-1])
            .astype(np.uint8)
        )
        return (
            levels[:, :SKETCH_BYTES] * len(_QUANTIZATION_LEVELS)
            + levels[:, SKETCH_BYTES:]
        )

    def _cost(self, sample: np.ndarray) -> float:
        """Estimate how often dissimilar pairs share a cell, plus an average cell per entry."""
        centred = self.centred(sample)
        table_counts = self.tables(sample)
        same_cell_prob = (
            1
            - np.arccos(pairwise_cosine_similarity(centred, centred).clip(-1, 1))
            / np.pi
        ) ** self.cuts
        expected_comparisons = same_cell_prob * np.minimum.outer(
            table_counts, table_counts
        )
        is_dissimilar = pairwise_cosine_similarity(sample, sample) < self.threshold
        return (
            expected_comparisons * is_dissimilar
        ).mean() + table_counts.mean() / 2**self.cuts

    def _pivot_for(self, vectors: np.ndarray) -> np.ndarray:
        return (
            self.pivot
            if len(self.pivot) == vectors.shape[1]
            else np.zeros(vectors.shape[1])
        )

    def _directions(self, vectors: np.ndarray, count: int, purpose: int) -> np.ndarray:
        if (cache_key := (vectors.shape[1], purpose)) not in self._drawn:
            rng = np.random.default_rng([self.seed, purpose])
            self._drawn[cache_key] = rng.standard_normal((vectors.shape[1], count))
        return self._drawn[cache_key]


def count_collisions(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Count the projections in which each candidate sketch falls within each query's window."""
    counts = np.zeros((len(queries), len(candidates)), np.uint8)
    hits = np.empty_like(counts)
    nibble_masks = map(
        _build_window_masks,
        np.divmod(np.ascontiguousarray(candidates.T), len(_QUANTIZATION_LEVELS)),
    )
    for query_bytes, high_mask, low_mask in zip(queries.T, *nibble_masks):
        # A byte has only 256 values, so precompute the combined hits of its two windows for each.
        hits_by_byte = (high_mask[:, None] + low_mask).reshape(
            len(_QUANTIZATION_LEVELS) ** 2, len(candidates)
        )
        counts += hits_by_byte.take(query_bytes, axis=0, out=hits, mode="clip")
    return counts


def _build_window_masks(levels: np.ndarray) -> np.ndarray:
    """Build a 0/1 mask of the vectors within the window for each projection and level."""
    order = np.argsort(levels, kind="stable")
    ranks = np.empty(order.shape, np.min_scalar_type(order.shape[1]))
    np.put_along_axis(ranks, order, np.arange(order.shape[1]), axis=1)
    edges = [
        _QUANTIZATION_LEVELS - _WINDOW_LEVELS,
        _QUANTIZATION_LEVELS + _WINDOW_LEVELS + 1,
    ]
    rank_ranges = [
        row.searchsorted(edges) for row in np.take_along_axis(levels, order, axis=1)
    ]
    low, high = np.stack(rank_ranges, axis=1).astype(ranks.dtype)[..., None]
    return ((low <= ranks[:, None]) & (ranks[:, None] < high)).view(np.uint8)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return left @ right.T / norm_products


def iter_matrices_by_dimension(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group non-zero vectors by dimension and yield each group's row indices and matrix.

    Rows are scaled by a power of two, which is exact and avoids overflow or underflow on squaring.
    """
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
        yield row_indices, np.ldexp(matrix, -exponents)
