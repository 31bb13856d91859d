"""Online detection of tandem repeats (squares): substrings immediately followed by a copy.

Each time a block of 2**k symbols is complete, a *detector* is created over that block and the
previous one. For every symbol appended while it is active, the detector compares the fingerprint
of its window with that of the suffix of the same length (after Leung, Peng and Ting, 2006). A match
at distance q opens a *candidate run*, which is extended until a symbol differs from the one q
positions earlier. From the q-th matching symbol on, each one completes a new square, and together
they form a run of period q.

Fingerprints only generate candidates, which are then verified exactly. Each symbol is checked by
three detectors per block size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from waymeter.functions.vertices import differs_from_previous, expand_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 2**64
_COMPARISON_BATCH_SIZE = 2**18


class Runs(NamedTuple):
    """Half-open ranges ``[start, end)`` in which symbols ``period`` positions apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    @classmethod
    def joined(cls, *parts: "Runs") -> "Runs":
        return cls(*np.hstack([np.zeros((3, 0), np.int64), *parts]))

    def take(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(values[indexer] for values in self))


class _DetectorLevel(NamedTuple):
    """Detectors of ``width`` symbols, one per ``block``, checking suffixes ``lags`` blocks later."""

    block: int
    width: int
    lags: tuple[int, ...]


class TandemRepeatDetector:
    """Finds all runs of three or more repeats, and most of two, with periods up to ``max_period``.

    Symbols can be appended individually or in batches, which vectorizes the same computation.
    """

    def __init__(self, max_period: int):
        block_sizes = (2**k for k in range((max_period // 3).bit_length()))
        self._levels = [
            _DetectorLevel(1, 1, (1, 2)),
            *(_DetectorLevel(b, 2 * b, (3, 4, 5)) for b in block_sizes),
        ]
        self._symbols = np.zeros(0, np.int32)
        self._sums = np.zeros(1, np.uint64)
        self._inverses = np.zeros(0, np.uint64)
        self._open = Runs.joined()

    @property
    def suffix_squares(self) -> Runs:
        """The runs with a square ending at the last symbol. Later symbols may extend them."""
        return _extract_tandem_repeats(self._open)

    def append(self, symbols: np.ndarray) -> Runs:
        """Append symbols and return the runs that they terminate."""
        prev_length = len(self._symbols)
        terms = symbols.astype(np.uint64) * _compute_powers(
            _HASH_BASE, prev_length, len(symbols)
        )
        inverses = _compute_powers(
            pow(_HASH_BASE, -1, _HASH_MODULUS), prev_length, len(symbols)
        )
        self._symbols = np.r_[self._symbols, symbols]
        self._sums = np.r_[self._sums, self._sums[-1] + np.cumsum(terms)]
        self._inverses = np.r_[self._inverses, inverses]

        new_candidates = (
            hits for level in self._levels for hits in self._hits(level, prev_length)
        )
        candidates = self._advanced(Runs.joined(self._open, *new_candidates))
        is_open = candidates.end == len(self._symbols)
        self._open = candidates.take(is_open)
        return _extract_tandem_repeats(
            candidates.take(~is_open & (candidates.end >= prev_length))
        )

    def _hits(self, level: _DetectorLevel, prev_length: int) -> Iterator[Runs]:
        """Yield one level's candidate runs for the suffixes that end after ``prev_length``."""
        block, width, lags = level
        for lag in lags:
            start = max(prev_length - width + 1, lag * block)
            stop = len(self._symbols) - width + 1
            if start >= stop:
                return
            block_bounds = np.arange(start // block, (stop - 1) // block + 2) * block
            detector_starts = block_bounds[:-1] - lag * block
            hashes = self._fingerprints(detector_starts, width).repeat(
                np.diff(block_bounds.clip(start, stop))
            )
            suffix_starts = start + np.flatnonzero(
                self._fingerprints(slice(start, stop), width) == hashes
            )
            hit_starts = (suffix_starts // block - lag) * block
            hits = Runs(hit_starts, suffix_starts, suffix_starts - hit_starts)
            yield hits.take(~np.isin(hit_starts, self._retired(hits, level)))

    def _fingerprints(self, starts: np.ndarray | slice, width: int) -> np.ndarray:
        return (self._sums[width:][starts] - self._sums[starts]) * self._inverses[
            starts
        ]

    def _retired(self, hits: Runs, level: _DetectorLevel) -> np.ndarray:
        """Return the start of each detector whose window has a period of at most half a block.

        These would match at nearly every distance, and no run of three repeats needs them: if all
        of a run's detectors had such a short period, so would the run itself.
        """
        gaps = np.diff(hits.period)
        close_hits = np.flatnonzero(
            (np.diff(hits.start) == 0) & (gaps <= level.block // 2)
        )
        close_hits = close_hits[differs_from_previous(hits.start[close_hits])]
        starts = hits.start[close_hits]
        periods = gaps[close_hits]
        max_lengths = level.width - periods
        return starts[
            self._agreement(starts + periods, periods, max_lengths) == max_lengths
        ]

    def _advanced(self, candidates: Runs) -> Runs:
        """Extend candidate runs to the first mismatch on each side, merging those that connect."""
        start, end, period = candidates.take(
            np.lexsort([candidates.start, candidates.period])
        )
        is_last = np.roll(differs_from_previous(period), -1)
        limit = np.where(is_last, len(self._symbols), np.roll(start + period, -1))
        end = end + self._agreement(end, period, np.maximum(limit - end, 0))
        is_run_end = is_last | (end < limit)
        start = start[np.roll(is_run_end, 1)]
        end = end[is_run_end]
        period = period[is_run_end]
        return Runs(
            start - self._agreement(start + period - 1, period, start, -1), end, period
        )

    def _agreement(
        self,
        starts: np.ndarray,
        periods: np.ndarray,
        max_lengths: np.ndarray,
        step: int = 1,
    ) -> np.ndarray:
        """Count the consecutive symbols from ``starts`` that match those one period earlier.

        The counts are capped at ``max_lengths``.
        """
        lengths = max_lengths.copy()
        n_compared = 0
        width = 2
        while len(active := np.flatnonzero(lengths > n_compared)):
            range_idx, offsets = expand_ranges(
                n_compared, np.minimum(lengths[active] - n_compared, width)
            )
            run_idx = active[range_idx]
            positions = starts[run_idx] + step * offsets
            is_mismatch = (
                self._symbols[positions] != self._symbols[positions - periods[run_idx]]
            )
            np.minimum.at(lengths, run_idx[is_mismatch], offsets[is_mismatch])
            n_compared = n_compared + width
            width = min(4 * width, _COMPARISON_BATCH_SIZE // len(active) + 2)
        return lengths


def _extract_tandem_repeats(candidates: Runs) -> Runs:
    """Return candidates spanning at least two periods, keeping the smallest period per range."""
    repeats = candidates.take(
        candidates.end - candidates.start >= 2 * candidates.period
    )
    repeats = repeats.take(np.lexsort(repeats[::-1]))
    return repeats.take(
        differs_from_previous(repeats.start) | differs_from_previous(repeats.end)
    )


def _compute_powers(base: int, start_exponent: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = pow(base, start_exponent, _HASH_MODULUS)
    return np.cumprod(factors)
