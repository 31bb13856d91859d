"""Word segmentation lattices over the pieces of a byte-level subword vocabulary."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waymeter.functions.vertices import expand_ranges
from waymeter.llm.arrays import sizes_to_offsets, unpack_bytes

# Scaling each piece's probability up per byte keeps sums over this many bytes within the range of
# a double. Beyond that, the computation continues in log space, which is slower.
_MAX_UNSCALED_BYTES = 64
_SCALE = 1e4


class PieceTrie:
    """A vocabulary trie that supports vectorised lookups from many byte positions at once.

    Each level stores its node keys (parent index and byte) and piece IDs (-1 if non-terminal).
    """

    def __init__(self, pieces: list[bytes]):
        piece_to_id = {piece: index for index, piece in enumerate(pieces)}
        self.scales = _SCALE ** np.array(
            [min(len(piece), _MAX_UNSCALED_BYTES) for piece in pieces]
        )
        self.levels, parents = [], {b"": 0}
        for depth in range(1, max(map(len, pieces)) + 1):
            pieces = [piece for piece in pieces if len(piece) >= depth]
            nodes = sorted({piece[:depth] for piece in pieces})
            keys = [parents[node[:-1]] * 256 + node[-1] for node in nodes]
            piece_ids = np.array(
                [piece_to_id.get(node, -1) for node in nodes], np.int32
            )
            self.levels.append((pa.array(keys, pa.int32()), piece_ids))
            parents = {node: index for index, node in enumerate(nodes)}

    def __len__(self) -> int:
        return len(self.scales)

    def occurrences(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return all piece matches within words as three rows: start byte, length and piece ID."""
        starts = np.arange(len(data), dtype=np.int32)
        remaining = np.repeat(word_offsets[1:], np.diff(word_offsets)) - starts
        node = np.zeros_like(starts)
        matches = [np.zeros((3, 0), np.int32)]
        for depth, (keys, piece_ids) in enumerate(self.levels, 1):
            node = pc.index_in(node * 256 + data[starts + (depth - 1)], keys)
            node = node.fill_null(-1).to_numpy()
            terminal = np.flatnonzero((node >= 0) & (piece_ids[node] >= 0))
            lengths = np.full(len(terminal), depth, np.int32)
            matches.append(
                np.stack([starts[terminal], lengths, piece_ids[node[terminal]]])
            )
            if not len(
                active := np.flatnonzero((node >= 0) & (remaining[starts] > depth))
            ):
                break
            starts, node = starts[active], node[active]
        return np.hstack(matches)


class Lattice:
    """A segmentation lattice for a batch of words, with piece matches as edges between positions.

    Every segmentation passes through the byte positions that no piece spans, so a word's likelihood
    factorises over the *runs* between those cut points. Positions are ordered first by offset
    within their run, so that one vectorised operation advances all runs.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, word_offsets = unpack_bytes(words)
        start, length, piece = trie.occurrences(data, word_offsets)
        next_positions = np.arange(1, len(data) + 1, dtype=np.int32)
        max_end = next_positions.copy()
        np.maximum.at(max_end, start, start + length)
        cuts = np.r_[
            0, next_positions[np.maximum.accumulate(max_end) == next_positions]
        ]
        run_lengths = np.diff(cuts)
        longest_first = np.argsort(-run_lengths, kind="stable")
        self.words = len(words)
        self.word = word_offsets.searchsorted(cuts[longest_first], "right") - 1

        runs_per_step = np.cumsum(np.bincount(run_lengths, minlength=1)[::-1])[::-1]
        step_starts = sizes_to_offsets(runs_per_step)
        self.offset, self.run = expand_ranges(0, runs_per_step)
        self.ends = step_starts[run_lengths[longest_first]] + np.arange(
            len(run_lengths)
        )

        run_index, offset = expand_ranges(0, run_lengths)
        end_offset = (offset[start] + length).astype(
            np.min_scalar_type(len(runs_per_step))
        )
        order = np.argsort(end_offset, kind="stable")
        start = start[order]
        end_offset = end_offset[order]
        self.piece = piece[order]
        run = np.argsort(longest_first)[run_index][start]
        self.source = step_starts[offset][start] + run
        self.target = step_starts[end_offset] + run
        self.step_bounds = end_offset.searchsorted(
            np.arange(len(runs_per_step)), "right"
        )

    def log_likelihoods(self, trie: PieceTrie, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all of its segmentations."""
        return np.bincount(
            self.word, self._forward(trie, probabilities)[self.ends], self.words
        )

    def expected_counts(
        self, trie: PieceTrie, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior, using forward-backward."""
        forward = self._forward(trie, probabilities)
        backward = np.full(len(self.run), -np.inf)
        backward[self.ends], log_probs = -forward[self.ends], np.log(
            probabilities, dtype=np.float64
        )
        for source, target, piece in self._steps(slice(None, None, -1)):
            np.logaddexp.at(backward, source, log_probs[piece] + backward[target])
        posteriors = np.exp(
            forward[self.source] + log_probs[self.piece] + backward[self.target]
        )
        edge_counts = word_counts[self.word][self.run[self.source]]
        return np.bincount(self.piece, posteriors * edge_counts, len(log_probs))

    def _forward(self, trie: PieceTrie, probabilities: np.ndarray) -> np.ndarray:
        """Return each position's forward log probability, over all paths to it within its run."""
        sums = np.zeros(len(self.run))
        weights = probabilities * trie.scales
        sums[: len(self.ends)] = 1
        for source, target, piece in self._steps(slice(_MAX_UNSCALED_BYTES)):
            np.add.at(sums, target, sums.take(source) * weights.take(piece))
        with np.errstate(divide="ignore"):
            forward = np.log(sums) - self.offset * np.log(_SCALE)
        log_probs = np.log(probabilities, dtype=np.float64)
        for source, target, piece in self._steps(slice(_MAX_UNSCALED_BYTES, None)):
            np.logaddexp.at(forward, target, forward[source] + log_probs[piece])
        return forward

    def _steps(
        self, step_slice: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the edges of each selected step; step 0 ends one byte into a run, and so on."""
        for step in range(len(self.step_bounds) - 1)[step_slice]:
            edges = slice(self.step_bounds[step], self.step_bounds[step + 1])
            yield self.source[edges], self.target[edges], self.piece[edges]
