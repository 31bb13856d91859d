"""Detect and collapse periodic runs, the repetition loops common in generated and scraped text.

A *run* is a maximal span of repeating words, described by its smallest period. Words are split on
ASCII whitespace and compared exactly. Runs never cross text boundaries, so no shuffle is needed:
each task feeds its words to a ``TandemRepeatDetector``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.llm.arrays import (
    IS_ASCII_SPACE,
    to_list_array,
    iter_text_slices,
    sizes_to_offsets,
    pack_bytes,
    unpack_bytes,
)
from waymeter.llm.frames import (
    limit_arrow_batch_size,
    quoted_col,
    read_table,
    expand_struct,
)
from waymeter.llm.squares import Runs, TandemRepeatDetector

_SLICE_BYTES = 2**20
_WORDS_PER_APPEND = 2**18

_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "dropped_words bigint, collapsed_text string"
)


def find_periodic_runs(
    rows: DataFrame, text: str = "text", least_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Add each text's ``runs`` of at least ``least_words`` words and ``min_repeats`` periods.

    Each run has a ``start`` (zero-based word offset), a ``length`` and a ``period``. Runs may
    overlap or nest, and are sorted by start and period. ``collapsed_text`` removes the words after
    each run's first period, along with their leading whitespace, and is otherwise unchanged.
    ``dropped_words`` is the number of words removed out of ``n_words``.

    Null texts have no words and stay null, and empty texts stay empty. Long texts are searched in
    full for every period. Duplicate rows are preserved, empty input produces empty output, and
    existing columns with the same names as the new ones are overwritten.
    """
    if min_repeats < 3:
        raise ValueError("Only runs of three or more repeats are certain to be found.")

    @F.arrow_udf(_RESULT_SCHEMA)
    def detect_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches, _SLICE_BYTES):
            words = _WordBatch(texts)
            runs = words.runs(min_repeats)
            min_length = np.maximum(least_words, min_repeats * runs.period)
            yield words.report(runs.take(runs.end - runs.start >= min_length))

    limit_arrow_batch_size(rows.sparkSession)
    return expand_struct(rows, detect_runs(quoted_col(text).cast("string")))


def collapsed_documents(
    spark: SparkSession, source: str, least_words: int = 24
) -> DataFrame:
    """Return all documents with each run collapsed to one period, plus the detected runs."""
    docs_with_runs = find_periodic_runs(
        read_table(spark, source, "documents"), least_words=least_words
    )
    return docs_with_runs.withColumn("text", F.col("collapsed_text")).drop(
        "collapsed_text"
    )


class _WordBatch:
    """Tokenized texts with batch-wide word indices; ``firsts`` holds each text's start index."""

    def __init__(self, texts: pa.Array):
        self.is_null = texts.is_null()
        self.data, self.bounds = unpack_bytes(texts)
        in_word = ~IS_ASCII_SPACE.take(self.data)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.firsts = starts.searchsorted(self.bounds)
        words = pack_bytes(self.data[in_word], sizes_to_offsets(self.ends - starts))
        self.codes = words.dictionary_encode().indices.to_numpy()

    def runs(self, min_repeats: int) -> Runs:
        """Find all runs. A unique sentinel after each text prevents runs from spanning texts."""
        text_indices = np.arange(len(self.is_null))
        symbols = np.insert(self.codes, self.firsts[1:], -1 - text_indices)
        detector = TandemRepeatDetector(int(np.diff(self.firsts).max()) // min_repeats)
        chunks = np.split(
            symbols, range(_WORDS_PER_APPEND, len(symbols), _WORDS_PER_APPEND)
        )
        all_runs = Runs.joined(*map(detector.append, chunks))
        start, end, period = all_runs.take(
            np.lexsort([all_runs.period, all_runs.start])
        )
        preceding_sentinels = (self.firsts[1:] + text_indices).searchsorted(start)
        return Runs(start - preceding_sentinels, end - preceding_sentinels, period)

    def report(self, runs: Runs) -> pa.Array:
        run_offsets = runs.start.searchsorted(self.firsts)
        run_fields = {
            "start": runs.start - self.firsts[:-1].repeat(np.diff(run_offsets)),
            "length": runs.end - runs.start,
            "period": runs.period,
        }
        coverage_deltas = np.zeros(len(self.codes) + 1, np.int32)
        np.add.at(coverage_deltas, runs.start + runs.period, 1)
        np.subtract.at(coverage_deltas, runs.end, 1)
        is_dropped = np.cumsum(coverage_deltas) > 0
        result_fields = {
            "n_words": np.diff(self.firsts),
            "runs": to_list_array(
                pa.record_batch(run_fields).to_struct_array(), run_offsets
            ),
            "dropped_words": np.diff(sizes_to_offsets(is_dropped)[self.firsts]),
            "collapsed_text": self._without(is_dropped),
        }
        return pa.record_batch(result_fields).to_struct_array()

    def _without(self, is_dropped: np.ndarray) -> pa.Array:
        span_lengths = np.diff(np.r_[0, self.ends, len(self.data)])
        offsets = self.bounds - sizes_to_offsets(span_lengths * is_dropped)[self.firsts]
        collapsed = pack_bytes(self.data[~is_dropped.repeat(span_lengths)], offsets)
        return pc.if_else(
            self.is_null, None, collapsed.cast(pa.binary()).view(pa.string())
        )
