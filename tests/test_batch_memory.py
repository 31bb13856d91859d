"""Test that processing a batch of lines uses little memory beyond its output. Data is synthetic."""

import tracemalloc
from functools import partial

import numpy as np
import pytest

from waymeter.functions.noding import node_batch
from waymeter.functions.simplify import simplify_batch
from waymeter.functions.vertices import pack_lines


@pytest.mark.parametrize(
    "work", [node_batch, partial(simplify_batch, tolerance_deg=0.001)]
)
def test_large_batch_is_processed_in_chunks(work):
    rng = np.random.default_rng(3)
    sizes = rng.integers(2, 120, 10_000)
    headings = np.cumsum(rng.normal(0, 0.5, sizes.sum()))
    lines = pack_lines(np.cumsum(0.001 * np.exp(1j * headings)), sizes)
    expected = {i: work(lines[i : i + 1])[0] for i in range(0, len(lines), 37)}
    tracemalloc.start()
    try:
        batch_result = work(lines)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * lines.nbytes
    assert len(batch_result) == len(lines)
    assert all(batch_result[i] == line for i, line in expected.items())
