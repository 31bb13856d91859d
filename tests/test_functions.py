"""Test the batch helpers against a Python reference on generated input, without Spark."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import is_close
from tests.plain import events, geometry
from tests.tables import ARROW_TYPES
from waymeter.functions.chainage import chainage_batch
from waymeter.functions.noding import node_batch
from waymeter.functions.offsets import offset_batch
from waymeter.functions.simplify import simplify_batch
from waymeter.schemas import LINE_TYPE

property_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


@st.composite
def lattice_lines(draw):
    """Generate lines on a small grid so touches, overlaps and three-way crossings are common."""
    lon, lat = draw(st.sampled_from([(0, 0), (138.7, -33.1), (-120.3, 69.2)]))
    step = draw(st.sampled_from([0.00003, 0.0017]))
    nodes = st.lists(
        st.tuples(st.integers(-2, 2), st.integers(-2, 2)), min_size=2, max_size=14
    )
    vertices = draw(nodes.filter(lambda points: len(set(points)) > 1))
    return [(round(lon + x * step, 5), round(lat + y * step, 5)) for x, y in vertices]


line_batches = st.lists(lattice_lines(), min_size=1, max_size=4)


def to_sliced_batch(lines):
    """Return the lines as an array slice, since Arrow batches may have a nonzero offset."""
    return pa.array([[(9.0, 9.0)], *lines], ARROW_TYPES[LINE_TYPE])[1:]


@property_settings
@given(line_batches)
def test_noding_matches_exact_arithmetic_reference(lines):
    assert is_close(
        node_batch(to_sliced_batch(lines)).to_pylist(),
        [*map(geometry.node, lines)],
        1e-10,
    )


def test_noding_across_multiple_chunks():
    angles = np.arange(400) * 0.7
    noise = np.random.default_rng(0).normal(0, 2e-5, (400, 2))
    laps = (
        np.column_stack([9 + 0.001 * np.cos(angles), 46 + 0.0005 * np.sin(angles)])
        + noise
    )
    line = [tuple(point) for point in laps.round(5).tolist()]
    parts = node_batch(to_sliced_batch([line] * 8)).to_pylist()
    assert parts == parts[:1] * 8 and is_close(parts[0], geometry.node(line), 1e-9)


@property_settings
@given(
    st.integers(0, 2**32),
    st.lists(st.integers(2, 40), min_size=1, max_size=4),
    st.booleans(),
)
def test_simplification_matches_recursive_reference(seed, sizes, is_closed):
    rng = np.random.default_rng(seed)
    lines = [
        [*map(tuple, rng.normal(0, 0.0006, (size, 2)).cumsum(axis=0))] for size in sizes
    ]
    lines = [line + line[:is_closed] for line in lines]
    actual = simplify_batch(to_sliced_batch(lines), 0.001).to_pylist()
    assert [*map(geometry.as_line, actual)] == [*map(geometry.simplify, lines)]


coordinates = st.integers(-400_00000, 400_00000).map(lambda units: units / 1e5)


@property_settings
@given(lattice_lines(), st.floats(0, 1), st.floats(0, 1))
def test_chainage_counts_retraced_segments_once(line, fraction_a, fraction_b):
    route = geometry.Route(line)
    (measures,) = chainage_batch(
        to_sliced_batch([route.line]), pa.array([np.diff(route.marks)])
    ).to_pylist()
    start, end = sorted([fraction_a * route.length, fraction_b * route.length])
    ground_intervals = [
        sorted(
            route_pass["offset_m"]
            + route_pass["direction"]
            * np.clip([start, end], route_pass["from_m"], route_pass["to_m"])
        )
        for route_pass in measures["passes"]
    ]
    assert abs(geometry.overlap(ground_intervals) - route.ground([(start, end)])) < 1e-6
    assert abs(measures["ground_m"] - route.ground([(0, route.length)])) < 1e-6


@property_settings
@given(line_batches)
def test_offsets_match_brute_force_reference(lines):
    targets = [line[::3] + [(line[0][0] + 0.05, line[0][1] + 0.01)] for line in lines]
    expected = [
        geometry.offsets(a, *geometry.edges(b), sphere=True).max()
        for a, b in zip(lines, targets)
    ]
    assert is_close(
        offset_batch(to_sliced_batch(lines), to_sliced_batch(targets)).to_pylist(),
        expected,
        0.2,
    )
