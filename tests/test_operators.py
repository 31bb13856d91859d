"""Test the generic operators on random input, with both small- and large-scale strategies."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.awkward import EDGE_CASE_EVENT_BODIES
from tests.checks import LARGE_SCALE_CONF, assert_table, configured, rows_of
from tests.plain import events, geometry
from tests.plain.world import components, group_by_key
from waymeter.operators.components import connected_components
from waymeter.operators.events import parse_events
from waymeter.operators.intervals import first_cover, union_intervals
from waymeter.operators.neighbours import SearchRange, find_neighbourhoods
from waymeter.operators.ordered import OrderedScan


@pytest.fixture
def frame(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns)).repartition(3)


@pytest.fixture(params=[False, True], ids=["small", "large"])
def as_if_large(request, spark):
    with configured(spark, LARGE_SCALE_CONF if request.param else {}):
        yield request.param


def random_intervals(count):
    rng = np.random.default_rng(1)
    starts = rng.integers(0, 16_000, count) / 4
    return {
        "key": rng.choice([0, 0, 0, 1], count),
        "start_m": starts,
        "end_m": starts + rng.choice([0.25, 3, 64], count),
    }


def test_union_intervals(frame):
    columns = random_intervals(400)
    intervals_by_key = group_by_key(
        (key, interval) for key, *interval in zip(*columns.values())
    )
    expected = {
        (key, stretch_no): {"start_m": start, "end_m": end}
        for key, intervals in intervals_by_key.items()
        for stretch_no, (start, end) in enumerate(
            geometry.merge_intervals(intervals), 1
        )
    }
    assert_table(union_intervals(frame(**columns), ["key"]), "key stretch_no", expected)


def test_first_cover(frame, as_if_large):
    columns = random_intervals(400)
    seen = {0: [], 1: []}
    expected = {}
    for index, (key, start, end) in enumerate(zip(*columns.values())):
        if new_m := end - start - geometry.overlap(seen[key], start, end):
            expected[index] = {"new_m": new_m}
        seen[key].append((start, end))
    intervals_df = frame(**columns, turn=np.arange(400))
    scan = OrderedScan.suited_to(intervals_df, ["key"])
    assert scan.split == as_if_large
    assert_table(first_cover(intervals_df, ["key"], ["turn"], scan), "turn", expected)


def test_connected_components_on_chain_star_and_random_edges(frame, as_if_large):
    rng = random.Random(2)
    chain = rng.sample(range(-150, 150), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(900, 1000))]
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(60)]
    labels = components({node for edge in edges for node in edge}, edges)
    src_nodes, dst_nodes = zip(*edges)
    actual_df = connected_components(frame(one=list(src_nodes), other=list(dst_nodes)))
    assert_table(
        actual_df,
        "node",
        {node: {"component": label} for node, label in labels.items()},
    )


def test_neighbourhoods_contain_each_neighbour_exactly_once(frame, as_if_large):
    rng = np.random.default_rng(3)
    coords = np.vstack(
        [rng.normal(0, 150, (150, 3)), rng.normal(400, 5, (100, 3)), np.ones((50, 3))]
    )
    times = rng.integers(0, 25, len(coords))
    points_df = frame(id=np.arange(len(coords)), t=times, **dict(zip("xyz", coords.T)))
    neighbourhoods = find_neighbourhoods(points_df, points_df, [], SearchRange(200, 10))
    pairs_df = neighbourhoods.pairs.union(
        neighbourhoods.crowds.join(neighbourhoods.members, "cluster").select(
            "probe", "id"
        )
    )
    in_range = (np.linalg.norm(coords[:, None] - coords, axis=2) <= 200) & (
        abs(times[:, None] - times) <= 10
    )
    assert (
        sorted([row["probe"], row["id"]] for row in rows_of(pairs_df))
        == np.argwhere(in_range).tolist()
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(frame):
    coords = np.random.default_rng(4).normal(0, 10, (3, 20_000))
    points_df = frame(id=np.arange(20_000), **dict(zip("xyz", coords)))
    neighbourhoods = find_neighbourhoods(points_df, points_df, [], SearchRange(200))
    assert neighbourhoods.pairs.count() + neighbourhoods.crowds.count() <= 8 * 20_000


def test_fuzzed_json_validity_matches_python_parser(frame):
    # The event bodies are synthetic and deliberately corrupted.
    rng = random.Random(5)
    seed_bodies = [body for body in EDGE_CASE_EVENT_BODIES if events.parse_event(body)]
    bodies = []
    for _ in range(6000):
        body = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(["", *'{}[],:"\\ 0-.e~\n'])
                + body[offset + rng.randint(0, 1) :]
            )
        bodies.append(body)
    rows = rows_of(parse_events(frame(body=bodies)).select("body", "valid"))
    assert not [
        row for row in rows if row["valid"] != bool(events.parse_event(row["body"]))
    ]
