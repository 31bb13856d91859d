"""Test the ML jobs for accuracy on held-out data or synthetic ground truth."""

import random
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.checks import assert_table, index_by_key, rows_of, read_stored_rows
from tests.plain import geometry
from tests.plain.world import group_by_key
from tests.tables import make_activity, write_source
from waymeter.models import discovery, map_matching, moving_time, recommend, sport
from waymeter.plans.coverage import proximity_join
from waymeter.schemas import ACTIVITIES
from waymeter.sources.snapshots import Snapshot


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


def write_modified_holdout_source(sample_dir, output_dir, **overrides):
    rows = pq.read_table(f"{sample_dir}/activities.parquet").to_pylist()
    return write_source(
        output_dir,
        activities=[row if row["id"] % 5 else row | overrides for row in rows[::-1]],
    )


def test_sport_model(spark, sample, tmp_path, folder):
    rows = rows_of(sport.predict_sport(spark, sample, folder))
    holdout = [row for row in rows if row["held_out"] and row["activity_type"]]
    accuracy = statistics.mean(
        row["predicted_type"] == row["activity_type"] for row in holdout
    )
    (metrics,) = read_stored_rows(spark, folder, sport.SPORT_MODEL_QUALITY)
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy > metrics["baseline"] + 0.4

    expected = {
        row["activity_id"]: {"predicted_type": row["predicted_type"]} for row in rows
    }
    snapshot = Snapshot.open(spark, sample, folder)
    assert_table(
        sport.predict_sport_types(snapshot, snapshot.read(ACTIVITIES)),
        "activity_id",
        expected,
    )
    modified_source = write_modified_holdout_source(
        sample, tmp_path, activity_type="Chess"
    )
    assert_table(sport.predict_sport(spark, modified_source), "activity_id", expected)


def test_moving_time_model(spark, sample, tmp_path, folder):
    rows = rows_of(moving_time.predict_moving_time(spark, sample, folder))
    holdout = [row for row in rows if row["held_out"] and (row["moving_time"] or 0) > 0]
    error = statistics.median(
        abs(row["predicted_s"] / row["moving_time"] - 1) for row in holdout
    )
    (metrics,) = read_stored_rows(spark, folder, moving_time.PACE_MODEL_QUALITY)
    assert metrics["median_error"] == pytest.approx(error, abs=0.005) and error < 0.1

    expected = {row["activity_id"]: {"predicted_s": row["predicted_s"]} for row in rows}
    modified_source = write_modified_holdout_source(
        sample, tmp_path, moving_time=1, elapsed_time=2
    )
    assert_table(
        moving_time.predict_moving_time(spark, modified_source), "activity_id", expected
    )

    model = Snapshot.open(spark, sample, folder).read(moving_time.PACE_MODEL)
    planned_df = spark.sql(
        "SELECT 1e4 AS distance, 100D AS total_elevation_gain, -1L AS athlete_id, "
        "explode(array('Ride', 'Run', 'Walk')) AS activity_type"
    )
    predictions = rows_of(
        moving_time.score_outings(model, planned_df).orderBy("predicted_s")
    )
    assert [row["activity_type"] for row in predictions] == ["Ride", "Run", "Walk"]


def test_sport_model_trains_on_single_labelled_activity(spark, tmp_path):
    rows = [
        make_activity(1, None, activity_type="Yoga"),
        make_activity(5, None, activity_type="Run"),
    ]
    predictions_df = sport.predict_sport(spark, write_source(tmp_path, activities=rows))
    assert_table(
        predictions_df, "activity_id", dict.fromkeys([1, 5], {"predicted_type": "Yoga"})
    )


def test_training_sample_includes_every_sport(spark, tmp_path):
    rows = [
        make_activity(
            n,
            None,
            activity_type=f"sport {label}",
            distance=label % 9,
            elev_high=label // 9,
        )
        | {"moving_time": 60, "elapsed_time": 90, "elev_low": 0}
        for n in range(4000)
        for label in [n // 50]
    ]
    source = write_source(tmp_path, activities=rows)
    predictions_df = sport.predict_sport(spark, source, training_rows=2500)
    expected = {row["id"]: {"predicted_type": row["activity_type"]} for row in rows}
    assert_table(predictions_df, "activity_id", expected)


def test_models_predict_for_every_eligible_activity(spark, world):
    labels = {
        row["activity_type"] for key, row in world.activities.items() if key % 5
    } - {"", None}
    sport_predictions = index_by_key(
        sport.predict_sport(spark, world.source), "activity_id"
    )
    assert sport_predictions.keys() == world.activities.keys()
    assert {row["predicted_type"] for row in sport_predictions.values()} <= labels
    time_predictions = index_by_key(
        moving_time.predict_moving_time(spark, world.source), "activity_id"
    )
    assert time_predictions.keys() == {
        key
        for key, row in world.activities.items()
        if 0 < (row["distance"] or 0) < 1e308
    }
    assert all(0 < row["predicted_s"] < 1e308 for row in time_predictions.values())


def test_recommends_unvisited_routes_to_every_athlete(spark, world):
    rows = rows_of(recommend.recommend_routes(spark, world.source).orderBy("place"))
    recommendations = group_by_key((row["athlete_id"], row) for row in rows)
    train_pairs = (
        pair
        for pair in world.relevant
        if (world.start(pair[0]) or recommend.CUTOFF) < recommend.CUTOFF
    )
    visited = group_by_key((world.owner(key), route) for key, route in train_pairs)
    assert recommendations.keys() <= world.athletes
    for athlete in world.athletes:
        unvisited, athlete_rows = world.routes.keys() - visited.get(
            athlete, []
        ), recommendations.get(athlete, [])
        assert [row["place"] for row in athlete_rows] == [1, 2, 3][: len(unvisited)]
        assert index_by_key(athlete_rows, "route_id").keys() <= unvisited
        assert athlete_rows == sorted(athlete_rows, key=lambda row: -row["score"])


def test_recommendations_outperform_popularity_baseline(spark, data_dir, folder):
    source = str(data_dir / "sf0.1")
    rows = rows_of(recommend.recommend_routes(spark, source, folder))
    recommendations = group_by_key((row["athlete_id"], row["route_id"]) for row in rows)
    table = pq.read_table(f"{source}/activities.parquet").select(
        ["id", "athlete_id", "start_date"]
    )
    activities = index_by_key(table.to_pylist(), "id")
    train_routes = defaultdict(set)
    test_routes = defaultdict(set)
    for pair in rows_of(proximity_join(spark, source)):
        _, athlete_id, start_date = activities[pair["activity_id"]].values()
        if start_date:
            (train_routes if start_date < recommend.CUTOFF else test_routes)[
                athlete_id
            ].add(pair["route_id"])
    visitor_counts = Counter(
        route for routes in train_routes.values() for route in routes
    )
    popular_routes = sorted(
        visitor_counts, key=lambda route: (-visitor_counts[route], route)
    )
    new_routes = {
        key: test_routes[key] - train_routes[key]
        for key in train_routes.keys() & recommendations
    }
    holdout = {key: routes for key, routes in new_routes.items() if routes}
    hit_rate = statistics.mean(
        bool(holdout[key] & {*recommendations[key]}) for key in holdout
    )
    baseline = statistics.mean(
        bool(
            holdout[key]
            & {
                *[route for route in popular_routes if route not in train_routes[key]][
                    :3
                ]
            }
        )
        for key in holdout
    )
    assert len(holdout) >= 200 and hit_rate > baseline + 0.2
    (metrics,) = read_stored_rows(spark, folder, recommend.RECOMMENDATION_QUALITY)
    assert list(metrics.values()) == pytest.approx([len(holdout), hit_rate, baseline])


def test_ordered_matching_credits_distance_travelled(spark, tmp_path):
    def make_line(*waypoints):
        """Interpolate a line through waypoints (hundredths of a degree), ten steps per segment."""
        segments = zip(waypoints, waypoints[1:])
        points = [
            [a + (b - a) * n / 10 for a, b in zip(*segment)]
            for segment in segments
            for n in range(10)
        ]
        return [(x / 100, y / 100) for x, y in [*points, waypoints[-1]]]

    routes = {
        "ring": make_line((0, 0), (5, 0), (5, 5), (0, 5), (0, 0)),
        "spur": make_line((20, 0), (23, 0), (23, 3), (23, 0), (26, 0)),
    }
    tracks = {
        "over the seam": make_line((0, 2), (0, 0), (1, 0)),
        "whole ring": routes["ring"],
        "u-turn": make_line((1, 0.02), (4, 0.02), (1.5, -0.02)),
        "past the spur": make_line((21, 0), (25.1, 0)),
        "along the spur": make_line((21, 0), (23, 0), (23, 3), (23, 0), (25, 0)),
    }
    source = write_source(
        tmp_path,
        routes=[{"id": key, "track": line} for key, line in routes.items()],
        activities=[
            make_activity(activity_id, line)
            for activity_id, line in enumerate(tracks.values())
        ],
    )
    rows = rows_of(map_matching.match_tracks_in_order(spark, source).orderBy("leg_no"))
    legs = group_by_key((list(tracks)[row["activity_id"]], row) for row in rows)
    for name, line in tracks.items():
        credited_m = sum(leg["credited_m"] for leg in legs[name])
        assert credited_m == pytest.approx(geometry.length(line), rel=0.01)
    assert [leg["direction"] for leg in legs["u-turn"]] == [1, -1]
    assert [
        len(legs[name]) for name in ("over the seam", "past the spur", "along the spur")
    ] == [2, 2, 1]


def test_discovery_excludes_listed_single_athlete_and_virtual_paths(spark, tmp_path):
    rng = random.Random(6)

    def make_track(lon, noise=0.0001):
        return [
            (lon + n * 0.001 + rng.gauss(0, noise), 50 + n * 0.001) for n in range(40)
        ]

    listed_lon = 1.0
    unlisted_lon = 2.0
    single_athlete_lon = 3.0
    virtual_lon = 4.0
    activity_specs = [
        (
            make_track(lon),
            1 if lon == single_athlete_lon else athlete_id,
            "VirtualRide" if lon == virtual_lon else "Run",
        )
        for lon in (listed_lon, unlisted_lon, single_athlete_lon, virtual_lon)
        for athlete_id in range(8)
    ]
    source = write_source(
        tmp_path,
        routes=[{"id": "listed", "track": make_track(listed_lon, 0)}],
        activities=[
            make_activity(n, line, athlete_id, activity_type=activity_type)
            for n, (line, athlete_id, activity_type) in enumerate(activity_specs)
        ],
    )
    (discovered,) = rows_of(discovery.discover_unlisted_routes(spark, source))
    expected_track = make_track(unlisted_lon, 0)
    assert (discovered["athletes"], discovered["activities"]) == (8, 8)
    assert discovered["length_m"] == pytest.approx(
        geometry.length(expected_track), rel=0.1
    )
    assert (
        geometry.offsets(
            geometry.as_line(discovered["track"]), *geometry.edges(expected_track)
        ).max()
        < 30
    )


def test_discovery_finds_every_branch_of_crossing_and_fork(spark, tmp_path):
    rng = random.Random(7)
    path_specs = [
        ([(2.0, 50.0311), (2.12, 50.0311)], 50),
        ([(2.0611, 50.0), (2.0611, 50.06)], 5),
        ([(3.0311, 50.0), (3.0311, 50.03), (3.0, 50.06)], 30),
        ([(3.0311, 50.0), (3.0311, 50.03), (3.07, 50.05)], 7),
    ]

    def make_noisy_track(waypoints):
        segments = zip(waypoints, waypoints[1:])
        points = (
            [a + (b - a) * n / 40 for a, b in zip(*segment)]
            for segment in segments
            for n in range(41)
        )
        return [
            tuple(coord + rng.gauss(0, 5e-5) for coord in point) for point in points
        ]

    lines = [
        make_noisy_track(waypoints)
        for waypoints, athlete_count in path_specs
        for _ in range(athlete_count)
    ]
    source = write_source(
        tmp_path,
        activities=[make_activity(n, track, n) for n, track in enumerate(lines)],
    )
    branches = {
        athlete_count: waypoints[-2:] for waypoints, athlete_count in path_specs
    } | {37: path_specs[2][0][:2]}
    discovered = index_by_key(
        discovery.discover_unlisted_routes(spark, source), "athletes"
    )
    assert discovered.keys() == branches.keys()
    for athlete_count, branch in branches.items():
        assert discovered[athlete_count]["length_m"] == pytest.approx(
            geometry.length(branch), abs=500
        )
        line = geometry.as_line(discovered[athlete_count]["track"])
        assert geometry.offsets(line, *geometry.edges(branch)).max() < 200


def write_chained_paths_source(output_dir, path_count):
    """Write a chain of synthetic paths with decreasing usage, so they are selected one at a time."""
    waypoints = [
        (2.0011 + 0.04 * ((n + 1) // 2), 0.0011 + 0.04 * (n // 2))
        for n in range(path_count + 1)
    ]
    lines = [
        waypoints[n : n + 2]
        for n in range(path_count)
        for _ in range(3 * (path_count - n))
    ]
    return write_source(
        output_dir,
        activities=[make_activity(n, line, n) for n, line in enumerate(lines)],
    )


def test_discovery_scratch_writes_do_not_grow_with_path_count(
    spark, tmp_path, monkeypatch
):
    write_counts = Counter()
    original_scratch_table = discovery.scratch_table
    for path_count in (1, 8):

        def scratch_table_spy(df, path_count=path_count):
            write_counts[path_count] += 1
            return original_scratch_table(df)

        monkeypatch.setattr(discovery, "scratch_table", scratch_table_spy)
        discovered_df = discovery.discover_unlisted_routes(
            spark, write_chained_paths_source(tmp_path / str(path_count), path_count)
        )
        assert index_by_key(discovered_df, "athletes").keys() == set(
            range(3, 3 * path_count + 1, 3)
        )
    assert write_counts[8] == write_counts[1]


def test_discovery_result_is_unchanged_when_area_exceeds_task_limit(
    spark, tmp_path, monkeypatch
):
    source = write_chained_paths_source(tmp_path, 6)
    expected = index_by_key(
        discovery.discover_unlisted_routes(spark, source), "path_id"
    )
    monkeypatch.setattr(discovery, "_TASK_CROSSINGS", 500)
    monkeypatch.setattr(discovery, "_BAR_PLACE", 25)
    assert len(expected) == 6
    assert_table(discovery.discover_unlisted_routes(spark, source), "path_id", expected)
