"""Test coverage reports against a brute-force reference. Most reports read stored sections."""

import json
import math
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

from tests.checks import assert_table, index_by_key, rows_of, read_stored_rows
from tests.plain import geometry
from tests.plain.world import group_by_key
from waymeter.reports import progress, stretches
from waymeter.sources.maps import COVERAGE_MAPS
from waymeter.sources.snapshots import Snapshot


def expected_covered_intervals(world):
    groups = world.contributors.items()
    return {
        key: geometry.merge_intervals(world.marks(key[1], ids), 0.01)
        for key, ids in groups
    }


def sort_by_start_time(world, ids):
    return sorted(
        ids, key=lambda key: (world.start(key) is None, world.start(key) or 0, key)
    )


def cumulative_coverage(world, route, ids):
    ids = sort_by_start_time(world, ids)
    return {key: world.covered(route, ids[:count]) for count, key in enumerate(ids, 1)}


def ground_length(world, route):
    return world.routes[route].ground([(0, world.routes[route].length)])


def split_into_intervals(route, interval_m):
    return [
        (start, min(start + interval_m, route.length))
        for start in range(0, math.ceil(route.length), interval_m)
    ]


def test_covered_stretches_without_stored_sections(spark, world):
    expected = {}
    for (athlete, route), intervals in expected_covered_intervals(world).items():
        for stretch_no, (start, end) in enumerate(intervals, 1):
            ids = world.contributors[athlete, route]
            ids = [
                key
                for key in ids
                if geometry.overlap(world.marks(route, [key]), start, end)
            ]
            dates = [world.start(key) for key in ids if world.start(key)]
            expected[athlete, route, stretch_no] = {
                "start_m": start,
                "end_m": end,
                "activities": len(ids),
                "first_date": min(dates, default=None),
                "last_date": max(dates, default=None),
            }
    actual = stretches.covered_stretches(spark, world.source)
    assert_table(actual, "athlete_id route_id stretch_no", expected, 1.0)


def test_remaining_gaps(spark, world, covered_folder):
    expected = {}
    for key, intervals in expected_covered_intervals(world).items():
        route = world.routes[key[1]]
        adjacent = pairwise([(0, 0), *intervals, (route.length, route.length)])
        gaps = [
            (left[1], right[0]) for left, right in adjacent if right[0] - left[1] > 0.01
        ]
        for gap_no, (start, end) in enumerate(gaps, 1):
            expected[*key, gap_no] = {
                "start_m": start,
                "end_m": end,
                "length_m": end - start,
            }
    rows = rows_of(stretches.remaining_gaps(spark, world.source, covered_folder))
    assert_table(rows, "athlete_id route_id gap_no", expected, 1.0)
    for row in rows:
        route = world.routes[row["route_id"]]
        for end in ("start", "end"):
            chainage_m = row[f"{end}_m"]
            point = (row[f"{end}_lon"], row[f"{end}_lat"])
            prefix = route.line[: max(1, int((route.marks < chainage_m - 0.1).sum()))]
            assert abs(geometry.length([*prefix, point]) - chainage_m) < 0.1
            assert route.locate(point)[0] < 1e-9


def test_stage_completion(spark, world, covered_folder):
    expected = {
        (*key, stage_no): {
            "stage_m": end - start,
            "covered_m": covered_m,
            "share": covered_m / (end - start),
        }
        for key, intervals in expected_covered_intervals(world).items()
        for stage_no, (start, end) in enumerate(
            split_into_intervals(world.routes[key[1]], 10_000), 1
        )
        if (covered_m := geometry.overlap(intervals, start, end)) >= 1
    }
    actual = stretches.stage_completion(spark, world.source, covered_folder)
    assert_table(actual, "athlete_id route_id stage_no", expected, 1.0, share=1e-3)
    expected_lengths = {
        (key, stage_no): {"length_m": end - start}
        for key, route in world.routes.items()
        for stage_no, (start, end) in enumerate(split_into_intervals(route, 10_000), 1)
    }
    stages = read_stored_rows(spark, covered_folder, stretches.ROUTE_STAGES)
    stages = [
        row | {"length_m": geometry.length(geometry.as_line(row["stage_track"]))}
        for row in stages
    ]
    assert_table(stages, "route_id stage_no", expected_lengths, 0.05)


def test_route_usage_profile(spark, world, covered_folder):
    activities_by_route = group_by_key((route, key) for key, route in world.intervals)
    expected = {}
    for key, route in world.routes.items():
        merged = {
            activity: geometry.merge_intervals(world.marks(key, [activity]))
            for activity in activities_by_route.get(key, [])
        }
        all_intervals = geometry.merge_intervals(world.marks(key, merged))
        for km_no, bounds in enumerate(split_into_intervals(route, 1000)):
            ids = [
                activity
                for activity, intervals in merged.items()
                if geometry.overlap(intervals, *bounds) >= 1
            ]
            expected[key, km_no] = {
                "activities": len(ids),
                "athletes": len(set(map(world.owner, ids))),
                "covered_m": geometry.overlap(all_intervals, *bounds),
            }
    actual = stretches.route_usage_profile(spark, world.source, covered_folder)
    assert_table(actual, "route_id km_no", expected, 1.0)


def test_export_coverage_maps(spark, world, covered_folder):
    stats = world.stats()
    intervals = expected_covered_intervals(world)
    expected = {
        key: {"stretches": len(intervals[key]), "covered_length": stats[key]}
        for key in intervals.keys() & stats.keys()
    }
    rows = rows_of(stretches.export_coverage_maps(spark, world.source, covered_folder))
    assert_table(rows, "athlete_id route_id", expected, 1.0)
    for key, row in index_by_key(rows, "athlete_id route_id").items():
        feature = json.loads(row["feature"])
        assert (feature["type"], feature["geometry"]["type"]) == (
            "Feature",
            "MultiLineString",
        )
        assert feature["properties"] == {
            name: row[name] for name in ("athlete_id", "route_id", "covered_length")
        }
        for line, (start, end) in zip(
            feature["geometry"]["coordinates"], intervals[key], strict=True
        ):
            assert abs(geometry.length(line) - (end - start)) < 1
            assert (
                geometry.haversine_distance(
                    line[0], world.routes[key[1]].point_at(start)
                )
                < 5
            )
    snapshot = Snapshot.open(spark, None, covered_folder)
    files = Path(snapshot.locate(snapshot.markers[COVERAGE_MAPS])).glob(
        "route_id=*/part-*"
    )
    exported = [line for file in files for line in file.read_text().splitlines()]
    assert sorted(exported) == sorted(row["feature"] for row in rows)


def test_essential_activities_form_minimal_cover(spark, world, covered_folder):
    actual = stretches.essential_activities(spark, world.source, covered_folder)
    rows = index_by_key(actual, "activity_id route_id")
    assert rows.keys() == world.intervals.keys()
    for (_, route), ids in world.contributors.items():
        chosen = {key for key in ids if rows[key, route]["chosen"]}
        total = geometry.overlap(world.marks(route, chosen))
        assert geometry.overlap(world.marks(route, ids)) - total < 0.01
        for key in ids:
            exclusive_m = total - geometry.overlap(world.marks(route, chosen - {key}))
            if key in chosen:
                assert (
                    exclusive_m > 0 and abs(rows[key, route]["own_m"] - exclusive_m) < 1
                )
            else:
                assert rows[key, route]["own_m"] is None


def test_route_leaderboard(spark, world, covered_folder):
    rows = rows_of(progress.route_leaderboard(spark, world.source, covered_folder))
    expected = {
        key: {
            "covered_length": covered_m,
            "share": covered_m / ground_length(world, key[1]),
        }
        for key, covered_m in world.stats().items()
        if covered_m >= 1
    }
    assert_table(rows, "athlete_id route_id", expected, 1.0, share=1e-3)
    for route_rows in group_by_key((row["route_id"], row) for row in rows).values():
        rounded_lengths = [
            math.floor(row["covered_length"] + 0.5) for row in route_rows
        ]
        for row, length in zip(route_rows, rounded_lengths):
            assert row["place"] == 1 + sum(other > length for other in rounded_lengths)
            assert row["contenders"] == len(route_rows)


def test_new_ground_per_activity(spark, world, covered_folder):
    expected = {}
    for (athlete, route), ids in world.contributors.items():
        totals = cumulative_coverage(world, route, ids)
        for (key, total), prev_total in zip(totals.items(), [0, *totals.values()]):
            expected[key, route] = {
                "athlete_id": athlete,
                "total_m": total,
                "new_m": total - prev_total,
            }
            expected[key, route]["activity_m"] = world.covered(route, [key])
    rows = rows_of(
        progress.new_ground_per_activity(spark, world.source, covered_folder)
    )
    assert_table(rows, "activity_id route_id", expected, 1.0)
    assert all(0 <= row["new_m"] <= row["activity_m"] <= row["total_m"] for row in rows)


def test_route_pioneers(spark, world, covered_folder):
    first_coverage = []
    for route, ids in group_by_key(
        (route, key) for key, route in world.intervals
    ).items():
        totals = cumulative_coverage(world, route, ids)
        for (key, total), prev_total in zip(totals.items(), [0, *totals.values()]):
            if total - prev_total > 0.001:
                first_coverage.append(((route, world.owner(key)), total - prev_total))
    expected = {
        key: {"first_m": sum(lengths), "activities": len(lengths)}
        for key, lengths in group_by_key(first_coverage).items()
    }
    actual = progress.route_pioneers(spark, world.source, covered_folder)
    assert_table(actual, "route_id athlete_id", expected, 1.0)


def test_completion_milestones(spark, world, covered_folder):
    expected = {}
    for (athlete, route), ids in world.contributors.items():
        ground_m = ground_length(world, route)
        for count, (key, total) in enumerate(
            cumulative_coverage(world, route, ids).items(), 1
        ):
            row = {
                "activity_id": key,
                "reached_at": world.start(key),
                "activities_needed": count,
            }
            for percent in (25, 50, 75, 95):
                if total >= ground_m * percent / 100:
                    expected.setdefault((athlete, route, percent), row)
    actual = progress.completion_milestones(spark, world.source, covered_folder)
    assert_table(actual, "athlete_id route_id milestone_pct", expected)


def test_monthly_coverage(spark, world, covered_folder):
    expected = {}
    for (athlete, route), ids in world.contributors.items():
        dates = {key: world.start(key) for key in ids if world.start(key)}
        ids_by_month = group_by_key(
            (12 * day.year + day.month - 1, key) for key, day in dates.items()
        )
        cumulative_ids, prev_total = [], 0
        for month in range(
            min(ids_by_month, default=0), max(ids_by_month, default=-1) + 1
        ):
            cumulative_ids += ids_by_month.get(month, [])
            total = (
                world.covered(route, cumulative_ids)
                if month in ids_by_month
                else prev_total
            )
            row = {
                "activities": len(ids_by_month.get(month, [])),
                "total_m": total,
                "new_m": total - prev_total,
            }
            (
                expected[athlete, route, date(month // 12, month % 12 + 1, 1)],
                prev_total,
            ) = (row, total)
    actual = progress.monthly_coverage(spark, world.source, covered_folder)
    assert_table(actual, "athlete_id route_id month_start", expected, 1.0)


def test_coverage_by_sport_and_year(spark, world, covered_folder):
    def get_grouping_keys(activity_id):
        sport = world.activities[activity_id]["activity_type"]
        year = world.start(activity_id) and world.start(activity_id).year
        return (
            ("sport_year", sport, year),
            ("sport", sport, None),
            ("year", None, year),
            ("all", None, None),
        )

    groups = group_by_key(
        ((world.owner(key), route, *grouping_key), key)
        for key, route in world.intervals
        for grouping_key in get_grouping_keys(key)
    )
    expected = {
        key: {"activities": len(ids), "covered_length": world.covered(key[1], ids)}
        for key, ids in groups.items()
    }
    actual = progress.coverage_by_sport_and_year(spark, world.source, covered_folder)
    assert_table(
        actual, "athlete_id route_id level_name sport start_year", expected, 1.0
    )


def test_multi_day_trips(spark, world, covered_folder):
    expected = {}
    for (athlete, route), ids in world.contributors.items():
        trips = []
        for key in sort_by_start_time(world, ids):
            if world.start(key) and world.covered(route, [key]) >= 1000:
                if not trips or world.start(key) - world.start(
                    trips[-1][-1]
                ) > timedelta(hours=36):
                    trips.append([])
                trips[-1].append(key)
        for trip in trips:
            first_start = world.start(trip[0])
            last_start = world.start(trip[-1])
            if last_start - first_start >= timedelta(hours=12):
                row = {
                    "athlete_id": athlete,
                    "first_start": first_start,
                    "last_start": last_start,
                }
                row |= {
                    "activities": len(trip),
                    "covered_length": world.covered(route, trip),
                }
                expected[route, trip[0]] = row
    actual = progress.multi_day_trips(spark, world.source, covered_folder)
    assert_table(actual, "route_id first_activity_id", expected, 1.0)
