"""Test the streaming jobs against brute-force reference implementations."""

from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.checks import assert_table, read_stored_rows, version
from tests.plain import events, geometry
from tests.plain.world import group_by_key, activity_route_key
from waymeter.streaming import monitors


def expected_counts(world):
    counts = {}
    for event in world.events:
        epoch_s = event.get("event_time", 0)
        received_at = event["received_at"]
        time = (
            datetime.fromtimestamp(epoch_s, UTC)
            if 1 <= epoch_s <= 4102444800
            else received_at
        )
        key = (
            time.replace(minute=0, second=0, microsecond=0),
            event["action"] or event["reject_reason"],
        )
        row = counts.setdefault(key, {"deliveries": 0, "late": 0})
        row["deliveries"] += 1
        row["late"] += received_at - time > timedelta(hours=1)
    return counts


def expected_first_deliveries(world):
    deduped = {
        event["body"]: event for event in reversed(world.events) if event["action"]
    }
    columns = ("received_at", "action", "object_id", "owner_id", "event_time")
    return {
        event["seq"]: {name: event[name] for name in columns}
        for event in deduped.values()
    }


def expected_fetches(world):
    rows = {}
    for event in world.with_action("create"):
        matches = {}
        for fetch in world.fetches_by_activity.get(event["object_id"], []):
            wait = (fetch["fetched_at"] - event["received_at"]) // timedelta(
                microseconds=1
            )
            if 0 <= wait <= 600e6:
                matches[fetch["fetch_id"]] = {
                    "http_status": fetch["http_status"],
                    "wait_us": wait,
                }
        for fetch_id, row in (
            matches or {None: {"http_status": None, "wait_us": None}}
        ).items():
            rows[event["seq"], fetch_id] = row | {"activity_id": event["object_id"]}
    return rows


def expected_bursts(world):
    accepted = sorted(
        (e for e in world.events if e["action"]), key=lambda e: e["received_at"]
    )
    rows = {}
    for owner, owner_events in group_by_key(
        (e["owner_id"], e) for e in accepted
    ).items():
        bursts = []
        for event in owner_events:
            if not bursts or event["received_at"] - bursts[-1][-1][
                "received_at"
            ] > timedelta(minutes=30):
                bursts.append([])
            bursts[-1].append(event)
        for burst in bursts:
            action_counts = Counter(event["action"] for event in burst)
            row = {
                f"{action}s": action_counts[action]
                for action in ("create", "update", "delete")
            }
            row |= {"last_at": burst[-1]["received_at"], "deliveries": len(burst)}
            rows[owner, burst[0]["received_at"]] = row
    return rows


def compute_coverage(world, activities, athletes, pair_filter=lambda pair: True):
    spans = []
    for activity_id, row in activities.items():
        line = geometry.as_line(row["summary_track"])
        for route in world.near_routes(line):
            if pair_filter((activity_id, route)):
                spans += [
                    ((row["athlete_id"], route), span)
                    for span in world.earned(line, route)
                ]
    covered = {
        key: world.routes[key[1]].ground(group)
        for key, group in group_by_key(spans).items()
    }
    keys = ((athlete, route) for athlete in athletes for route in world.route_lines)
    return {key: {"covered_length": covered.get(key, 0)} for key in keys}


def expected_coverage(world):
    return compute_coverage(world, world.replayed.activities, world.replayed.athletes)


def expected_coverage_maintenance(world):
    activities = world.replayed.activities
    inserted = {
        event["object_id"]
        for event, row in zip(world.events, world.replayed.outcomes)
        if (row["action"], row["outcome"]) == ("create", "applied")
    }
    rows = [
        ((key, route), True)
        for key in inserted & activities.keys()
        for route in world.route_lines
    ]
    rows += [
        (
            activity_route_key(row),
            row["processing_started_at"] is None or row["processed"],
        )
        for row in world.ledger
        if row["activity_id"] in activities and row["activity_id"] not in inserted
    ]
    unclaimed = (row for row in world.ledger if row["processing_started_at"] is None)
    processed = world.pairs(processed=True) | {
        activity_route_key(row) for row in unclaimed if row["processed"] is False
    }
    counts = Counter(
        (activities[key]["athlete_id"], route, state) for (key, route), state in rows
    )
    coverage = compute_coverage(
        world,
        activities,
        world.replayed.athletes,
        lambda pair: pair[0] in inserted or pair in processed,
    )
    return {
        key: row
        | {"completed": counts[*key, True], "still_pending": counts[*key, False]}
        for key, row in coverage.items()
    }


def expected_matches(world):
    valid_ids = sorted(
        (key for key, document in world.documents.items() if document), reverse=True
    )
    expected = {}
    for activity_id, fetch_id in {
        world.fetches[i]["activity_id"]: i for i in valid_ids
    }.items():
        line = geometry.as_line(
            events.decode(world.documents[fetch_id]["map_summary_polyline"])
        )
        for route in world.near_routes(line):
            covered_m = world.routes[route].ground(world.earned(line, route))
            expected[activity_id, route] = {
                "fetch_id": fetch_id,
                "covered_length": covered_m,
            }
    return expected


def test_stream_event_counts(spark, world):
    actual = monitors.stream_event_counts(spark, world.source)
    assert_table(actual, "hour_start outcome", expected_counts(world))


def test_stream_first_deliveries(spark, world):
    actual = monitors.stream_first_deliveries(spark, world.source)
    assert_table(actual, "seq", expected_first_deliveries(world))


def test_stream_create_fetch_join(spark, world):
    actual = monitors.stream_create_fetch_join(spark, world.source)
    assert_table(actual, "seq fetch_id", expected_fetches(world))


def test_stream_owner_bursts(spark, world, folder):
    actual = monitors.stream_owner_bursts(spark, world.source, folder)
    assert_table(actual, "owner_id first_at", expected_bursts(world))
    assert read_stored_rows(spark, folder, monitors.FINISHED_BURSTS)
