"""Test change event processing against a sequential reference replay."""

import pytest

from tests.checks import assert_table, index_by_key, read_stored_rows, version
from tests.plain.events import ReplayState
from waymeter.reports import feed, operations
from waymeter.schemas import (
    ACTIVITIES,
    ATHLETES,
    REJECTED_EVENTS,
)


def assert_matches_replay(spark, output_dir, world):
    assert_table(
        read_stored_rows(spark, output_dir, ACTIVITIES), "id", world.replayed.activities
    )
    assert (
        index_by_key(read_stored_rows(spark, output_dir, ATHLETES), "id").keys()
        == world.replayed.athletes
    )
    rejected = {
        event["seq"]: {"reason": row["reason"], "body": event["body"]}
        for event, row in zip(world.events, world.replayed.outcomes)
        if row["outcome"] == "rejected"
    }
    assert_table(read_stored_rows(spark, output_dir, REJECTED_EVENTS), "seq", rejected)


def test_event_outcomes(spark, world):
    assert_table(
        feed.event_outcomes(spark, world.source),
        "seq",
        index_by_key(world.replayed.outcomes, "seq"),
    )


def test_activity_history(spark, world):
    versions = [row for rows in world.replayed.versions.values() for row in rows]
    key = "id version_no"
    assert_table(
        feed.activity_history(spark, world.source), key, index_by_key(versions, key)
    )


def test_event_order_conflicts(spark, world):
    by_event_time = sorted(
        world.events, key=lambda event: (event.get("event_time", 0), event["seq"])
    )
    final_states = {
        "arrival": world.replayed.activities,
        "sent": ReplayState(world, by_event_time).activities,
    }
    fields = {"owner": "athlete_id", "name": "name", "type": "activity_type"}
    expected = {}
    for key in final_states["arrival"].keys() | final_states["sent"].keys():
        row = {f"in_{ordering}": key in rows for ordering, rows in final_states.items()}
        for ordering, rows in final_states.items():
            row |= {
                f"{ordering}_{name}": rows.get(key, {}).get(field)
                for name, field in fields.items()
            }
        if any(row[f"arrival_{name}"] != row[f"sent_{name}"] for name in fields):
            expected[key] = row
    assert_table(feed.event_order_conflicts(spark, world.source), "id", expected)


def test_refetch_worklist(spark, world):
    expected = {}
    for event, row in zip(world.events, world.replayed.outcomes):
        key = event.get("object_id"), event.get("owner_id")
        if row["reason"] in ("no_fetch", "fetch_failed", "bad_document"):
            failures = expected.get(key, {}).get("failures", 0) + 1
            expected[key] = {
                "failures": failures,
                "last_seq": row["seq"],
                "reason": row["reason"],
            }
        elif event["action"] == "delete" and key in expected:
            expected[key]["reason"] = None
    expected = {
        (activity_id, owner): row
        for (activity_id, owner), row in expected.items()
        if row["reason"]
        and activity_id not in world.replayed.activities
        and owner in world.replayed.athletes
    }
    assert_table(
        operations.refetch_worklist(spark, world.source),
        "activity_id athlete_id",
        expected,
    )


def test_delivery_audit(spark, world):
    expected = {}
    seen_bodies = set()
    max_event_times = {}
    for event in world.events:
        counts = dict.fromkeys(
            ["deliveries", "malformed", "repeats", "late", "overtaken"], 0
        )
        stats = expected.setdefault(
            event["received_at"].date(), counts | {"max_lag_s": None}
        )
        stats["deliveries"] += 1
        stats["malformed"] += not event["valid"]
        stats["repeats"] += event["body"] is not None and event["body"] in seen_bodies
        seen_bodies.add(event["body"])
        if (event_time := event.get("event_time", 0)) > 0:
            lag = int(event["received_at"].timestamp()) - event_time
            object_key = (event["object_type"], event["object_id"])
            stats["late"] += lag > 3600
            stats["max_lag_s"] = (
                lag if stats["max_lag_s"] is None else max(lag, stats["max_lag_s"])
            )
            stats["overtaken"] += max_event_times.get(object_key, 0) > event_time
            max_event_times[object_key] = max(
                event_time, max_event_times.get(object_key, 0)
            )
    assert_table(feed.delivery_audit(spark, world.source), "received_date", expected)
