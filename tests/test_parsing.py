"""Test event and document parsing against Python's JSON module."""

from tests.checks import assert_table, read_stored_rows
from tests.plain import events
from tests.tables import make_fetch, write_source
from waymeter.plans import parsing
from waymeter.schemas import REJECTED_EVENTS

EVENT_COLUMNS = (
    "object_type",
    "object_id",
    "aspect_type",
    "owner_id",
    "subscription_id",
    "event_time",
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
}


def test_parse_events(spark, world, folder):
    expected = {
        event["seq"]: {name: event.get(name) for name in ("valid", *EVENT_COLUMNS)}
        | {"update_keys": sorted(event["updates"]) if event["valid"] else None}
        for event in world.events
    }
    assert_table(parsing.parse_events(spark, world.source, folder), "seq", expected)
    malformed = {e["seq"]: {"body": e["body"]} for e in world.events if not e["valid"]}
    assert_table(
        read_stored_rows(spark, folder, parsing.QUARANTINED_EVENTS), "seq", malformed
    )


def test_classify_events(spark, world, folder):
    columns = ("object_id", "owner_id", "action", "reject_reason")
    expected = {
        event["seq"]: {name: event.get(name) for name in columns}
        for event in world.events
    }
    assert_table(parsing.classify_events(spark, world.source, folder), "seq", expected)
    rejected = {
        event["seq"]: {"body": event["body"], "reason": event["reject_reason"]}
        for event in world.with_action(None)
    }
    assert_table(read_stored_rows(spark, folder, REJECTED_EVENTS), "seq", rejected)


def test_extract_updates(spark, world):
    expected = {}
    for event in world.events:
        for key, value in event.get("updates", {}).items():
            json_type = (
                "null" if value is None else JSON_TYPES.get(type(value), "object")
            )
            is_valid_by_key = {
                "title": json_type == "string",
                "type": json_type == "string",
            }
            is_valid_by_key |= {
                "private": json_type == "boolean",
                "authorized": value == "false",
            }
            expected[event["seq"], key] = {
                "json_type": json_type,
                "text_value": value if json_type == "string" else None,
                "bool_value": value if json_type == "boolean" else None,
                "verdict": {True: "valid", False: "invalid", None: "unknown_key"}[
                    is_valid_by_key.get(key)
                ],
            }
    assert_table(
        parsing.extract_updates(spark, world.source), "seq update_key", expected
    )


def test_parse_activity_docs(spark, world, folder):
    actual_df = parsing.parse_activity_docs(spark, world.source, folder)
    expected = {
        key: (document or dict.fromkeys(actual_df.columns[3:]))
        | {
            "valid": document is not None,
            "activity_id": world.fetches[key]["activity_id"],
        }
        for key, document in world.documents.items()
    }
    assert_table(actual_df, "fetch_id", expected)
    quarantined = {
        key: row for key, row in world.fetches.items() if not world.documents.get(key)
    }
    assert_table(
        read_stored_rows(spark, folder, parsing.QUARANTINED_FETCHES),
        "fetch_id",
        quarantined,
    )


def test_numeric_overflow_invalidates_document(spark, tmp_path, folder):
    # The document bodies are synthetic.
    overflow_literal = "1" + "0" * 400
    invalid = [
        '{"start_latlng":[1e999,2]}',
        '{"start_latlng":[1,2,1e999]}',
        '{"calories":-2e308}',
    ]
    invalid += [
        f'{{"distance":{overflow_literal}}}',
        f'{{"start_latlng":[{overflow_literal},2]}}',
    ]
    valid = ['{"distance":1e308,"end_latlng":[-1.7e308,1e-999]}', '{"distance":1e-999}']
    valid += [f'{{"unknown":[1e999,{overflow_literal}],"map":{{"unknown":1e999}}}}']
    bodies = dict(enumerate(invalid + valid))
    source = write_source(
        tmp_path, activity_docs=[make_fetch(n, n, 0, bodies[n]) for n in bodies]
    )
    documents = {key: events.parse_document(body) for key, body in bodies.items()}
    assert [body for key, body in bodies.items() if documents[key]] == valid
    expected = {
        key: (document or {}) | {"valid": bool(document)}
        for key, document in documents.items()
    }
    assert_table(
        parsing.parse_activity_docs(spark, source, folder), "fetch_id", expected
    )
    quarantined = dict.fromkeys(invalid, {"reason": "bad_document"})
    assert_table(
        read_stored_rows(spark, folder, parsing.QUARANTINED_FETCHES),
        "body",
        quarantined,
    )


def test_decode_tracks(spark, world):
    expected = {}
    for key, document in world.documents.items():
        for kind, field in (
            ("summary", "map_summary_polyline"),
            ("full", "map_polyline"),
        ):
            if document:
                track = events.decode(document[field])
                status = "ok" if track else "malformed" if document[field] else "empty"
                expected[key, kind] = {
                    "status": status,
                    "track": track,
                    "points": track and len(track),
                }
    assert_table(parsing.decode_tracks(spark, world.source), "fetch_id kind", expected)


def test_normalize_activities(spark, world):
    expected = {
        key: events.normalize_activity(world.fetches[key], document)
        for key, document in world.documents.items()
        if document
    }
    assert_table(
        parsing.normalize_activities(spark, world.source), "fetch_id", expected
    )


def test_enrich_creates(spark, world):
    expected = {}
    for event in world.with_action("create"):
        fetch, failure_reason, _ = world.answer(event)
        expected[event["seq"]] = {
            "activity_id": event["object_id"],
            "owner_id": event["owner_id"],
            "fetch_id": fetch and fetch["fetch_id"],
            "http_status": fetch and fetch["http_status"],
            "outcome": (
                (failure_reason or "ok")
                if event["owner_id"] in world.athletes
                else "unknown_owner"
            ),
        }
    assert_table(parsing.enrich_creates(spark, world.source), "seq", expected)
