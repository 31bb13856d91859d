"""Test that feed reports avoid copying track data. The activity and events are synthetic."""

import pytest

from tests.checks import assert_table
from tests.tables import make_activity, make_event, write_source
from waymeter.operators import changes
from waymeter.reports import feed
from waymeter.schemas import RAW_EVENTS


@pytest.fixture
def source(tmp_path):
    return write_source(
        tmp_path,
        athletes=[{"id": 1}],
        activities=[make_activity(7, [(0.0, 50.0), (0.0, 50.1)], name="first")],
        raw_events=[
            make_event(1, "update", 7, 1, {"title": "third"}, sent=30),
            make_event(2, "update", 7, 1, {"title": "second"}, sent=20),
        ],
    )


def test_body_is_retained_only_for_rejectable_events(spark):
    aspects = ["create", "rename", "update", "delete"]
    raw_events = [make_event(seq, aspect, 7, 1) for seq, aspect in enumerate(aspects)]
    events_df = changes.read_events(spark.createDataFrame(raw_events, RAW_EVENTS.ddl))
    expected_bodies = [raw_events[0]["body"], raw_events[1]["body"], None, None]
    assert_table(
        events_df,
        "seq",
        {seq: {"body": body} for seq, body in enumerate(expected_bodies)},
    )
