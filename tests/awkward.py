"""Generate a small source dataset with hot keys and edge-case rows. All data is synthetic,
including the deliberately malformed payloads."""

import math
import random

from tests.plain.events import encode
from tests.tables import (
    BASE_TIME,
    make_activity,
    timestamp_at,
    make_event,
    make_fetch,
    write_source,
)

NAN, DAY = math.nan, 86_400
ATHLETE_IDS = [1, 2, 3, 4, 5, 6, -7, 8]
CLUB, STRANGER = 1, 99

EDGE_CASE_EVENT_BODIES = [
    None,
    "",
    "null",
    "{}",
    " \t{}\r\n",
    "{} x",
    "{}]",
    "{},{}",
    '{},{"end":0}]}',
    "[{}]",
    "\ufeff{}",
    "{'object_id': 1}",
    '{"object_id": 1,}',
    '{"object_id": 01}',
    '{"object_id": NaN}',
    '{"object_id": 1.0}',
    '{"object_id": 1e3}',
    '{"object_id": "1"}',
    '{"object_id": true}',
    '{"object_id": -0, "owner_id": -9223372036854775808, "event_time": 9223372036854775807}',
    '{"object_id": 9223372036854775808}',
    '{"object_id": "x", "OBJECT_ID": 5, "owner_id": 3, "owner_id": null}',
    '{"\\u006fbject_id": 6, "object_\u0131d": "ignored", "extra": {"a": 1, "a": [2, {"b": null}]}}',
    '{"object_type": 5}',
    '{"object_type": "Activity ", "aspect_type": "~create"}',
    '{"extra": [1,], "object_id": 2}',
    '{"extra": "bad \\q escape", "object_id": 2}',
    '{"extra": "raw\ttab"}',
    '{"extra": {"a": tru}, "object_id": 2}',
    r'{"updates": {"title": "\ud83d, \uDE00\ud83d\ude00 and \\ud83d"}}',
    '{"updates": []}',
    '{"updates": "{}"}',
    '{"updates": {"": 1.5, "\\"": [], "é": {}, "\\ud83d\\ude00": null, "\uffee": "~"}}',
    '{"updates": {"Title": "x"}, "a,~object_id": 4}',
    '{"updates": {"title": 1, "title": "last \\\\\\" \\n", "private": true, "authorized": false}}',
]

EDGE_CASE_DOCUMENTS = [
    None,
    "{}",
    '{"name": "cut',
    '{"NAME": "upper", "Map": {"Summary_Polyline": "_p~iF~ps|U_ulLnnqC", "polyline": "??"}}',
    '{"name": 5}',
    '{"distance": "5"}',
    '{"distance": 1e2, "elev_low": -0.5, "calories": 123456789012345678901234567890}',
    '{"moving_time": 5.0}',
    '{"trainer": "true"}',
    '{"trainer": true, "athlete": null, "map": null, "start_latlng": null, "start_date": null}',
    '{"athlete": 5}',
    '{"athlete": {"id": "5"}}',
    '{"map": {"id": 5}}',
    '{"map": []}',
    '{"start_latlng": [1], "end_latlng": [1, 2.5, 3]}',
    '{"start_latlng": ["1", 2]}',
    '{"start_latlng": [[1], 2]}',
    '{"start_latlng": {}}',
    '{"start_date": "2024-02-29T23:59:59.1234567-23:30"}',
    '{"start_date_local": "1969-01-01T00:00:00.5+02:00"}',
    *(
        f'{{"start_date": "{text}"}}'
        for text in ("", "2023-02-29T00:00:00Z", "2024-01-01T00:00:00")
    ),
    *(
        f'{{"start_date_local": "2024-01-01{text}"}}'
        for text in ("T00:00:001Z", " 00:00:00Z", "T25:00:00Z")
    ),
    *(
        {"map": {"summary_polyline": text, "polyline": "????"}}
        for text in ("?", "??_", "? ", "é?", "??\n", "~~~~~~^~~~~~~^", "~~~~~~~??")
    ),
]


def write_edge_case_source(folder):
    rng = random.Random(11)
    routes = _routes()
    activities = _generate_activities(rng, routes)
    events, docs = _generate_event_feed(rng, activities)
    invalid_routes = {
        "null": None,
        "empty": [],
        "dot": [(1.0, 1.0)] * 2,
        "polar": [(0.0, 80.0), (0.0, 86.0)],
    }
    return write_source(
        folder,
        athletes=[{"id": athlete_id} for athlete_id in ATHLETE_IDS],
        routes=[
            {"id": route_id, "track": track}
            for route_id, track in (routes | invalid_routes).items()
        ],
        activities=activities,
        processing=_generate_ledger(rng, activities, [*routes, "null", "gone"]),
        raw_events=events,
        activity_docs=docs,
    )


def _sample_curve(num_segments, curve):
    return [
        tuple(round(coord, 6) for coord in curve(i / num_segments))
        for i in range(num_segments + 1)
    ]


def _routes():
    tau = 2 * math.pi
    wave = _sample_curve(90, lambda t: (-0.1 + 0.22 * t, 50 + 0.006 * math.sin(23 * t)))
    spur = _sample_curve(
        10, lambda t: (wave[40][0] + 0.002 * t * t, wave[40][1] + 0.015 * t)
    )
    return {
        "wave": wave[:20] + wave[19:],
        "spur": wave[25:40] + spur + spur[-2::-1] + wave[41:55],
        "ring": _sample_curve(
            40, lambda t: (36.01 + 0.012 * math.cos(tau * t), 0.012 * math.sin(tau * t))
        ),
        "eight": _sample_curve(
            60,
            lambda t: (
                139 + 0.02 * math.cos(tau * t),
                -33 + 0.008 * math.sin(2 * tau * t),
            ),
        ),
        "far north: é/1": _sample_curve(6, lambda t: (20 + 0.5 * t, 78 + 0.09 * t * t)),
    }


def _generate_activities(rng, routes):
    tracks = []
    for _ in range(60):
        route = rng.choice(list(routes.values()))
        route_points = route + route[1:] if route[0] == route[-1] else route
        start_index, noise = rng.randrange(len(route) - 3), rng.choice(
            [0.0002, 0.0002, 0.0015]
        )
        track = [
            (round(x + rng.gauss(0, noise), 5), round(y + rng.gauss(0, noise), 5))
            for x, y in route_points[start_index : start_index + rng.randint(4, 45)]
        ]
        tracks.append(
            rng.choice([track, track[::-1], track + track[::-1], track + track[:1]])
        )
    tracks += [tracks[0]] * 12
    for base in (tracks[1], tracks[1][:1] + tracks[1][:0:-1]):
        tracks += [
            [(round(x + rng.gauss(0, 2e-4), 5), y) for x, y in base] for _ in range(14)
        ]
    tracks += [
        routes["wave"],
        routes["ring"],
        [(0.0, 0.0), *routes["wave"][5:12]],
        [(0.0, 50.0), (0.0004, 50.0), (0.0004, 50.0004), (0.0, 50.0)],
        [(5.0, 5.0), (5.0, 5.03), (5.02, 5.03)],
    ]
    tracks += [None, [], [(1.0, 2.0)], [(1.0, 2.0)] * 3, [(0.0, 50.0), None]]
    tracks += [
        [(0.0, 50.0), (invalid_lon, 50.1)]
        for invalid_lon in (None, NAN, 181.0, math.inf)
    ]
    rows = []
    for activity_id, track in enumerate(tracks, -3):
        in_cluster = activity_id % 3 == 0
        stddev = rng.choice([0, 0.0001, 0.001]) if in_cluster else 0.004
        start_point = (10 + rng.gauss(0, stddev), 45 + rng.gauss(0, stddev))
        seconds = (
            rng.choice([0, 0, 60, 120, 300, 301])
            if in_cluster
            else rng.randrange(240) * DAY / 4
        )
        rows.append(
            make_activity(
                activity_id,
                track,
                owner=(
                    CLUB
                    if 57 <= activity_id < 97
                    else rng.choice([*ATHLETE_IDS[:-1], CLUB, STRANGER])
                ),
                name=rng.choice(["Walk", "", " é\n", None]),
                distance=rng.choice([4000.0, 9000.0, 500.5, 0.0, NAN, math.inf, None]),
                moving_time=rng.choice([1800, 1800, 2400, 3600, 20, 0, -5, None]),
                total_elevation_gain=rng.choice([10.0, 250.0, NAN, None]),
                activity_type=rng.choice(["Run", "Run", "Hike", "run", "", None]),
                start_date=(
                    None if activity_id % 13 == 1 else timestamp_at(seconds - 30 * DAY)
                ),
                local_tz=rng.choice(
                    [
                        "(GMT) Pacific/Auckland",
                        "(GMT) PST",
                        "x +05:00",
                        "Asia/Tokyo",
                        None,
                    ]
                ),
                start_latlng=rng.choice(
                    [start_point] * 9 + [None, (0.0, 0.0), (NAN, 1.0), (0.2, 50.1)]
                ),
                end_latlng=track[-1] if track else None,
                external_id=rng.choice(["a.fit", "a.fit", "", None]),
            )
        )
    return rows


def _generate_ledger(rng, activities, route_ids):
    activity_ids = [row["id"] for row in activities] + [5000]
    return [
        {
            "id": f"{rng.choice('aBé')}{i}",
            "activity_id": rng.choice(activity_ids),
            "route_id": rng.choice(route_ids),
            "processed": rng.choice([True, True, False, False, None]),
            "processing_started_at": rng.choice(
                [
                    None,
                    None,
                    timestamp_at(-3600),
                    timestamp_at(-3600.5),
                    timestamp_at(-DAY),
                ]
            ),
            "created_at": rng.choice(
                [None, timestamp_at(-DAY), timestamp_at(-rng.randrange(9) * DAY)]
            ),
        }
        for i in range(900)
    ]


def _generate_event_feed(rng, activities):
    """Generate events that reuse a few ids across owners to cover every lifecycle transition."""
    owners = {row["id"]: row["athlete_id"] for row in activities}
    tracks = [row["summary_track"] for row in activities[:30]]
    events, docs, seconds = [], [], 0
    for seq in range(-5, 1500, 3):
        seconds += rng.choice([0, 0, 1, 600, 1800, 1801])
        activity_id = rng.choice(
            [2, 2, 900, 900, 901, rng.randrange(40), rng.randrange(902, 930)]
        )
        owner_id = rng.choice(
            [1, 2, 3, owners.get(activity_id, 4), owners.get(activity_id, 5)]
        )
        time_kwargs = {
            "seconds": seconds,
            "sent": int(BASE_TIME.timestamp())
            + seconds
            - rng.choice([0, 0, 3600, 9000]),
        }
        aspect = rng.choice(
            ["create", "create", "update", "update", "delete", "delete", "move"]
        )
        updates = {
            "title": rng.choice(["Walk", "", "New", "New", 5, None]),
            "type": rng.choice(["Run", "Hike", "Hike", False]),
            "private": "true",
        }
        updates = {name: value for name, value in updates.items() if rng.random() < 0.5}
        if seq > 700 and rng.random() < 0.06:
            deauthorized_id = rng.choice([3, 5, 8, STRANGER, 77])
            auth_update = {"authorized": rng.choice(["false"] * 5 + [False])}
            events.append(
                make_event(
                    seq,
                    "update",
                    deauthorized_id,
                    rng.choice([deauthorized_id] * 5 + [2]),
                    auth_update,
                    "athlete",
                    **time_kwargs,
                )
            )
            continue
        events.append(
            make_event(seq, aspect, activity_id, owner_id, updates, **time_kwargs)
        )
        if rng.random() < 0.15:
            events.append(
                rng.choice(events)
                | {"seq": seq + 1, "received_at": timestamp_at(seconds)}
            )
        if aspect == "create" and rng.random() < 0.8:
            track = rng.choice(tracks)
            polylines = {
                "summary_polyline": encode(track[::2]),
                "polyline": encode(track),
            }
            body = rng.choice(
                [{"name": f"Outing {seq}", "sport_type": "Run", "map": polylines}] * 8
                + ["{"]
            )
            delay = rng.choice([0, 0, 1, 600, 601])
            docs += [
                make_fetch(
                    seq,
                    activity_id,
                    seconds + delay,
                    body,
                    rng.choice([200] * 8 + [500]),
                )
            ] * rng.choice([1, 2])
    for i, body in enumerate(EDGE_CASE_EVENT_BODIES * 2):
        events.append(
            {"seq": 2000 + i, "received_at": timestamp_at(seconds + i), "body": body}
        )
    docs += [
        make_fetch(2000 + i, 950 + i, seconds, body)
        for i, body in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    rng.shuffle(events)
    return events, docs
