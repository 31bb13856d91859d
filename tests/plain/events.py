"""Reference event parsing with Python's json module, and sequential event replay."""

import json
import math
import re
from datetime import UTC, datetime
from string import ascii_lowercase, ascii_uppercase

INTEGER_FIELDS = """id upload_id moving_time elapsed_time achievement_count kudos_count comment_count
    athlete_count photo_count total_photo_count workout_type max_watts weighted_average_watts"""
NUMBER_FIELDS = """distance total_elevation_gain elev_high elev_low average_speed max_speed kilojoules
    average_watts calories"""
STRING_FIELDS = """external_id name type sport_type timezone upload_id_str gear_id description
    device_name embed_token"""
BOOLEAN_FIELDS = (
    "trainer commute manual private flagged has_kudoed hide_from_home device_watts"
)
PASSTHROUGH_FIELDS = """name distance moving_time elapsed_time total_elevation_gain start_date elev_high
    elev_low external_id"""


class JsonMembers(tuple):
    """A JSON object's key-value pairs, preserving order and duplicate keys."""


def refuse(value):
    raise ValueError(value)


def require_type(value, expected_type):
    if value is None:
        return expected_type()
    if expected_type is float and type(value) in (int, float):
        return number if math.isfinite(number := float(str(value))) else refuse(value)
    in_range = (
        expected_type is not int or type(value) is not int or -(2**63) <= value < 2**63
    )
    return value if type(value) is expected_type and in_range else refuse(value)


def to_lowercase_dict(members):
    to_lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    return {
        key.translate(to_lower): value
        for key, value in require_type(members, JsonMembers)
    }


def replace_surrogates(value):
    return (
        re.sub("[\ud800-\udfff]", "\ufffd", value) if isinstance(value, str) else value
    )


def load(body):
    def to_members(pairs):
        return JsonMembers(
            (replace_surrogates(key), replace_surrogates(value)) for key, value in pairs
        )

    value = json.loads(body or "", object_pairs_hook=to_members, parse_constant=refuse)
    return refuse(body) if value is None else to_lowercase_dict(value)


def parse_event(body):
    schema = dict.fromkeys(
        ["object_id", "owner_id", "subscription_id", "event_time"], int
    )
    schema |= {"object_type": str, "aspect_type": str, "updates": JsonMembers}
    try:
        members = load(body)
        event = {
            name: require_type(members.get(name), dtype)
            for name, dtype in schema.items()
        }
    except ValueError:
        return None
    return event | {"updates": dict(event["updates"])}


def classify_event(event):
    """Return (action, reject_reason) for an event; exactly one of them is None."""
    if event is None:
        return None, "malformed"
    aspect = event["aspect_type"]
    updates = event["updates"]
    if event["object_type"] == "activity":
        if aspect not in ("create", "update", "delete"):
            return None, "unknown_aspect"
        for key in ("title", "type"):
            if aspect == "update" and not isinstance(updates.get(key, ""), str):
                return None, f"bad_{key}"
        return aspect, None
    if event["object_type"] != "athlete":
        return None, "unknown_object"
    if aspect != "update":
        return None, "unknown_aspect"
    if updates.get("authorized") != "false":
        return None, "bad_authorized"
    if event["owner_id"] != event["object_id"]:
        return None, "owner_mismatch"
    return "deauthorize", None


def parse_time(text):
    if text is None:
        return None
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
    return (
        datetime.fromisoformat(text)
        if re.fullmatch(pattern, require_type(text, str))
        else refuse(text)
    )


def parse_document(body):
    try:
        members = load(body)
        document = {
            name: require_type(members.get(name), dtype)
            for names, dtype in (
                (INTEGER_FIELDS, int),
                (NUMBER_FIELDS, float),
                (STRING_FIELDS, str),
                (BOOLEAN_FIELDS, bool),
            )
            for name in names.split()
        }
        for name in ("start_latlng", "end_latlng"):
            coords = [
                require_type(item, float)
                for item in require_type(members.get(name), list)
            ]
            document[name] = [*coords, 0.0, 0.0][:2]
        document["athlete_id"] = require_type(
            to_lowercase_dict(members.get("athlete")).get("id"), int
        )
        for name in ("id", "polyline", "summary_polyline"):
            document[f"map_{name}"] = require_type(
                to_lowercase_dict(members.get("map")).get(name), str
            )
        instant, local = (
            parse_time(members.get(n)) for n in ("start_date", "start_date_local")
        )
    except ValueError:
        return None
    document["start_date"] = instant and instant.astimezone(UTC)
    document["start_date_local"] = local and local.replace(tzinfo=None)
    return document


def encode(line):
    encoded, previous = "", (0, 0)
    for lon, lat in line:
        scaled = round(lat * 1e5), round(lon * 1e5)
        for new, old in zip(scaled, previous):
            value = 2 * (new - old) if new >= old else 2 * (old - new) - 1
            while value >= 32:
                encoded = encoded + chr(value % 32 + 95)
                value = value // 32
            encoded += chr(value + 63)
        previous = scaled
    return encoded


def decode(encoded):
    """Decode a polyline into a list of points, or return None if it is empty or malformed."""
    coords, chunks = [], []
    for character in encoded:
        chunks.append(ord(character) - 63)
        if not 0 <= chunks[-1] < 64 or len(chunks) > 7:
            return None
        if chunks[-1] < 32:
            value = sum(chunk % 32 * 32**i for i, chunk in enumerate(chunks))
            delta = -(value + 1) // 2 if value % 2 else value // 2
            coords.append(delta + (coords[-2] if len(coords) > 1 else 0))
            chunks = []
    if chunks or len(coords) % 2:
        return None
    return [
        {"lon": x / 1e5, "lat": y / 1e5} for y, x in zip(coords[::2], coords[1::2])
    ] or None


def normalize_activity(fetch, document):
    row = {name: document[name] for name in PASSTHROUGH_FIELDS.split()}
    for name in ("start_latlng", "end_latlng"):
        row[name] = {"lon": document[name][1], "lat": document[name][0]}
    return row | {
        "id": fetch["activity_id"],
        "activity_type": document["sport_type"],
        "local_tz": document["timezone"],
        "summary_track": decode(document["map_summary_polyline"]),
    }


class ReplayState:
    """The tables, event outcomes and activity versions after applying events in a given order."""

    def __init__(self, world, events):
        self.world = world
        self.athletes = set(world.athletes)
        self.activities = {}
        self.versions = {}
        self.outcomes = []
        for row in world.activities.values():
            self.begin(row, None)
        for event in events:
            outcome, reason, affected_count = self.apply(event)
            self.outcomes.append(
                {"seq": event["seq"], "action": event["action"], "outcome": outcome}
                | {"reason": reason, "activities_touched": affected_count}
            )

    def begin(self, row, seq):
        self.activities[row["id"]] = row
        versions = self.versions.setdefault(row["id"], [])
        versions.append(
            {name: row[name] for name in ("id", "athlete_id", "name", "activity_type")}
            | {
                "version_no": len(versions) + 1,
                "from_seq": seq,
                "to_seq": None,
                "ended_by": None,
            }
        )

    def end(self, activity_id, event):
        del self.activities[activity_id]
        self.versions[activity_id][-1] |= {
            "to_seq": event["seq"],
            "ended_by": event["action"],
        }

    def apply(self, event):
        if event["reject_reason"]:
            return "rejected", event["reject_reason"], 0
        action = event["action"]
        owner = event["owner_id"]
        updates = event["updates"]
        row = self.activities.get(event["object_id"])
        if action == "deauthorize":
            owned_ids = [
                key
                for key, activity in self.activities.items()
                if activity["athlete_id"] == owner
            ]
            if owner not in self.athletes and not owned_ids:
                return "ignored", "no_athlete", 0
            self.athletes.discard(owner)
            for activity_id in owned_ids:
                self.end(activity_id, event)
            return "applied", None, len(owned_ids)
        if action == "create":
            _, error, new_row = self.world.answer(event)
            if owner not in self.athletes or error:
                return (
                    "rejected",
                    error if owner in self.athletes else "unknown_owner",
                    0,
                )
            if row:
                return "ignored", "exists", 0
            self.begin(new_row, event["seq"])
        elif action == "update" and not {"title", "type"} & set(updates):
            return "ignored", "empty_update", 0
        elif not row or row["athlete_id"] != owner:
            return "ignored", "wrong_owner" if row else "no_activity", 0
        elif action == "delete":
            self.end(row["id"], event)
        else:
            name = updates.get("title", row["name"])
            activity_type = updates.get("type", row["activity_type"])
            if (name, activity_type) != (row["name"], row["activity_type"]):
                self.end(row["id"], event)
                self.begin(
                    row | {"name": name, "activity_type": activity_type}, event["seq"]
                )
        return "applied", None, 1
