"""Reference model that loads input tables into Python and derives results by brute force."""

from collections import defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from tests.plain import events, geometry


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def activity_route_key(row):
    return row["activity_id"], row["route_id"]


class ReferenceModel:
    def __init__(self, source):
        self.source = str(source)
        self.athletes = {row["id"] for row in self.table("athletes")}
        self.activities = {row["id"]: row for row in self.table("activities")}
        self.route_lines = {
            row["id"]: geometry.as_line(row["track"]) for row in self.table("routes")
        }
        self.ledger = self.table("processing")

    def table(self, name):
        return pq.read_table(f"{self.source}/{name}.parquet").to_pylist()

    def owner(self, activity_id):
        return self.activities[activity_id]["athlete_id"]

    def start(self, activity_id):
        return self.activities[activity_id]["start_date"]

    def pairs(self, processed):
        return {
            activity_route_key(row)
            for row in self.ledger
            if row["processed"] is processed
        }

    @cached_property
    def routes(self):
        lines = self.route_lines.items()
        return {
            key: geometry.Route(line)
            for key, line in lines
            if geometry.is_valid_line(line)
        }

    @cached_property
    def tracks(self):
        lines = {
            key: geometry.as_line(row["summary_track"])
            for key, row in self.activities.items()
        }
        return {
            key: line for key, line in lines.items() if geometry.is_valid_line(line)
        }

    def near_routes(self, line, radius=200):
        """Return the distance to each route within ``radius``, using simplified geometries."""
        simplified = geometry.simplify(line) if geometry.is_valid_line(line) else None
        distances = {
            key: geometry.min_line_distance(simplified, route.outline, radius)
            for key, route in self.routes.items()
            if simplified and route.outline
        }
        return {
            key: distance for key, distance in distances.items() if distance <= radius
        }

    def clip(self, parts, route_id, radius=200):
        route = self.routes[route_id].array
        return [piece for part in parts for piece in geometry.clip(part, route, radius)]

    def sections_of(self, pieces, route_id):
        """Map piece numbers to (start fraction, end fraction, start measure, end measure)."""
        sections = {}
        for piece_no, piece in enumerate(pieces, 1):
            low, high = sorted(
                self.routes[route_id].locate(endpoint)[2:]
                for endpoint in (piece[0], piece[-1])
            )
            if high[0] - low[0] > 1e-12:
                sections[piece_no] = low[0], high[0], low[1], high[1]
        return sections

    def earned(self, line, route_id, radius=200):
        """Return the route measure intervals a line covers, assuming it is relevant to the route."""
        sections = self.sections_of(
            self.clip(geometry.node(line), route_id, radius), route_id
        )
        return [section[2:] for section in sections.values()]

    @cached_property
    def relevant(self):
        return {
            (activity_id, route_id): distance
            for activity_id, line in self.tracks.items()
            for route_id, distance in self.near_routes(line).items()
        }

    @cached_property
    def distances(self):
        """Distances between unsimplified tracks for activity-route pairs within 1 km."""
        return {
            (activity_id, route_id): distance
            for activity_id, line in self.tracks.items()
            for route_id, route in self.routes.items()
            if (distance := geometry.min_line_distance(line, route.array, 1000)) <= 1000
        }

    @cached_property
    def parts(self):
        return {key: geometry.node(line) for key, line in self.tracks.items()}

    @cached_property
    def pieces(self):
        return {
            (key, route): self.clip(self.parts[key], route)
            for key, route in self.relevant
        }

    @cached_property
    def sections(self):
        return {
            pair: self.sections_of(pieces, pair[1])
            for pair, pieces in self.pieces.items()
        }

    @cached_property
    def intervals(self):
        """Route measure intervals for each activity-route pair with at least one section."""
        return {
            pair: [section[2:] for section in sections.values()]
            for pair, sections in self.sections.items()
            if sections
        }

    @cached_property
    def contributors(self):
        """IDs of activities with at least one section, grouped by owner and route."""
        return group_by_key(
            ((self.owner(key), route), key) for key, route in self.intervals
        )

    def marks(self, route_id, activity_ids):
        return [
            span
            for key in activity_ids
            for span in self.intervals.get((key, route_id), [])
        ]

    def covered(self, route_id, activity_ids):
        intervals = self.marks(route_id, activity_ids)
        return self.routes[route_id].ground(intervals) if intervals else 0.0

    def stats(self, pair_filter=lambda pair: True):
        """Return covered length per athlete and route, using pairs that pass ``pair_filter``."""
        return {
            (athlete_id, route_id): self.covered(
                route_id,
                [
                    activity_id
                    for activity_id in self.contributors.get((athlete_id, route_id), [])
                    if pair_filter((activity_id, route_id))
                ],
            )
            for athlete_id in self.athletes
            for route_id in self.route_lines
        }

    @cached_property
    def events(self):
        classified = []
        for row in sorted(self.table("raw_events"), key=lambda row: row["seq"]):
            event = events.parse_event(row["body"])
            action, reason = events.classify_event(event)
            classification = {
                "valid": event is not None,
                "action": action,
                "reject_reason": reason,
            }
            classified.append(row | (event or {}) | classification)
        return classified

    def with_action(self, action):
        return [event for event in self.events if event["action"] == action]

    @cached_property
    def fetches(self):
        return {row["fetch_id"]: row for row in self.table("activity_docs")}

    @cached_property
    def fetches_by_activity(self):
        sorted_fetches = sorted(
            self.fetches.values(), key=lambda row: (row["fetched_at"], row["fetch_id"])
        )
        return group_by_key((row["activity_id"], row) for row in sorted_fetches)

    @cached_property
    def documents(self):
        """Parsed documents of successful fetches by fetch ID; None for invalid documents."""
        successful = (row for row in self.fetches.values() if row["http_status"] == 200)
        return {
            row["fetch_id"]: events.parse_document(row["body"]) for row in successful
        }

    def answer(self, event):
        """Resolve a create event to (fetch, failure reason, activity row)."""
        fetches = self.fetches_by_activity.get(event["object_id"], [])
        fetch = next(
            (row for row in fetches if row["fetched_at"] >= event["received_at"]), None
        )
        if not fetch or fetch["http_status"] != 200:
            return fetch, "fetch_failed" if fetch else "no_fetch", None
        if not (document := self.documents[fetch["fetch_id"]]):
            return fetch, "bad_document", None
        return (
            fetch,
            None,
            events.normalize_activity(fetch, document)
            | {"athlete_id": event["owner_id"]},
        )

    @cached_property
    def replayed(self):
        return events.ReplayState(self, self.events)
