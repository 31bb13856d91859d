"""Applying change events by type: creates, updates, deletes or deauthorizations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from waymeter.execution import checkpoint, run_concurrently, measured, union_all
from waymeter.functions.sql import aliased_exprs
from waymeter.operators.documents import (
    HTTP_OK,
    extract_activity_fields,
    parse_activity_docs,
    with_decoded_track,
)
from waymeter.operators.events import classify_events, get_rejected_events
from waymeter.operators.ordered import OrderedScan
from waymeter.schemas import ACTIVITIES

# Join key for updates and deletes, which must match both the activity's id and its owner.
ID_OWNER_KEY = ["id", "athlete_id"]


@dataclass(frozen=True)
class ChangeLog:
    """Classified events joined with their fetched documents.

    ``events`` has the object as ``id`` and the owner as ``athlete_id``. ``creates`` holds the
    create events with ``fetch_id``, ``http_status`` and any ``fetch_problem``. ``documents`` holds
    the output of ``extract_activity_fields`` for the fetches, and ``scan`` is the scan strategy
    for events grouped by ``id``.
    """

    events: DataFrame
    creates: DataFrame
    documents: DataFrame
    scan: OrderedScan

    def rejected(self, enriched_creates: DataFrame) -> DataFrame:
        """Return the events rejected during classification and creates with a ``reject_reason``."""
        return get_rejected_events(self.events).union(
            get_rejected_events(enriched_creates)
        )


def read_events(raw_events: DataFrame) -> DataFrame:
    """Classify and checkpoint events, keeping the columns that downstream jobs need.

    ``body`` dominates the row size, so it is kept only for rejected events and for creates, which
    may still be rejected later.
    """
    body_expr = "if(reject_reason IS NOT NULL OR action = 'create', body, NULL) AS body"
    return checkpoint(
        classify_events(raw_events).selectExpr(
            *(body_expr if name == "body" else name for name in raw_events.columns),
            "object_type",
            "object_id AS id",
            "owner_id AS athlete_id",
            "event_time",
            "action",
            "reject_reason",
            "title",
            "sport",
        )
    )


def read_change_log(raw_events: DataFrame, docs: DataFrame) -> ChangeLog:
    events = read_events(raw_events)
    creates = events.filter("action = 'create'")
    fetches = measured(creates.selectExpr("id AS activity_id").distinct()).select_from(
        docs
    )

    def match_fetches() -> tuple[OrderedScan, DataFrame]:
        ids = (
            events.filter("action IS NOT NULL")
            .select("id")
            .union(fetches.select("activity_id"))
        )
        scan = OrderedScan.suited_to(ids, ["id"])
        return scan, checkpoint(_with_next_fetch(creates, fetches, scan))

    (scan, creates_with_fetch), documents = run_concurrently(
        docs.sparkSession,
        match_fetches,
        lambda: checkpoint(extract_activity_fields(parse_activity_docs(fetches))),
    )
    fetch_problem_expr = f"""CASE WHEN fetch_id IS NULL THEN 'no_fetch'
        WHEN http_status != {HTTP_OK} THEN 'fetch_failed'
        WHEN is_valid IS NULL THEN 'bad_document' END"""
    creates_with_validity = creates_with_fetch.join(
        documents.selectExpr("fetch_id", "true AS is_valid"), "fetch_id", "left"
    )
    creates = creates_with_validity.selectExpr(
        "* EXCEPT (is_valid)", f"{fetch_problem_expr} AS fetch_problem"
    )
    return ChangeLog(events, creates, documents, scan)


def _with_next_fetch(
    creates: DataFrame, fetches: DataFrame, scan: OrderedScan
) -> DataFrame:
    """As-of join each create to its activity's first fetch at or after ``received_at``."""
    timeline = union_all(
        creates.selectExpr("*", "received_at AS at", "false AS is_fetch"),
        fetches.selectExpr(
            "activity_id AS id",
            "fetched_at AS at",
            "true AS is_fetch",
            "struct(fetched_at, fetch_id, http_status) AS fetched",
        ),
    )
    scanned_df = scan.with_earlier(
        timeline,
        ["id"],
        ["at", "is_fetch"],
        descending=True,
        following=("min", "fetched"),
    )
    return scanned_df.filter("NOT is_fetch").selectExpr(
        *creates.columns, "following.fetch_id", "following.http_status"
    )


def enrich_creates(change_log: ChangeLog, athletes: DataFrame) -> DataFrame:
    """Return create events, with a ``reject_reason`` for an unknown owner or a fetch problem."""
    known_athletes = athletes.selectExpr("id AS athlete_id", "true AS is_athlete")
    return change_log.creates.join(known_athletes, "athlete_id", "left").selectExpr(
        "* EXCEPT (is_athlete, reject_reason)",
        "if(is_athlete, fetch_problem, 'unknown_owner') AS reject_reason",
    )


def build_created_rows(creates: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the document's activity columns to ``creates``, joining on ``fetch_id`` and ``id``."""
    return with_decoded_track(documents.join(creates, ["fetch_id", "id"]))


def insert_activities(
    activities: DataFrame, creates: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the rows to insert for enriched ``creates``, with their ``seq`` (first write wins)."""
    earliest_creates = (
        creates.filter("reject_reason IS NULL")
        .groupBy("id")
        .agg(
            *aliased_exprs(
                seq="min(seq)",
                athlete_id="min_by(athlete_id, seq)",
                fetch_id="min_by(fetch_id, seq)",
            )
        )
    )
    new_activities = build_created_rows(
        earliest_creates.join(activities, "id", "anti"), documents
    )
    return new_activities.selectExpr(*ACTIVITIES.columns, "seq")


def filter_edit_events(events: DataFrame) -> DataFrame:
    """Return the update events that set a title, a sport or both."""
    return events.filter("action = 'update' AND coalesce(title, sport) IS NOT NULL")


def get_latest_edits(updates: DataFrame, order_by: str = "seq") -> DataFrame:
    """Return the latest non-null ``title`` and ``sport`` per id and owner.

    ``patches`` is the number of updates in each group.
    """
    latest_exprs = {
        field: f"max_by({field}, if({field} IS NULL, NULL, {order_by}))"
        for field in ("title", "sport")
    }
    return updates.groupBy(*ID_OWNER_KEY).agg(
        *aliased_exprs(**latest_exprs, patches="count(*)")
    )


def patch_activities(
    activities: DataFrame, latest_edits: DataFrame, only_edited: bool = False
) -> DataFrame:
    """Merge ``get_latest_edits`` output into activities, field by field, and add ``patches``."""
    merge_exprs = {
        "name": "coalesce(title, name)",
        "activity_type": "coalesce(sport, activity_type)",
    }
    return activities.join(
        latest_edits, ID_OWNER_KEY, "inner" if only_edited else "left"
    ).selectExpr(
        *(f"{merge_exprs.get(name, name)} AS {name}" for name in activities.columns),
        "coalesce(patches, 0) AS patches",
    )


def find_deleted_activities(activities: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``id`` and ``athlete_id`` of activities deleted by their owner."""
    deletes = events.filter("action = 'delete'").select(*ID_OWNER_KEY).distinct()
    return activities.select(*ID_OWNER_KEY).join(deletes, ID_OWNER_KEY, "semi")
