"""Parsing and classifying change events. All functions also support streaming DataFrames."""

from pyspark.sql import DataFrame

from waymeter.execution import with_pushdown_barrier, repartition_small_scan
from waymeter.functions.strict_json import ANY_OBJECT, INTEGER, STRING
from waymeter.operators.records import FieldSchema, parse_json_records

# Schema of a change event.
EVENT_FIELDS: FieldSchema = {
    "object_type": STRING,
    "object_id": INTEGER,
    "aspect_type": STRING,
    "updates": ANY_OBJECT,
    "owner_id": INTEGER,
    "subscription_id": INTEGER,
    "event_time": INTEGER,
}


def parse_events(raw_events: DataFrame) -> DataFrame:
    """Parse ``body``, adding ``valid`` and the event's fields."""
    return parse_json_records(
        repartition_small_scan(raw_events, "seq"), "body", EVENT_FIELDS
    )


def classify_events(raw_events: DataFrame) -> DataFrame:
    """Parse and validate events, assigning each either an ``action`` or a ``reject_reason``.

    Actions are 'create', 'update', 'delete' and 'deauthorize'. ``title`` and ``sport`` are the
    values that an update sets, or null for fields that it leaves unchanged.
    """

    def build_update_expr(key: str) -> str:
        return f"get(filter(updates, entry -> entry.key = '{key}'), 0)"

    reject_reason_expr = f"""CASE
        WHEN NOT valid THEN 'malformed'
        WHEN object_type = 'activity' THEN CASE
            WHEN aspect_type IN ('create', 'delete') THEN NULL
            WHEN aspect_type != 'update' THEN 'unknown_aspect'
            WHEN {build_update_expr("title")}.json_type != 'string' THEN 'bad_title'
            WHEN {build_update_expr("type")}.json_type != 'string' THEN 'bad_type' END
        WHEN object_type = 'athlete' THEN CASE
            WHEN aspect_type != 'update' THEN 'unknown_aspect'
            WHEN {build_update_expr("authorized")}.text_value IS DISTINCT FROM 'false' THEN 'bad_authorized'
            WHEN owner_id != object_id THEN 'owner_mismatch' END
        ELSE 'unknown_object' END"""
    return with_pushdown_barrier(
        parse_events(raw_events), "reject_reason", reject_reason_expr
    ).selectExpr(
        "*",
        """CASE WHEN reject_reason IS NOT NULL THEN NULL
            WHEN object_type = 'athlete' THEN 'deauthorize' ELSE aspect_type END AS action""",
        f"{build_update_expr('title')}.text_value AS title",
        f"{build_update_expr('type')}.text_value AS sport",
    )


def extract_updates(events: DataFrame) -> DataFrame:
    """Explode ``updates`` into one row per parsed event and key, with a validation ``verdict``."""
    is_valid = """CASE key
        WHEN 'title' THEN json_type = 'string'
        WHEN 'type' THEN json_type = 'string'
        WHEN 'private' THEN json_type = 'boolean'
        WHEN 'authorized' THEN text_value <=> 'false' END"""
    return events.selectExpr("seq", "inline(updates)").selectExpr(
        "seq",
        "key AS update_key",
        "json_type",
        "text_value",
        "bool_value",
        f"""CASE {is_valid} WHEN true THEN 'valid' WHEN false THEN 'invalid'
            ELSE 'unknown_key' END AS verdict""",
    )


def prefilter_by_keyword(raw_events: DataFrame, keyword: str) -> DataFrame:
    """Keep events whose body contains ``keyword`` or a Unicode escape that could encode it.

    No other event can have the keyword as a parsed value.
    """
    return raw_events.filter(rf"contains(body, '{keyword}') OR contains(body, r'\u')")


def get_create_events(raw_events: DataFrame) -> DataFrame:
    """Return classified create events, parsing only the bodies that pass the keyword prefilter."""
    return classify_events(prefilter_by_keyword(raw_events, "create")).filter(
        "action = 'create'"
    )


def filter_deauthorizations(events: DataFrame) -> DataFrame:
    """Return the classified events in which an athlete revokes authorization."""
    return events.filter("action = 'deauthorize'")


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the ``seq``, ``body`` and ``reason`` of classified events that were rejected."""
    rejected_events = events.filter("reject_reason IS NOT NULL")
    return rejected_events.selectExpr("seq", "body", "reject_reason AS reason")
