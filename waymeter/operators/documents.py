"""Parsing fetched activity documents and normalizing them into activity rows."""

from pyspark.sql import DataFrame

from waymeter.execution import repartition_small_scan
from waymeter.functions.lines import point
from waymeter.functions.polyline import decoded_polyline
from waymeter.functions.strict_json import (
    BOOLEAN,
    TIMESTAMP_NTZ,
    TIMESTAMP,
    INTEGER,
    NUMBER,
    NUMBER_PAIR,
    STRING,
)
from waymeter.operators.records import FieldSchema, parse_json_records

HTTP_OK = 200

# Schema of the known fields in an activity document.
DOCUMENT_FIELDS: FieldSchema = {
    "id": INTEGER,
    "external_id": STRING,
    "upload_id": INTEGER,
    "athlete": {"id": INTEGER},
    "name": STRING,
    "distance": NUMBER,
    "moving_time": INTEGER,
    "elapsed_time": INTEGER,
    "total_elevation_gain": NUMBER,
    "elev_high": NUMBER,
    "elev_low": NUMBER,
    "type": STRING,
    "sport_type": STRING,
    "start_date": TIMESTAMP,
    "start_date_local": TIMESTAMP_NTZ,
    "timezone": STRING,
    "start_latlng": NUMBER_PAIR,
    "end_latlng": NUMBER_PAIR,
    "achievement_count": INTEGER,
    "kudos_count": INTEGER,
    "comment_count": INTEGER,
    "athlete_count": INTEGER,
    "photo_count": INTEGER,
    "total_photo_count": INTEGER,
    "map": {"id": STRING, "polyline": STRING, "summary_polyline": STRING},
    "trainer": BOOLEAN,
    "commute": BOOLEAN,
    "manual": BOOLEAN,
    "private": BOOLEAN,
    "flagged": BOOLEAN,
    "workout_type": INTEGER,
    "upload_id_str": STRING,
    "average_speed": NUMBER,
    "max_speed": NUMBER,
    "has_kudoed": BOOLEAN,
    "hide_from_home": BOOLEAN,
    "gear_id": STRING,
    "kilojoules": NUMBER,
    "average_watts": NUMBER,
    "device_watts": BOOLEAN,
    "max_watts": INTEGER,
    "weighted_average_watts": INTEGER,
    "description": STRING,
    "calories": NUMBER,
    "device_name": STRING,
    "embed_token": STRING,
}


def deduplicate_fetches(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id``. Duplicates are identical, so any of them can be kept."""
    return docs.dropDuplicates(["fetch_id"])


def parse_activity_docs(docs: DataFrame) -> DataFrame:
    """Deduplicate and parse successful fetches, adding ``valid`` and the document's fields."""
    successful_fetches = deduplicate_fetches(docs.filter(f"http_status = {HTTP_OK}"))
    return parse_json_records(
        repartition_small_scan(successful_fetches, "fetch_id"), "body", DOCUMENT_FIELDS
    )


def decode_tracks(parsed_docs: DataFrame) -> DataFrame:
    """Decode each valid document's 'summary' and 'full' tracks into two rows with a ``status``."""
    unpivot_expr = "stack(2, 'summary', map_summary_polyline, 'full', map_polyline) AS (kind, text)"
    status_expr = "CASE WHEN text = '' THEN 'empty' WHEN track IS NULL THEN 'malformed' ELSE 'ok' END"
    return (
        parsed_docs.filter("valid")
        .selectExpr("fetch_id", "activity_id", unpivot_expr)
        .withColumn("track", decoded_polyline("text"))
        .selectExpr(
            "fetch_id",
            "kind",
            "activity_id",
            f"{status_expr} AS status",
            "array_size(track) AS points",
            "track",
        )
    )


def extract_activity_fields(parsed_docs: DataFrame) -> DataFrame:
    """Select the activity columns from each valid document, leaving the track encoded.

    The owner is omitted because it comes from the activity's create event.
    """
    return parsed_docs.filter("valid").selectExpr(
        "fetch_id",
        "activity_id AS id",
        "name",
        "distance",
        "moving_time",
        "elapsed_time",
        "total_elevation_gain",
        "sport_type AS activity_type",
        "start_date",
        "timezone AS local_tz",
        "map_summary_polyline AS summary_track",
        *activity_endpoints(),
        "elev_high",
        "elev_low",
        "external_id",
    )


def activity_endpoints() -> list[str]:
    """Return SQL for the start and end points. Documents store coordinates as [lat, lon]."""
    return [
        f"{point(f'{name}[1]', f'{name}[0]')} AS {name}"
        for name in ("start_latlng", "end_latlng")
    ]


def with_decoded_track(df: DataFrame) -> DataFrame:
    return df.withColumn("summary_track", decoded_polyline("summary_track"))


def normalize_activities(parsed_docs: DataFrame) -> DataFrame:
    """Return one activity row per valid document. An empty or malformed track becomes null."""
    return with_decoded_track(extract_activity_fields(parsed_docs))
