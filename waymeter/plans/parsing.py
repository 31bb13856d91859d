"""Jobs that parse raw events and documents into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import checkpoint
from waymeter.operators import changes, documents, events
from waymeter.schemas import ACTIVITY_DOCS, ATHLETES, RAW_EVENTS, REJECTED_EVENTS, Table
from waymeter.sources.export import scan_table
from waymeter.sources.snapshots import Change, Snapshot

QUARANTINED_EVENTS = Table("quarantined_events", RAW_EVENTS.columns, RAW_EVENTS.key)
QUARANTINED_FETCHES = Table(
    "quarantined_fetches",
    ACTIVITY_DOCS.columns | {"reason": "string"},
    ACTIVITY_DOCS.key,
)


def parse_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse event bodies into typed columns and quarantine malformed events unchanged.

    Missing fields default to 0 or the empty string. For a malformed body, ``valid`` is false and
    the parsed columns are null.
    """
    parsed_df = checkpoint(
        events.parse_events(scan_table(spark, source, RAW_EVENTS)).selectExpr(
            "seq",
            "valid",
            "object_type",
            "object_id",
            "aspect_type",
            "updates.key AS update_keys",
            "owner_id",
            "subscription_id",
            "event_time",
            "received_at",
            "if(valid, NULL, body) AS body",
        )
    )
    quarantine_upsert = Change.upsert(parsed_df.filter("NOT valid"))
    Snapshot.open(spark, source, output).commit({QUARANTINED_EVENTS: quarantine_upsert})
    return parsed_df.drop("received_at", "body")


def classify_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify each event by action and upsert rejected events with their rejection reasons."""
    classified_df = changes.read_events(scan_table(spark, source, RAW_EVENTS))
    rejected_upsert = Change.upsert(events.get_rejected_events(classified_df))
    Snapshot.open(spark, source, output).commit({REJECTED_EVENTS: rejected_upsert})
    return classified_df.selectExpr(
        "seq", "id AS object_id", "athlete_id AS owner_id", "action", "reject_reason"
    )


def extract_updates(spark: SparkSession, source: str) -> DataFrame:
    """Explode each event's updates map into one typed row per key."""
    return events.extract_updates(
        events.parse_events(scan_table(spark, source, RAW_EVENTS))
    )


def parse_activity_docs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse fetched documents into full records and quarantine failed or invalid fetches."""
    docs_df = scan_table(spark, source, ACTIVITY_DOCS)
    parsed_df = documents.parse_activity_docs(docs_df)
    parsed_df = checkpoint(
        parsed_df.selectExpr("* EXCEPT (body)", "if(valid, NULL, body) AS body")
    )
    failed_fetches_df = documents.deduplicate_fetches(
        docs_df.filter(f"http_status != {documents.HTTP_OK}")
    )
    quarantined_df = failed_fetches_df.selectExpr(
        "*", "'fetch_failed' AS reason"
    ).unionByName(
        parsed_df.filter("NOT valid").selectExpr(
            *docs_df.columns, "'bad_document' AS reason"
        )
    )
    Snapshot.open(spark, source, output).commit(
        {QUARANTINED_FETCHES: Change.upsert(quarantined_df)}
    )
    return parsed_df.drop("fetched_at", "http_status", "body")


def decode_tracks(spark: SparkSession, source: str) -> DataFrame:
    """Decode the summary and the full polyline of every valid document."""
    return documents.decode_tracks(read_activity_docs(spark, source))


def normalize_activities(spark: SparkSession, source: str) -> DataFrame:
    """Normalize every valid document to the activities table schema."""
    return documents.normalize_activities(read_activity_docs(spark, source))


def enrich_creates(spark: SparkSession, source: str) -> DataFrame:
    """Match each create event to its document fetch, or report why it cannot be stored.

    Uses the activity's first fetch at or after the event's arrival, whether or not it succeeded.
    """
    creates_df = changes.enrich_creates(
        load_change_log(spark, source), scan_table(spark, source, ATHLETES)
    )
    return creates_df.selectExpr(
        "seq",
        "id AS activity_id",
        "athlete_id AS owner_id",
        "fetch_id",
        "http_status",
        "coalesce(reject_reason, 'ok') AS outcome",
    )


def read_activity_docs(spark: SparkSession, source: str) -> DataFrame:
    return documents.parse_activity_docs(scan_table(spark, source, ACTIVITY_DOCS))


def load_change_log(spark: SparkSession, source: str) -> changes.ChangeLog:
    return changes.read_change_log(
        scan_table(spark, source, RAW_EVENTS), scan_table(spark, source, ACTIVITY_DOCS)
    )
