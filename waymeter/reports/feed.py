"""Reports on the change feed and the results of replaying it."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.execution import checkpoint, run_concurrently
from waymeter.functions.sql import aliased_exprs
from waymeter.functions.times import SECOND_US, period_index, utc_date
from waymeter.operators.changes import ID_OWNER_KEY
from waymeter.operators.events import parse_events
from waymeter.operators.ordered import OrderedScan
from waymeter.operators.replay import ARRIVAL_ORDER, SENT_ORDER, Replay
from waymeter.plans.parsing import load_change_log
from waymeter.schemas import ACTIVITIES, ATHLETES, RAW_EVENTS, Table
from waymeter.sources.export import scan_table
from waymeter.sources.snapshots import Snapshot

LATE_AFTER_S = 3600

ACTIVITY_HISTORY = Table(
    "activity_history",
    {
        "id": "bigint",
        "version_no": "int",
        "athlete_id": "bigint",
        "name": "string",
        "activity_type": "string",
        "from_seq": "bigint",
        "to_seq": "bigint",
        "ended_by": "string",
    },
)


def event_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Report whether a replay applied, ignored or rejected each event, and why."""
    return Replay(
        load_change_log(spark, source), *_read_tables_for_replay(spark, source)
    ).outcomes()


def activity_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every activity, for looking up its state as of any event.

    A version starts with the stored row, a create, or an update that changes a value.
    ``from_seq`` is null for stored rows, and ``to_seq`` is null for current versions.
    """
    history = Replay(
        load_change_log(spark, source), *_read_tables_for_replay(spark, source)
    ).history()
    return Snapshot.open(spark, source, output).store(ACTIVITY_HISTORY, history)


def event_order_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find activities whose final state differs between arrival-order and sent-order replays."""
    change_log = load_change_log(spark, source)
    tables = _read_tables_for_replay(spark, source)

    def compute_final_state(alias: str, order: str) -> DataFrame:
        final_state = Replay(change_log, *tables, order).labels_left()
        return checkpoint(
            final_state.selectExpr(
                "id", f"struct(athlete_id, name, activity_type) AS {alias}"
            )
        )

    arrival_state, sent_state = run_concurrently(
        spark,
        lambda: compute_final_state("arrival", ARRIVAL_ORDER),
        lambda: compute_final_state("sent", SENT_ORDER),
    )
    field_by_suffix = {"owner": "athlete_id", "name": "name", "type": "activity_type"}
    return (
        arrival_state.join(sent_state, "id", "full")
        .filter("arrival IS DISTINCT FROM sent")
        .selectExpr(
            "id",
            "arrival IS NOT NULL AS in_arrival",
            "sent IS NOT NULL AS in_sent",
            *(
                f"{state_col}.{field} AS {state_col}_{suffix}"
                for suffix, field in field_by_suffix.items()
                for state_col in ("arrival", "sent")
            ),
        )
    )


def _read_tables_for_replay(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Read the activities and athletes tables, pruning unused activity columns.

    A replay copies the rows that its log references, and no report needs their tracks.
    """
    activities = scan_table(spark, source, ACTIVITIES).select(
        *ID_OWNER_KEY, "name", "activity_type"
    )
    return activities, scan_table(spark, source, ATHLETES)


def delivery_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count malformed, duplicate, late and out-of-order deliveries per UTC day.

    An event is out of order (``overtaken``) if another event for the same object was sent after it
    but arrived before it.
    """
    raw_events = scan_table(spark, source, RAW_EVENTS).selectExpr(
        "seq", "body", f"{utc_date('received_at')} AS received_date", "received_at"
    )
    object_key = ["object_type", "object_id"]
    events = checkpoint(
        parse_events(raw_events).selectExpr(
            "seq",
            "received_date",
            "valid",
            "body IS NOT NULL AS has_body",
            *object_key,
            "event_time",
            f"{period_index('received_at', SECOND_US)} AS received_s",
        )
    )
    daily_counts = events.groupBy("received_date").agg(
        *aliased_exprs(
            deliveries="count(*)",
            malformed="count_if(NOT valid)",
            bodies="count_if(has_body)",
        )
    )
    first_delivery_counts = (
        raw_events.filter("body IS NOT NULL")
        .groupBy("body")
        .agg(*aliased_exprs(received_date="min_by(received_date, seq)"))
        .groupBy("received_date")
        .agg(*aliased_exprs(originals="count(*)"))
    )
    timestamped_events = events.filter("event_time > 0")
    timing_stats = (
        OrderedScan.suited_to(timestamped_events, object_key)
        .with_earlier(
            timestamped_events, object_key, ["seq"], newest=("max", "event_time")
        )
        .groupBy("received_date")
        .agg(
            *aliased_exprs(
                late=f"count_if(received_s - event_time > {LATE_AFTER_S})",
                overtaken="count_if(newest > event_time)",
                max_lag_s="max(received_s - event_time)",
            )
        )
    )
    return (
        daily_counts.join(first_delivery_counts, "received_date", "left")
        .join(timing_stats, "received_date", "left")
        .fillna(0, ["originals", "late", "overtaken"])
        .selectExpr(
            "received_date",
            "deliveries",
            "malformed",
            "bodies - originals AS repeats",
            "late",
            "overtaken",
            "max_lag_s",
        )
    )
