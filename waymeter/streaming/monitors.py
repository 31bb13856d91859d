"""Streaming jobs that monitor and deduplicate the change event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymeter.execution import checkpoint, measured, union_all
from waymeter.functions.sql import aliased_exprs
from waymeter.functions.times import HOUR_US, SECOND_US, period_index
from waymeter.operators.events import classify_events, get_create_events
from waymeter.operators.sessions import sessionize, aggregate_by_slot, with_time_slot
from waymeter.schemas import ACTIVITY_DOCS, RAW_EVENTS, Table
from waymeter.sources.feeds import Feed
from waymeter.sources.snapshots import Change, Changes, SnapshotProperties, Snapshot
from waymeter.streaming.runner import Stream
from waymeter.streaming.workers import EVENTS_BY_SEQ

EVENTS_BY_TIME = Feed(RAW_EVENTS, "unix_micros(received_at)")
DOCS_BY_TIME = Feed(ACTIVITY_DOCS, "unix_micros(fetched_at)")

# 2100-01-01 UTC in epoch seconds. Later event times are treated as invalid.
_MAX_EVENT_TIME = 4_102_444_800

EVENT_COUNTS = Table(
    "event_counts",
    {
        "hour_start": "timestamp",
        "outcome": "string",
        "deliveries": "bigint",
        "late": "bigint",
    },
    key=("hour_start", "outcome"),
)

FIRST_DELIVERIES = Table(
    "first_deliveries",
    {
        "seq": "bigint",
        "received_at": "timestamp",
        "action": "string",
        "object_id": "bigint",
        "owner_id": "bigint",
        "event_time": "bigint",
        "body": "string",
    },
    key=("body",),
)

CREATE_FETCHES = Table(
    "create_fetches",
    {
        "seq": "bigint",
        "fetch_id": "bigint",
        "activity_id": "bigint",
        "http_status": "int",
        "wait_us": "bigint",
    },
)
PENDING_CREATES = Table(
    "waiting_creates", {"seq": "bigint", "activity_id": "bigint"}, key=("seq",)
)

_BURST_COUNT_EXPRS = {
    "deliveries": "count(*)",
    "creates": "count_if(action = 'create')",
    "updates": "count_if(action = 'update')",
    "deletes": "count_if(action = 'delete')",
}
_BURST_COLUMNS = {"owner_id": "bigint", "first_at": "timestamp", "last_at": "timestamp"}
FINISHED_BURSTS = Table(
    "finished_bursts", _BURST_COLUMNS | dict.fromkeys(_BURST_COUNT_EXPRS, "bigint")
)
OPEN_BURSTS = Table("open_bursts", FINISHED_BURSTS.columns)


def stream_event_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval_s: float | None = None,
) -> DataFrame:
    """Maintain event counts per hour and outcome, including arbitrarily late events.

    Events are grouped by event time, falling back to ``received_at`` if that is invalid. No
    watermark is needed because the state is only one small row per hour and outcome.
    """
    snapshot = Snapshot.open(spark, source, output)
    stream = Stream("event_counts", snapshot, [EVENTS_BY_SEQ], inbox, interval_s)
    has_valid_time = f"event_time BETWEEN 1 AND {_MAX_EVENT_TIME}"
    counts_df = (
        classify_events(stream.read(EVENTS_BY_SEQ))
        .selectExpr(
            "*",
            f"if({has_valid_time}, timestamp_seconds(event_time), received_at) AS at",
        )
        .groupBy(
            *aliased_exprs(
                hour_start=f"timestamp_micros({period_index('at', HOUR_US)} * {HOUR_US})",
                outcome="coalesce(action, reject_reason)",
            )
        )
        .agg(
            *aliased_exprs(
                deliveries="count(*)",
                late=f"count_if(unix_micros(received_at) - unix_micros(at) > {HOUR_US})",
            )
        )
    )
    final_snapshot = stream.run(
        counts_df,
        lambda _, batch_df: ({EVENT_COUNTS: Change.upsert(batch_df)}, {}),
        "update",
    )
    return final_snapshot.read(EVENT_COUNTS)


def stream_first_deliveries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval_s: float | None = None,
) -> DataFrame:
    """Deduplicate accepted events, no matter how late the duplicates arrive.

    Deliveries with the same body are duplicates. The one with the lowest ``seq`` is kept, even if
    it arrives out of order. Only accepted events are stored in state.
    """
    initial_snapshot = Snapshot.open(spark, source, output)
    stream = Stream(
        "first_deliveries", initial_snapshot, [EVENTS_BY_SEQ], inbox, interval_s
    )
    accepted_df = classify_events(stream.read(EVENTS_BY_SEQ)).filter(
        "action IS NOT NULL"
    )
    # Unlike dropDuplicates, an aggregate picks the lowest seq within a batch, and partial
    # aggregation collapses heavily duplicated bodies before the shuffle.
    agg_exprs = {"seq": "min(seq)", "received_at": "min_by(received_at, seq)"}
    group_columns = [name for name in FIRST_DELIVERIES.columns if name not in agg_exprs]
    deduplicated_df = accepted_df.groupBy(*group_columns).agg(
        *aliased_exprs(**agg_exprs)
    )
    last_seq_key = "last_first_delivery_seq"

    def process_batch(
        snapshot: Snapshot, batch_df: DataFrame
    ) -> tuple[Changes, SnapshotProperties]:
        batch_seqs = measured(batch_df.select("seq"))
        if not batch_seqs.count:
            return {}, {}
        min_seq, max_seq = batch_seqs.id_range
        high_water_mark = snapshot.markers.get(last_seq_key, min_seq - 1)
        new_df = batch_df.join(
            batch_seqs.select_from(snapshot.read(FIRST_DELIVERIES)), "seq", "anti"
        )
        change = Change.append(
            new_df, removed=new_df.filter(f"seq <= {high_water_mark}")
        )
        return {FIRST_DELIVERIES: change}, {last_seq_key: max(max_seq, high_water_mark)}

    return (
        stream.run(deduplicated_df, process_batch, "update")
        .read(FIRST_DELIVERIES)
        .drop("body")
    )


def stream_create_fetch_join(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval_s: float | None = None,
    patience_s: int = 600,
) -> DataFrame:
    """Left join the stream of create events to the fetches that follow within ``patience_s``.

    Each stream must be in time order, but either may run ahead. An unmatched create produces a
    row with a null ``fetch_id``. It stays in ``waiting_creates`` until both streams have passed
    its timeout; the result also includes these pending creates.
    """
    initial_snapshot = Snapshot.open(spark, source, output)
    stream = Stream(
        "create_fetch_join",
        initial_snapshot,
        [EVENTS_BY_TIME, DOCS_BY_TIME],
        inbox,
        interval_s,
    )
    timeout_us = patience_s * SECOND_US
    # The watermark delay allows rows with equal timestamps to span two micro-batches.
    events_df = stream.read(EVENTS_BY_TIME).withWatermark("received_at", "1 second")
    creates_df = get_create_events(events_df).selectExpr(
        "seq",
        "received_at",
        "object_id AS activity_id",
        f"{period_index('received_at', timeout_us)} AS slot",
    )
    # Include the time slot in the join key to reduce skew from frequently fetched activities.
    slot_expr = period_index("fetched_at", timeout_us)
    fetches_df = (
        stream.read(DOCS_BY_TIME)
        .selectExpr(
            "fetch_id", "activity_id AS fetched_id", "fetched_at", "http_status"
        )
        .withWatermark("fetched_at", "1 second")
        .dropDuplicates(["fetch_id", "fetched_at"])
        .selectExpr("*", f"explode(array({slot_expr} - 1, {slot_expr})) AS create_slot")
    )
    join_condition = F.expr(
        f"""activity_id = fetched_id AND slot = create_slot AND fetched_at >= received_at
        AND fetched_at <= received_at + INTERVAL {patience_s} SECONDS"""
    )
    settled_df = creates_df.join(fetches_df, join_condition, "left").selectExpr(
        "seq",
        "fetch_id",
        "activity_id",
        "http_status",
        "unix_micros(fetched_at) - unix_micros(received_at) AS wait_us",
        "true AS is_settled",
    )
    new_creates_df = creates_df.selectExpr("seq", "activity_id", "false AS is_settled")

    def process_batch(
        snapshot: Snapshot, batch_df: DataFrame
    ) -> tuple[Changes, SnapshotProperties]:
        results_df = batch_df.filter("is_settled")
        pending_df = union_all(
            snapshot.read(PENDING_CREATES), batch_df.filter("NOT is_settled")
        )
        pending_change = Change.replace(pending_df.join(results_df, "seq", "anti"))
        return {
            CREATE_FETCHES: Change.append(results_df),
            PENDING_CREATES: pending_change,
        }, {}

    final_snapshot = stream.run(union_all(settled_df, new_creates_df), process_batch)
    return union_all(
        final_snapshot.read(CREATE_FETCHES), final_snapshot.read(PENDING_CREATES)
    )


def stream_owner_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str | None = None,
    interval_s: float | None = None,
    gap_s: int = 1800,
) -> DataFrame:
    """Sessionize each athlete's accepted events into bursts, with an inactivity gap of ``gap_s``.

    Events must arrive in time order. Open bursts are stored in ``open_bursts``, which, unlike
    session window state, can be queried. The result includes both open and finished bursts.
    """
    initial_snapshot = Snapshot.open(spark, source, output)
    stream = Stream(
        "owner_bursts", initial_snapshot, [EVENTS_BY_TIME], inbox, interval_s
    )
    gap_us = gap_s * SECOND_US
    accepted_df = classify_events(stream.read(EVENTS_BY_TIME)).filter(
        "action IS NOT NULL"
    )

    def process_batch(
        snapshot: Snapshot, batch_df: DataFrame
    ) -> tuple[Changes, SnapshotProperties]:
        max_received_us = batch_df.selectExpr("unix_micros(max(received_at))").first()[
            0
        ]
        if max_received_us is None:
            return {}, {}
        slotted_df = with_time_slot(batch_df, "received_at", gap_us)
        slot_counts_df = aggregate_by_slot(
            slotted_df, ["owner_id"], "received_at", **_BURST_COUNT_EXPRS
        )
        sum_exprs = {name: f"sum({name})" for name in _BURST_COUNT_EXPRS}
        bursts_df = checkpoint(
            sessionize(
                union_all(slot_counts_df, snapshot.read(OPEN_BURSTS)),
                ["owner_id"],
                gap_us,
            )
            .groupBy("owner_id", "session_no")
            .agg(
                *aliased_exprs(
                    first_at="min(first_at)", last_at="max(last_at)", **sum_exprs
                )
            )
        )
        is_open = f"unix_micros(last_at) >= {max_received_us - gap_us}"
        return {
            FINISHED_BURSTS: Change.append(bursts_df.filter(f"NOT {is_open}")),
            OPEN_BURSTS: Change.replace(bursts_df.filter(is_open)),
        }, {}

    final_snapshot = stream.run(
        accepted_df.select("owner_id", "received_at", "action"), process_batch
    )
    return final_snapshot.read(FINISHED_BURSTS).union(final_snapshot.read(OPEN_BURSTS))
