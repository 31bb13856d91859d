"""Operators for the ledger, the work queue of activity-route pairs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.execution import materialize_lookup
from waymeter.functions.lines import is_valid_line
from waymeter.functions.sql import aliased_exprs
from waymeter.functions.times import timestamp_literal
from waymeter.operators.network import RouteNetwork
from waymeter.operators.ordered import OrderedScan
from waymeter.schemas import PAIR_KEY
from waymeter.settings import GROUP_ROWS

_QUEUE_ORDER = ["undated", "created_at", "id"]


def filter_pending(ledger: DataFrame) -> DataFrame:
    """Return rows awaiting processing. Rows with a null flag are neither pending nor processed."""
    return ledger.filter("processed = false")


def filter_by_ids(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``id`` is in ``ids``, which can be of any size.

    Unknown, null and duplicate IDs are ignored.
    """
    return ledger.join(
        materialize_lookup(ids.selectExpr("string(id) AS id").distinct()), "id", "semi"
    )


def filter_processed(ledger: DataFrame) -> DataFrame:
    return ledger.filter("processed = true")


def deduplicate_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct activity-route pairs."""
    return df.select(*PAIR_KEY).distinct()


def with_processed_flag(df: DataFrame, ledger: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true if any ledger row for the same pair is marked processed."""
    processed_pairs = materialize_lookup(
        deduplicate_pairs(filter_processed(ledger)).selectExpr(
            "*", f"true AS {flag_col}"
        )
    )
    return df.join(processed_pairs, PAIR_KEY, "left").fillna(False, [flag_col])


def filter_unclaimed(ledger: DataFrame) -> DataFrame:
    return ledger.filter("processing_started_at IS NULL")


def find_expired_claims(
    ledger: DataFrame, as_of: datetime, timeout: timedelta
) -> DataFrame:
    """Return pending rows that were claimed more than ``timeout`` before ``as_of``."""
    return filter_pending(ledger).filter(
        F.col("processing_started_at") < timestamp_literal(as_of - timeout)
    )


def mark_processed(df: DataFrame) -> DataFrame:
    return df.withColumn("processed", F.lit(True))


def mark_claimed(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.withColumn("processing_started_at", timestamp_literal(as_of))


def mark_unclaimed(df: DataFrame) -> DataFrame:
    return df.withColumn("processing_started_at", F.lit(None).cast("timestamp"))


def with_queue_position(df: DataFrame, scan: OrderedScan) -> DataFrame:
    """Add ``claim_no``, a 1-based row number ordered by ``created_at`` (nulls last), then ``id``."""
    with_sort_key = df.selectExpr("*", "created_at IS NULL AS undated")
    return scan.with_row_number(with_sort_key, [], _QUEUE_ORDER, "claim_no").drop(
        "undated"
    )


def get_oldest_pending(ledger: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` unclaimed rows in queue order, with their ``claim_no``."""
    unclaimed = filter_unclaimed(ledger)
    if limit > GROUP_ROWS.read(ledger.sparkSession):
        return with_queue_position(unclaimed, OrderedScan(split=True)).filter(
            f"claim_no <= {limit}"
        )
    oldest = unclaimed.orderBy(F.asc_nulls_last("created_at"), "id").limit(limit)
    return with_queue_position(oldest, OrderedScan(split=False))


def build_missing_ledger_rows(
    activities: DataFrame, network: RouteNetwork, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Build rows for the activity-route pairs that are not yet in the ledger."""
    all_pairs = network.with_every_route(activities.selectExpr("id AS activity_id"))
    missing_pairs = all_pairs.join(deduplicate_pairs(ledger), PAIR_KEY, "anti")
    return build_ledger_rows(missing_pairs, get_next_serial(ledger), as_of)


def build_ledger_rows(pairs: DataFrame, serial: int, as_of: datetime) -> DataFrame:
    """Build ledger rows from already distinct pairs. Each ID combines ``serial`` and the pair."""
    row_id = f"concat('{_id_prefix(serial)}', activity_id, ':', route_id) AS id"
    new_rows = mark_unclaimed(pairs.selectExpr(row_id, *PAIR_KEY, "false AS processed"))
    return new_rows.withColumn("created_at", timestamp_literal(as_of))


def get_next_serial(ledger: DataFrame, min_serial: int = 1) -> int:
    """Return a serial of at least ``min_serial`` that exceeds all in the ledger, from any writer.

    IDs sort by serial, so file statistics allow skipping files that contain only lower serials.
    """
    serial_expr = "try_cast(substr(substring_index(id, ':', 1), 2) AS decimal(38, 0))"
    candidates = ledger.filter(
        f"id >= '{_id_prefix(min_serial)}' AND id < 'q:' AND {serial_expr} >= {min_serial}"
    )
    (max_serial,) = candidates.selectExpr(f"max({serial_expr})").first()
    return min_serial if max_serial is None else int(max_serial) + 1


def _id_prefix(serial: int) -> str:
    return f"q{serial:010d}:"


def with_outcome(
    df: DataFrame, activities: DataFrame, network: RouteNetwork, flags: DataFrame
) -> DataFrame:
    """Add the activity's ``athlete_id`` and an ``outcome`` to ledger rows: 'orphan' (missing
    activity or route), 'trackless', 'irrelevant' or 'relevant'.

    ``flags`` must include every pair in ``df`` that can have a flag. This avoids reading tracks.
    """
    activity_lookup = activities.selectExpr(
        "id AS activity_id", "athlete_id", "true AS has_activity"
    )
    outcome_expr = """CASE WHEN has_activity IS NULL OR has_route IS NULL THEN 'orphan'
        WHEN relevant IS NULL THEN 'trackless'
        WHEN relevant THEN 'relevant' ELSE 'irrelevant' END"""
    return (
        df.join(network.ids.selectExpr("*", "true AS has_route"), "route_id", "left")
        .join(activity_lookup, "activity_id", "left")
        .join(flags, PAIR_KEY, "left")
        .selectExpr(*df.columns, "athlete_id", f"{outcome_expr} AS outcome")
    )


def mark_trackless(outcomes: DataFrame, activities: DataFrame) -> DataFrame:
    """Return the ``with_outcome`` rows whose activity has no valid track, marked as processed.

    Tracks are only checked for rows whose route is missing.
    """
    invalid_track_ids = activities.filter(
        f"NOT {is_valid_line('summary_track')}"
    ).selectExpr("id AS activity_id")
    missing_route = outcomes.filter("outcome = 'orphan' AND athlete_id IS NOT NULL")
    trackless = outcomes.filter("outcome = 'trackless'")
    return mark_processed(
        trackless.unionByName(
            missing_route.join(invalid_track_ids, "activity_id", "semi")
        )
    )


def mark_irrelevant(outcomes: DataFrame) -> DataFrame:
    """Return the ``with_outcome`` rows whose tracks are too far apart, marked as processed."""
    return mark_processed(outcomes.filter("outcome = 'irrelevant'"))


def count_pending(ledger: DataFrame) -> DataFrame:
    """Return backlog metrics per ``route_id``, plus a grand total row with a null ``route_id``."""
    per_pair = ledger.groupBy(*PAIR_KEY).agg(
        *aliased_exprs(
            rows="count(*)",
            waiting="count_if(NOT processed)",
            free="count_if(NOT processed AND processing_started_at IS NULL)",
            since="min(if(NOT processed, created_at, NULL))",
        )
    )

    def build_aggregates(pending_activities_expr: str) -> dict[str, str]:
        return {
            "ledger_rows": "coalesce(sum(rows), 0)",
            "pending": "coalesce(sum(waiting), 0)",
            "unclaimed": "coalesce(sum(free), 0)",
            "pending_pairs": "count_if(waiting > 0)",
            "pending_activities": pending_activities_expr,
            "oldest_created_at": "min(since)",
        }

    per_route = per_pair.groupBy("route_id").agg(
        *aliased_exprs(**build_aggregates("count_if(waiting > 0)"))
    )
    overall = per_pair.agg(
        *aliased_exprs(
            **build_aggregates("count(DISTINCT if(waiting > 0, activity_id, NULL))")
        )
    )
    return per_route.unionByName(overall, allowMissingColumns=True)
