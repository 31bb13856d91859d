"""Operational reports for the service."""

from pyspark.sql import DataFrame, SparkSession

from waymeter.functions.sql import aliased_exprs
from waymeter.functions.times import SECOND_US, utc_date
from waymeter.operators.changes import ID_OWNER_KEY
from waymeter.operators.replay import Replay
from waymeter.plans.parsing import load_change_log
from waymeter.schemas import ACTIVITIES, ATHLETES, PROCESSING_LEDGER
from waymeter.sources.export import scan_table
from waymeter.sources.snapshots import Snapshot


def queue_wait_times(
    spark: SparkSession, source: str, output: str | None = None, target_s: int = 3600
) -> DataFrame:
    """Report how long ledger rows waited for a worker to claim them, by UTC enqueue date.

    ``on_time`` counts the rows claimed within ``target_s``. Rows with a null ``created_at`` are
    excluded.
    """
    ledger = (
        Snapshot.open(spark, source, output)
        .read(PROCESSING_LEDGER)
        .filter("created_at IS NOT NULL")
    )
    wait_us = "unix_micros(processing_started_at) - unix_micros(created_at)"
    return (
        ledger.selectExpr("*", f"({wait_us}) / {SECOND_US} AS wait_s")
        .groupBy(*aliased_exprs(queued_on=utc_date("created_at")))
        .agg(
            *aliased_exprs(
                queued="count(*)",
                claimed="count(wait_s)",
                on_time=f"count_if(wait_s <= {target_s})",
                still_pending="count_if(NOT processed)",
                mean_wait_s="avg(wait_s)",
                longest_wait_s="max(wait_s)",
            )
        )
    )


def refetch_worklist(spark: SparkSession, source: str) -> DataFrame:
    """List the activities to refetch because their documents were missing or malformed.

    An id is listed if its create was rejected for lack of a valid document, it does not exist after
    a full replay, and its owner has neither deleted it since nor left the service. ``reason`` is
    the latest rejection reason.
    """
    change_log = load_change_log(spark, source)
    replay = Replay(
        change_log,
        scan_table(spark, source, ACTIVITIES),
        scan_table(spark, source, ATHLETES),
    )
    deletes = change_log.events.filter("action = 'delete'").groupBy(*ID_OWNER_KEY)
    return (
        replay.creates.filter("reject_reason != 'unknown_owner' AND left_at IS NULL")
        .groupBy(*ID_OWNER_KEY)
        .agg(
            *aliased_exprs(
                failures="count(*)",
                last_seq="max(seq)",
                reason="max_by(reject_reason, seq)",
            )
        )
        .join(deletes.agg(*aliased_exprs(deleted_seq="max(seq)")), ID_OWNER_KEY, "left")
        .filter("coalesce(deleted_seq < last_seq, true)")
        .join(replay.lives.filter("end_at IS NULL"), "id", "anti")
        .selectExpr("id AS activity_id", "athlete_id", "failures", "last_seq", "reason")
    )


# DuckDB SQL equivalent of `queue_wait_times` with default arguments. The tests compare the two.
QUEUE_WAIT_TIMES_SQL = """
SELECT timezone('UTC', created_at)::DATE AS queued_on, count(*) AS queued, count(wait_s) AS claimed,
       count(*) FILTER (wait_s <= 3600) AS on_time,
       count(*) FILTER (NOT processed) AS still_pending,
       avg(wait_s) AS mean_wait_s, max(wait_s) AS longest_wait_s
FROM (SELECT *, (epoch_us(processing_started_at) - epoch_us(created_at)) / 1e6 AS wait_s
      FROM processing WHERE created_at IS NOT NULL)
GROUP BY ALL
"""
