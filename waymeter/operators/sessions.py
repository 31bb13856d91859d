"""Sessionize timestamped rows, starting a new session whenever a gap exceeds a threshold.

Time slots are as wide as the gap threshold, so rows in the same slot always share a session. Rows
are pre-aggregated per slot, so the window processes only one row per slot, even for hot keys.
"""

from pyspark.sql import DataFrame

from waymeter.functions.sql import PRECEDING_ROWS_FRAME, aliased_exprs
from waymeter.functions.times import period_index


def with_time_slot(df: DataFrame, time_col: str, gap_us: int) -> DataFrame:
    return df.selectExpr("*", f"{period_index(time_col, gap_us)} AS slot")


def aggregate_by_slot(
    df: DataFrame, keys: list[str], time_col: str, **aggregates: str
) -> DataFrame:
    """Compute ``first_at``, ``last_at`` and the given aggregates per key and slot."""
    time_bounds = {"first_at": f"min({time_col})", "last_at": f"max({time_col})"}
    return df.groupBy(*keys, "slot").agg(*aliased_exprs(**time_bounds, **aggregates))


def sessionize(intervals: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Assign a ``session_no`` to each time interval (``first_at`` to ``last_at``)."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_at"
    gap = f"unix_micros(first_at) - unix_micros(max(last_at) OVER ({window} {PRECEDING_ROWS_FRAME}))"
    return intervals.selectExpr(
        "*", f"coalesce({gap} > {gap_us}, true) AS opens"
    ).selectExpr("* EXCEPT (opens)", f"count_if(opens) OVER ({window}) AS session_no")
