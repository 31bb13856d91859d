"""Operations on intervals along a route, from ``start_m`` to ``end_m``.

The data can be skewed: one athlete or route may have too many intervals for a window partition.
However, intervals that share a point can be merged with ``min`` and ``max``, which Spark partially
aggregates before the shuffle. Each interval is therefore assigned an *anchor*: the tick (about a
millimetre) within it that has the most trailing zero bits. Windows then process one row per
anchor, so their size is bounded by the route length regardless of the number of activities.
"""

from pyspark.sql import DataFrame

from waymeter.execution import materialize_lookup
from waymeter.functions.sql import PRECEDING_ROWS_FRAME, double, aliased_exprs
from waymeter.operators.ordered import OrderedScan

# A power of two close to 1,000, so that sums of whole ticks are exact in floating point.
_TICKS_PER_M = 1024

_BOUNDS_AGGREGATES = {"start_m": "min(start_m)", "end_m": "max(end_m)"}


def with_anchor(intervals: DataFrame) -> DataFrame:
    """Add ``anchor``, the tick overlapping the interval that has the most trailing zero bits."""
    first, last = (f"floor({bound} * {_TICKS_PER_M})" for bound in ("start_m", "end_m"))
    shift = f"int(log2(greatest(1L, {first} ^ {last})))"
    return intervals.selectExpr(
        "*", f"shiftleft(shiftright({last}, {shift}), {shift}) AS anchor"
    )


def merge_by_anchor(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge intervals with the same ``keys`` and ``anchor``."""
    return (
        with_anchor(intervals)
        .groupBy(*keys, "anchor")
        .agg(*aliased_exprs(**_BOUNDS_AGGREGATES))
    )


def assign_interval_groups(
    intervals: DataFrame, keys: list[str], gap_m: float = 0.0
) -> DataFrame:
    """Add ``stretch_no``, a 1-based group number for runs of intervals at most ``gap_m`` apart.

    Each window partition is sorted in a single task, so call ``merge_by_anchor`` first unless
    ``keys`` identify a single activity.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY start_m, end_m"
    prev_max_end = f"max(end_m) OVER ({window} {PRECEDING_ROWS_FRAME})"
    return intervals.selectExpr(
        "*", f"coalesce(start_m > {prev_max_end} + {double(gap_m)}, true) AS opens"
    ).selectExpr(
        "* EXCEPT (opens)", f"int(count_if(opens) OVER ({window})) AS stretch_no"
    )


def merge_intervals(
    intervals: DataFrame, keys: list[str], gap_m: float = 0.0
) -> DataFrame:
    """Merge each group from ``assign_interval_groups`` into a single interval."""
    return (
        assign_interval_groups(intervals, keys, gap_m)
        .groupBy(*keys, "stretch_no")
        .agg(*aliased_exprs(**_BOUNDS_AGGREGATES))
    )


def union_intervals(
    intervals: DataFrame, keys: list[str], gap_m: float = 0.0
) -> DataFrame:
    """Return the union of each group as disjoint intervals. Scales to groups of any size."""
    return merge_intervals(merge_by_anchor(intervals, keys), keys, gap_m)


def split_at_multiples(intervals: DataFrame, step_m: float, bin_col: str) -> DataFrame:
    """Split intervals at every multiple of ``step_m``, with a 0-based bin index in ``bin_col``."""
    step = double(step_m)
    bins = f"sequence(int(floor(start_m / {step})), int(floor(end_m / {step})))"
    return (
        intervals.selectExpr("*", f"explode({bins}) AS {bin_col}")
        .selectExpr(
            "* EXCEPT (start_m, end_m)",
            f"greatest(start_m, {bin_col} * {step}) AS start_m",
            f"least(end_m, ({bin_col} + 1) * {step}) AS end_m",
        )
        .filter("end_m > start_m")
    )


def prune_after_full_coverage(
    intervals: DataFrame, keys: list[str], order_by: list[str], step_m: float
) -> DataFrame:
    """Drop ``split_at_multiples`` rows that sort after the first one to fully cover their bin.

    ``keys`` identify the bin. No later interval can be the first to cover any part of it.
    """
    sort_key = f"struct({', '.join(order_by)})"
    full_bins = intervals.filter(f"end_m - start_m >= {double(step_m)}")
    cutoffs = materialize_lookup(
        full_bins.groupBy(*keys).agg(*aliased_exprs(filled_at=f"min({sort_key})"))
    )
    joined = intervals.join(cutoffs, keys, "left")
    return joined.filter(f"filled_at IS NULL OR {sort_key} <= filled_at").drop(
        "filled_at"
    )


def snap_to_ticks(intervals: DataFrame) -> DataFrame:
    """Round bounds to the nearest tick (within 0.5 mm) so that lengths compare and sum exactly."""
    rounded_bounds = (
        f"rint({bound} * {_TICKS_PER_M}) / {_TICKS_PER_M} AS {bound}"
        for bound in _BOUNDS_AGGREGATES
    )
    return intervals.selectExpr("* EXCEPT (start_m, end_m)", *rounded_bounds)


def split_into_elementary_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Split each interval at the endpoints of all other intervals in its group.

    Replaces the bounds with ``span_no``, which identifies a span within the group, and ``span_m``.
    The output grows with overlap depth, so prune the intervals first.
    """
    partition_by = ", ".join(keys)
    window = f"OVER (PARTITION BY {partition_by} ORDER BY mark)"
    endpoints = (
        intervals.filter("end_m > start_m")
        .selectExpr("*", "explode(array(start_m, end_m)) AS mark")
        .selectExpr(
            "*",
            f"dense_rank() {window} AS mark_no",
            f"lead(mark) {window} - mark AS step",
        )
        .selectExpr(
            "*", f"max(mark_no) OVER (PARTITION BY {partition_by}, end_m) AS end_no"
        )
    )
    # An interval's start row is exploded into all its spans. Its end row is only needed to supply
    # the length of the span that begins at that endpoint.
    span_range = "sequence(mark_no, greatest(mark_no, end_no - 1))"
    span_length = f"max(if(span_no = mark_no, step, NULL)) OVER (PARTITION BY {partition_by}, span_no)"
    passthrough_cols = [
        name for name in intervals.columns if name not in _BOUNDS_AGGREGATES
    ]
    return (
        endpoints.selectExpr("*", f"explode({span_range}) AS span_no")
        .selectExpr("*", f"{span_length} AS span_m")
        .filter("mark < end_m")
        .select(*passthrough_cols, "span_no", "span_m")
    )


def first_cover(
    intervals: DataFrame, keys: list[str], order_by: list[str], scan: OrderedScan
) -> DataFrame:
    """Attribute each covered metre in a group to the first ``order_by`` value that covers it.

    Returns ``keys``, ``order_by`` and ``new_m`` for the values that add new coverage.
    """
    anchored = merge_by_anchor(snap_to_ticks(intervals), [*keys, *order_by])
    with_prev_bounds = scan.with_earlier(
        anchored,
        [*keys, "anchor"],
        order_by,
        low=("min", "start_m"),
        high=("max", "end_m"),
    )
    # Earlier intervals with the same anchor fully cover `low` to `high`. The remainders on either
    # side overlap only across anchors, so overlap depth is bounded regardless of activity count.
    remainders = """inline(array(
        struct(start_m, least(end_m, low) AS end_m),
        struct(coalesce(high, end_m) AS start_m, end_m)))"""
    spans = split_into_elementary_intervals(
        with_prev_bounds.selectExpr(*keys, *order_by, remainders), keys
    )
    first_per_span = spans.groupBy(*keys, "span_no").agg(
        *aliased_exprs(
            first=f"min(struct({', '.join(order_by)}))", span_m="max(span_m)"
        )
    )
    return (
        first_per_span.select(*keys, "first.*", "span_m")
        .groupBy(*keys, *order_by)
        .agg(*aliased_exprs(new_m="sum(span_m)"))
    )
