"""Test the physical plan properties that affect performance at scale."""

import pytest

from tests.checks import configured
from waymeter.execution import materialize_lookup
from waymeter.operators.coverage import compute_route_stats
from waymeter.operators.events import classify_events
from waymeter.operators.sections import with_activity_columns
from waymeter.plans.coverage import read_matcher
from waymeter.schemas import ACTIVITIES, ATHLETES, LINE_TYPE, RAW_EVENTS
from waymeter.settings import BROADCAST_BYTES
from waymeter.sources.export import scan_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def source(data_dir):
    return str(data_dir / "sf0.001")


def test_coverage_uses_equi_joins_and_never_shuffles_edges(spark, source, plan_of):
    matcher = read_matcher(spark, source)
    activities_df = scan_table(spark, source, ACTIVITIES)
    intervals_df = matcher.covered_intervals(activities_df)
    assert plan_of(intervals_df).count("Exchange hashpartitioning") == 1
    assert f"ReadSchema: struct<id:bigint,summary_track:{LINE_TYPE}>" in plan_of(
        intervals_df
    )

    sections_df = with_activity_columns(intervals_df, activities_df)
    plan = plan_of(
        compute_route_stats(
            sections_df, scan_table(spark, source, ATHLETES), matcher.network
        )
    )
    for operator in (
        "CartesianProduct",
        "NestedLoop",
        "BatchEvalPython",
        "SinglePartition",
    ):
        assert operator not in plan


def test_filtering_classified_events_parses_each_body_once(spark, source, plan_of):
    events_df = classify_events(scan_table(spark, source, RAW_EVENTS))
    plan = plan_of(events_df.filter("action = 'create' AND owner_id > 0"))
    assert plan.count('{"items":[') == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("text_bytes", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_join_strategy_depends_on_measured_lookup_size(
    spark, plan_of, text_bytes, join
):
    lookup_df = spark.range(100).selectExpr(
        "id", f"array(repeat('x', {text_bytes})) AS texts"
    )
    with configured(spark, {BROADCAST_BYTES.key: "50000"}):
        assert join in plan_of(
            spark.range(10).join(materialize_lookup(lookup_df), "id")
        )
