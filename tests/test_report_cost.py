"""Test that reports shuffle and sort only the rows they need, using synthetic activities."""

import re

import pytest

from tests.checks import assert_table, configured
from tests.tables import make_activity, timestamp_at, write_source
from waymeter.plans.coverage import route_coverage
from waymeter.reports import progress, stretches

DAY_S = 86_400


@pytest.fixture(scope="module")
def covered(spark, tmp_path_factory):
    """Build coverage of an 11.1 km route: each athlete covers the first 10.6 km, athlete 1 twice."""
    path = tmp_path_factory.mktemp("reports")
    line = [(0.0, 50.0), (0.0, 50.095)]
    activities = [
        make_activity(day, line, max(day, 1), start_date=timestamp_at(day * DAY_S))
        for day in range(9)
    ]
    source = write_source(
        path,
        athletes=[{"id": key} for key in range(1, 9)],
        routes=[{"id": "north", "track": [(0.0, 50.0), (0.0, 50.1)]}],
        activities=activities,
    )
    route_coverage(spark, source, str(path / "tables"))
    return source, str(path / "tables")


def get_shuffle_keys(df, capsys):
    df.explain()
    partition_exprs = re.findall(r"hashpartitioning\((.*)\)", capsys.readouterr().out)
    return [set(re.findall(r"(\w+)#\d", expr)) for expr in partition_exprs]


def test_stage_completion_does_not_shuffle_by_route_stage(spark, covered, capsys):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        completion_df = stretches.stage_completion(spark, *covered)
        assert {"route_id", "step"} not in get_shuffle_keys(completion_df, capsys)
    expected = {
        1: {"stage_m": 10_000.0, "share": 1.0},
        2: {"stage_m": 1123.0, "share": 0.505},
    }
    assert_table(
        completion_df.filter("athlete_id = 1"), "stage_no", expected, 0.1, share=0.001
    )


def test_usage_profile_does_not_shuffle_by_activity_kilometre(spark, covered, capsys):
    profile_df = stretches.route_usage_profile(spark, *covered)
    assert not any(
        {"activity_id", "step"} <= keys for keys in get_shuffle_keys(profile_df, capsys)
    )
    expected = {
        km: {"activities": 9 * (km < 11), "athletes": 8 * (km < 11)} for km in range(12)
    }
    assert_table(profile_df, "km_no", expected)


def spy_on_first_arg(monkeypatch, module, name):
    """Patch a function with a spy and return a list that records each call's first argument."""
    captured_args = []
    original = getattr(module, name)

    def spy(df, *args):
        captured_args.append(df)
        return original(df, *args)

    monkeypatch.setattr(module, name, spy)
    return captured_args


def test_pioneers_prunes_already_covered_kilometres_before_sorting(
    spark, covered, monkeypatch
):
    input_dfs = spy_on_first_arg(monkeypatch, progress, "first_cover")
    expected = {1: {"first_m": 10_566.8, "activities": 1}}
    assert_table(progress.route_pioneers(spark, *covered), "athlete_id", expected, 0.1)
    assert input_dfs[0].count() == 10 + 9


def test_trips_exclude_isolated_activities_before_computing_coverage(
    spark, covered, monkeypatch
):
    input_dfs = spy_on_first_arg(monkeypatch, progress, "covered_length")
    expected = {
        1: {"first_activity_id": 0, "activities": 2, "covered_length": 10_566.8}
    }
    assert_table(progress.multi_day_trips(spark, *covered), "athlete_id", expected, 0.1)
    assert input_dfs[-1].count() == 2
