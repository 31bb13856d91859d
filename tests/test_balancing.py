"""Test salted joins with a route index that is too large to broadcast. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_table, index_by_key, configured
from tests.tables import make_activity, write_source
from waymeter.execution import measured
from waymeter.operators import balancing
from waymeter.operators.balancing import salted_join, find_skewed_keys
from waymeter.plans.coverage import read_matcher
from waymeter.schemas import ACTIVITIES
from waymeter.settings import BROADCAST_BYTES
from waymeter.sources.export import scan_table

SHUFFLE_JOIN_CONF = {
    BROADCAST_BYTES.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def many_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 24)
    yield 24
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def make_skewed_df(spark):
    """Build rows with a third in cell 7, a third in unindexed cells and a few with a null cell."""
    cell_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 997 > 0 THEN id % 2000 END AS cell"
    )
    return spark.range(90_000).selectExpr("id DIV 3 AS activity_id", cell_expr)


def make_route_index(spark):
    return spark.range(1000).selectExpr(
        "id AS cell", "explode(array('a', 'b')) AS route_id"
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_skewed_key_without_losing_rows(spark, many_tasks):
    df = make_skewed_df(spark)
    index = measured(make_route_index(spark))
    with configured(spark, SHUFFLE_JOIN_CONF):
        unsalted_df = df.join(index.lookup, "cell")
        salted_df = salted_join(df, index, ["cell"], "activity_id")
        assert max_partition_fraction(unsalted_df) > 0.5
        assert max_partition_fraction(salted_df) < 3 / many_tasks
        assert sorted(salted_df.collect()) == sorted(unsalted_df.collect())
        assert index_by_key(
            find_skewed_keys(df, ["cell"], "activity_id"), "cell"
        ).keys() == {7}


@pytest.mark.parametrize(
    "kept", ["false", "activity_id = 1", "cell IS NULL", "cell = 7"]
)
def test_join_result_is_independent_of_skew_sample(spark, kept):
    df = make_skewed_df(spark).filter(kept)
    index = measured(make_route_index(spark))
    with configured(spark, SHUFFLE_JOIN_CONF):
        salted_df = salted_join(df, index, ["cell"], "activity_id")
        assert sorted(salted_df.collect()) == sorted(
            df.join(index.rows, "cell").collect()
        )


def test_rows_in_unindexed_cells_are_not_shuffled(spark, capsys):
    df = make_skewed_df(spark)
    index = measured(make_route_index(spark))
    with configured(
        spark, SHUFFLE_JOIN_CONF | {BROADCAST_BYTES.key: str(index.size_bytes - 1)}
    ):
        salted_df = salted_join(df, index, ["cell"], "activity_id")
        salted_df.explain()
        assert salted_df.count() == df.join(index.rows, "cell").count()
    semi_join_pattern = (
        r"Exchange hashpartitioning\(cell(?s:.*)BroadcastHashJoin .* LeftSemi"
    )
    assert re.search(semi_join_pattern, capsys.readouterr().out)


def test_salted_join_matches_broadcast_join_on_skewed_tracks(
    spark, tmp_path, capsys, monkeypatch
):
    def make_skewed_activity(key):
        start = 50.001 + (key / 500 if key % 2 else key / 1e6)
        return make_activity(
            key, [(0.001, start), (0.0011, start + 0.002), (0.001, start + 0.004)]
        )

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    routes = [{"id": "north", "track": [(0.001, 50.0), (0.001, 50.4)]}]
    source = write_source(
        tmp_path, routes=routes, activities=map(make_skewed_activity, range(300))
    )
    matcher = read_matcher(spark, source)
    activities_df = scan_table(spark, source, ACTIVITIES)
    expected = index_by_key(matcher.covered_intervals(activities_df), "activity_id")
    original_checkpoint = balancing.checkpoint
    monkeypatch.setattr(balancing, "checkpoint", explain_and_checkpoint)
    with configured(spark, SHUFFLE_JOIN_CONF):
        intervals_df = matcher.covered_intervals(activities_df)
        scan_filters = re.findall(
            r"Filter (.*)\n(?:.*\n)??.*FileScan", capsys.readouterr().out
        )
        intervals_df.explain()
        assert_table(intervals_df, "activity_id", expected, 1e-6)
    join_keys = re.findall(r"SortMergeJoin \[(cell[^]]*)", capsys.readouterr().out)
    assert len(expected) > 200
    assert len(join_keys) == 2 and all("_lane" in keys for keys in join_keys)
    assert len(scan_filters) >= 3 and all(
        "xxhash64(id" in predicate for predicate in scan_filters
    )
