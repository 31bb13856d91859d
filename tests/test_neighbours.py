"""Test how the neighbour search partitions skewed data."""

from collections import Counter
from itertools import product

from tests.checks import LARGE_SCALE_CONF, index_by_key, configured, rows_of
from waymeter.operators.neighbours import SearchRange, find_pairs_in_range

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_skewed_block_is_split_across_partitions_without_losing_pairs(spark):
    points_df = spark.range(1200).selectExpr(
        "id", "300D + id % 7 AS x", "300D AS y", "300D AS z"
    )
    with configured(spark, LARGE_SCALE_CONF | SHUFFLE_JOIN_CONF):
        pairs_df = find_pairs_in_range(
            points_df.filter("id < 2"), points_df, SearchRange(200)
        )
        rows = rows_of(
            pairs_df.selectExpr("probe", "id", "spark_partition_id() AS task")
        )
    assert index_by_key(rows, "probe id").keys() == set(product(range(2), range(1200)))
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 2
