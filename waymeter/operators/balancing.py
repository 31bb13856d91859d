"""Salted joins between a large, skewed DataFrame and a spatial index.

Activities cluster in city parks and on popular trails. This skew is harmless while the route index
can be broadcast. In a shuffle join, all rows of a hot key would land in one task, so they are
spread across salt buckets, and the key's index entries are replicated to each bucket.

``Measured.join_to`` also handles skew, but reads its input twice. That is too expensive for rows
exploded from tracks, so hot keys are detected from a sample. The sample only affects the query
plan, never the join result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymeter.execution import Measured, checkpoint

# Skew detection samples the rows for one in this many values of `salt_by`.
_PROBE_STRIDE = 32

# Salt buckets are hashed to tasks, and several small ones per task balance better than one large.
_SALT_BUCKETS_PER_TASK = 4


def salted_join(
    rows: DataFrame, index: Measured, keys: list[str], salt_by: str
) -> DataFrame:
    """Inner join on ``keys``, salting skewed keys with a hash of the ``salt_by`` column.

    ``salt_by`` should be the id of the source row that ``rows`` were derived from. Catalyst then
    pushes the sampling filter down to the scan, ahead of any track processing.
    """
    if index.fits_broadcast:
        return rows.join(index.lookup, keys)
    rows = _prefilter_by_index(rows, index, keys)
    skewed_keys = F.broadcast(find_skewed_keys(rows, keys, salt_by))

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(skewed_keys, keys, "left").selectExpr(
            "* EXCEPT (_lanes)", f"{salt_expr} AS _lane"
        )

    salted_rows = with_salt(rows, f"pmod(xxhash64({salt_by}), nvl(_lanes, 1))")
    replicated_index = with_salt(
        index.rows, "explode(sequence(0L, nvl(_lanes, 1) - 1))"
    )
    return salted_rows.join(replicated_index.hint("merge"), [*keys, "_lane"]).drop(
        "_lane"
    )


def find_skewed_keys(rows: DataFrame, keys: list[str], salt_by: str) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count as ``_lanes``.

    The result has fewer rows than the total number of buckets, regardless of input size.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = rows.filter(f"pmod(xxhash64({salt_by}), {_PROBE_STRIDE}) = 0")
    key_counts = sample_df.select(F.struct(*keys).alias("key")).rollup("key").count()
    # The maximum count is the rollup's grand total.
    bucket_count_expr = (
        f"ceil({num_buckets} * count / max(count) OVER (PARTITION BY 0)) AS _lanes"
    )
    top_keys = (
        key_counts.orderBy(F.desc("count"))
        .limit(num_buckets)
        .selectExpr("key", bucket_count_expr)
    )
    return checkpoint(
        top_keys.filter("key IS NOT NULL AND _lanes > 1").select("key.*", "_lanes")
    )


def _prefilter_by_index(rows: DataFrame, index: Measured, keys: list[str]) -> DataFrame:
    """Drop rows outside the indexed cells before the shuffle, if the cell ids can be broadcast."""
    bigint_keys = [key for key in keys if (key, "bigint") in index.rows.dtypes]
    indexed_cells = index.numbers(*bigint_keys)
    return (
        rows.join(indexed_cells.lookup, bigint_keys, "semi")
        if bigint_keys and indexed_cells.fits_broadcast
        else rows
    )
