"""Parquet file layout for point lookups and data skipping.

No index is maintained. Rows are sorted by their lookup column, so Parquet statistics narrow a
pushed-down filter to one row group and one page per value. Lookups by owner cannot use that sort
order and rely on a Bloom filter to skip row groups.
"""

from pyspark.sql import DataFrame

from waymeter.schemas import ACTIVITIES, ACTIVITY_DOCS, Table
from waymeter.settings import GROUP_ROWS
from waymeter.sources.layers import NUM_BUCKETS, bucket_expr

# Buckets are combined so that each partition directory gets at least about this many rows.
_ROWS_PER_PARTITION_DIR = 4000

# A lookup reads whole pages and the column dictionary, so keep both small for wide rows.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": 32 * 2**20,
    "parquet.page.row.count.limit": 32,
    "parquet.dictionary.page.size": 4 * 2**10,
}

_ATHLETE_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#athlete_id": True,
    "parquet.bloom.filter.expected.ndv#athlete_id": 50_000,
}

_PARQUET_OPTIONS_BY_TABLE = {
    ACTIVITIES: _WIDE_ROW_OPTIONS | _ATHLETE_BLOOM_FILTER_OPTIONS,
    ACTIVITY_DOCS: _WIDE_ROW_OPTIONS,
}


def cluster_rows(table: Table, df: DataFrame) -> DataFrame:
    """Sort globally by ``cluster_by``, if set, so that output files hold disjoint ranges."""
    return df.orderBy(table.cluster_by) if table.cluster_by else df


def recluster_rows(table: Table, df: DataFrame) -> DataFrame:
    """Cluster rows that a job rewrites as a side effect.

    Only wide rows justify a shuffle; others are sorted within partitions.
    """
    if table in _PARQUET_OPTIONS_BY_TABLE or not table.cluster_by:
        return cluster_rows(table, df)
    return df.sortWithinPartitions(table.cluster_by)


def assign_bucket_partitions(
    table: Table, df: DataFrame, expected_rows: int
) -> tuple[DataFrame, int]:
    """Return the rows and partition directory count, adding ``bucket`` if there are several."""
    rows_per_dir = min(_ROWS_PER_PARTITION_DIR, GROUP_ROWS.read(df.sparkSession))
    num_dirs = min(expected_rows // rows_per_dir, NUM_BUCKETS)
    if not table.bucket_by or num_dirs < 2:
        return df, 1
    bucketed = df.selectExpr(
        "*", f"{bucket_expr(table.bucket_by)} % {num_dirs} AS bucket"
    )
    bucketed = bucketed.hint("rebalance", "bucket")
    return bucketed.sortWithinPartitions("bucket", table.bucket_by), num_dirs


def get_parquet_options(table: Table) -> dict[str, int | bool]:
    return _PARQUET_OPTIONS_BY_TABLE.get(table, {}) if table.cluster_by else {}
