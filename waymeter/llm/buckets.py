"""Shuffle large numbers of small values as packed lists, into buckets that each fit one task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from waymeter.llm.arrays import to_list_array, gathered, run_starts

_VALUES_PER_BUCKET = 2**19

# Split a batch into at most this many lists, so that they stay long. With more buckets than
# that, values are shuffled in multiple stages.
_FAN_OUT = 8192


@dataclass(frozen=True)
class Buckets:
    """Hash partitioner for ``count`` buckets that shuffles one row per bucket, not per value."""

    count: int
    fan_out: int

    @classmethod
    def holding(cls, num_values: int, spark: SparkSession) -> "Buckets":
        min_buckets = spark.sparkContext.defaultParallelism
        return cls(max(min_buckets, num_values // _VALUES_PER_BUCKET), _FAN_OUT)

    def ddl(self, **column_types: str) -> str:
        """Return the DDL schema of the rows that ``deal`` produces for these column types."""
        if self.count > self.fan_out:
            column_types["target"] = "bigint"
        return "bucket bigint" + "".join(
            f", {name} array<{dtype}>" for name, dtype in column_types.items()
        )

    def deal(self, hashes: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Assign each value to a bucket by its hash modulo ``count``. Runs inside a task."""
        target = hashes.astype(np.int64) % self.count
        if self.count > self.fan_out:
            columns["target"] = target
        return _pack_buckets(target % self.fan_out, columns)

    def group(self, bucketed: DataFrame) -> GroupedData:
        """Group the rows produced by ``deal`` by their final ``bucket``."""
        num_buckets = self.fan_out
        while num_buckets < self.count:
            bucketed = _split_buckets(
                bucketed, -(-self.count // num_buckets), num_buckets * self.fan_out
            )
            num_buckets *= self.fan_out
        return bucketed.groupBy(F.col("bucket"))


def _split_buckets(bucketed: DataFrame, num_salts: int, num_buckets: int) -> DataFrame:
    """Repartition into more buckets, salting each current bucket across ``num_salts`` groups."""
    names = bucketed.columns[1:]

    def split(table: pa.Table) -> pa.Table:
        columns = dict(zip(names, gathered(table, *names)))
        return pa.table(_pack_buckets(columns["target"] % num_buckets, columns))

    salted = bucketed.withColumn("lane", F.pmod(F.xxhash64(*names), F.lit(num_salts)))
    return salted.groupBy("bucket", "lane").applyInArrow(split, bucketed.schema)


def _pack_buckets(
    buckets: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    offsets = np.r_[starts, len(order)]
    lists = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[starts]], **lists})
