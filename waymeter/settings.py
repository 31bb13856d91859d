"""Size thresholds for choosing between execution strategies. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def read(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, None) or self._default(spark))

    def _default(self, spark: SparkSession) -> int:
        return self.default


class MemorySetting(IntSetting):
    """A size whose default is capped at 1/8 of the driver heap, where broadcasts are built."""

    def _default(self, spark: SparkSession) -> int:
        return min(self.default, spark._jvm.Runtime.getRuntime().maxMemory() // 8)


# Maximum measured size of a broadcast lookup table. Larger tables are shuffled.
BROADCAST_BYTES = MemorySetting("spark.waymeter.broadcastBytes", 128 * 2**20)

# Maximum rows that one task processes sequentially. Larger groups are split across tasks.
GROUP_ROWS = IntSetting("spark.waymeter.groupRows", 200_000)

# Maximum points per cluster for pairwise comparison. Larger clusters are subdivided.
CLUSTER_POINTS = IntSetting("spark.waymeter.clusterPoints", 256)

# Estimated bytes read per id lookup. A table with less than this per requested id gets a full scan.
LOOKUP_BYTES = IntSetting("spark.waymeter.lookupBytes", 64 * 2**10)
