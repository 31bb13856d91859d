"""Spark session setup for the CLI and the tests."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # AQE regenerates the plan description after every stage; simple mode is cheaper.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A batch uses a few hundred generated classes. Cache them to avoid recompiling in the next one.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Keep streaming state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Long-running streams would otherwise keep the checkpoints of every past batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("waymeter").config(
        map=_DEFAULT_SPARK_CONF | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
