"""Run a streaming query and commit each micro-batch to a table directory exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waymeter.execution import checkpoint, run_concurrently
from waymeter.schemas import Table
from waymeter.sources.export import create_empty_table
from waymeter.sources.feeds import REPLAY_BATCHES, Feed
from waymeter.sources.snapshots import Changes, SnapshotProperties, Snapshot

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Converts a micro-batch into table changes and any snapshot properties to commit with them.
BatchHandler = Callable[[Snapshot, DataFrame], tuple[Changes, SnapshotProperties]]


@dataclass(frozen=True)
class Stream:
    """A named stream that reads ``feeds`` and writes to the table directory of ``snapshot``."""

    name: str
    snapshot: Snapshot
    feeds: list[Feed]
    inbox: str | None = None
    interval_s: float | None = None

    def read(self, feed: Feed) -> DataFrame:
        return feed.read(self.snapshot.spark, self.inbox or self._path("inbox"))

    def run(
        self, df: DataFrame, batch_handler: BatchHandler, output_mode: str = "append"
    ) -> Snapshot:
        """Apply ``batch_handler`` to each micro-batch of ``df`` and return the latest snapshot."""
        writer = (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self._path("checkpoint"))
            .foreachBatch(partial(self._publish, batch_handler))
        )
        if self.interval_s is not None:
            writer = writer.trigger(
                processingTime=f"{round(self.interval_s * 1000)} milliseconds"
            )
        elif self.inbox:
            writer = writer.trigger(availableNow=True)
        query = self._start(writer)
        try:
            if not self.inbox:
                self._replay(query.processAllAvailable)
            if self.inbox or self.interval_s is not None:
                query.awaitTermination()
        finally:
            query.stop()
        return self.snapshot.latest()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, defaulting to one shuffle partition per core because state partitions
        are never coalesced. The query copies the session config at startup."""
        spark = self.snapshot.spark
        if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
            return writer.start()
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)

    def _replay(self, process_all_available: Callable[[], None]) -> None:
        spark = self.snapshot.spark
        staging_dir = self._path("staging")
        run_concurrently(
            spark,
            *(
                partial(feed.stage, spark, self.snapshot.source, staging_dir)
                for feed in self.feeds
            ),
        )
        for batch_index in range(REPLAY_BATCHES):
            for feed in self.feeds:
                feed.deliver(spark, staging_dir, self._path("inbox"), batch_index)
            # The first call can return early if an inbox listing began before the files arrived.
            process_all_available()
            process_all_available()

    def _publish(
        self, batch_handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Commit a micro-batch idempotently by storing its ID with the tables. A batch retried
        after a crash is still computed, as Spark's state store requires, but not recommitted.
        """
        checkpointed_df = self._in_main_session(checkpoint(batch_df))
        snapshot = self.snapshot.latest()
        last_batch_key = f"{self.name}_batch"
        if batch_id > snapshot.markers.get(last_batch_key, -1):
            changes, properties = batch_handler(snapshot, checkpointed_df)
            snapshot.commit(changes, properties | {last_batch_key: batch_id})

    def _in_main_session(self, batch_df: DataFrame) -> DataFrame:
        """Rebind a micro-batch to the main session, as the stream's cloned session may have
        adaptive query execution disabled. A union inherits the session of its first input.
        """
        batch_table = Table(self.name, dict(batch_df.dtypes))
        return create_empty_table(self.snapshot.spark, batch_table).union(batch_df)

    def _path(self, subdir: str) -> str:
        return f"{self.snapshot.folder}/streams/{self.name}/{subdir}"
