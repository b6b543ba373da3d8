"""Shared lifecycle for streaming jobs: starting, stopping and resuming from a checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boxtally.session import get_shuffle_partitions, using_settings
from boxtally.sources.keyed_table import KeyedTable

# State never expires, so store it on disk with RocksDB rather than on the executor heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame, its micro-batch handler and a reader for the output.

    On restart, Spark replays the last micro-batch from the ``progress`` checkpoint with the same
    batch id, so ``apply`` must be idempotent. ``on_start`` is a hook for work that must run even if
    no new data has arrived.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    progress: str
    on_start: Callable[[], None] | None = None

    @classmethod
    def of_aggregate(
        cls, aggregate_df: DataFrame, key: list[str], path: str
    ) -> "StreamingJob":
        """Build a job that upserts the changed groups of a streaming aggregate into a table."""
        table = KeyedTable(aggregate_df.sparkSession, path, aggregate_df.schema, key)
        return cls(aggregate_df, table.upsert, table.read, f"{path}/progress")

    def start(
        self, trigger_interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``.

        The first run fixes the number of state ``partitions``, which defaults to the session's
        shuffle partition count. Each one adds overhead to every batch, even if it is nearly empty.
        """
        if self.on_start:
            self.on_start()
        spark = self.stream.sparkSession
        settings = {
            STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING, STATE_STORE),
            "spark.sql.shuffle.partitions": str(
                partitions or get_shuffle_partitions(spark)
            ),
        }
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self.apply)
        with using_settings(spark, settings):
            return (
                writer.option("checkpointLocation", self.progress)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.start(partitions=partitions).awaitTermination()
        return self.read()
