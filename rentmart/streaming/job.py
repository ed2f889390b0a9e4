"""Streaming job lifecycle: starting, stopping and resuming from a checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentmart.operators.frames import empty_frame
from rentmart.session import using_defaults
from rentmart.sources.scratch import temporary_scratch
from rentmart.streaming.changes import ChangeTable

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark settings for streaming queries.

    Every shuffle partition commits a state store in each batch, so local mode uses one partition per core.
    """
    context = spark.sparkContext
    if context.master.startswith("local"):
        return STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": str(context.defaultParallelism)
        }
    return STATE_SETTINGS


@dataclass(frozen=True)
class StreamJob:
    """A job that writes each micro-batch of ``stream`` to ``table`` using the ``apply`` callback.

    Offsets and state are checkpointed alongside the table, so a restarted job resumes where it stopped.
    """

    stream: DataFrame
    table: ChangeTable
    apply: Callable[[DataFrame, int], None]

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` such as '1 minute', process the available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(temporary_scratch()(self.apply))
            .trigger(**trigger)
        )
        spark = self.stream.sparkSession
        with using_defaults(spark, _stream_defaults(spark)):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available data and return the table, which is empty if no data has ever arrived."""
        self.start().awaitTermination()
        if not self.table.exists():
            self.apply(empty_frame(self.stream.sparkSession, self.stream.schema), -1)
        self.table.compact()
        return self.table.read()
