"""Source, checkpoint and trigger configuration shared by all streaming jobs."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shoptrail.lake import table_at_path
from shoptrail.session import default_settings
from shoptrail.storage.files import HadoopFiles
from shoptrail.storage.scratch import materialized

BatchHandler = Callable[[str, DataFrame], None]

# State grows with event volume, so store it in RocksDB, where it can exceed the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Stream:
    """Source and execution settings for a streaming query.

    Attributes:
        source: Directory to monitor for new files.
        checkpoint: Checkpoint directory on shared storage.
        max_files_per_batch: Maximum number of new files per micro-batch. Unlimited by default.
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the query processes
            all available data and then stops.
    """

    source: str
    checkpoint: str
    max_files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that picks up every new file, regardless of modification time."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            return reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader

    def read(self, spark: SparkSession, layer: str) -> DataFrame:
        """Read the source directory as a stream of ``bronze`` or ``silver`` events."""
        schema = table_at_path(layer, self.source).struct
        return (
            self.reader(spark).schema(schema).parquet(self.source).select(*schema.names)
        )

    def for_each_batch(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that calls ``handler(change_id, batch_df)`` for each micro-batch.

        A batch replayed after a restart gets the same change ID. Batch IDs reset with a new
        checkpoint, so the change ID also includes the query ID stored in the checkpoint.
        """
        return self._start(df, handler, "append")

    def for_each_update(
        self, aggregated_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but pass the aggregate rows updated by each micro-batch."""

        def materialize_and_handle(change_id: str, updates_df: DataFrame) -> None:
            # Reading the batch updates the state store, so it must be fully consumed exactly once.
            # Read it back in the caller's session, as AQE is disabled in a stateful query's session.
            with materialized(
                updates_df, "batch", aggregated_df.sparkSession
            ) as materialized_df:
                handler(change_id, materialized_df)

        with default_settings(aggregated_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return self._start(aggregated_df, materialize_and_handle, "update")

    def _start(
        self, df: DataFrame, handler: BatchHandler, output_mode: str
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            fs = HadoopFiles(batch_df.sparkSession, self.checkpoint)
            query_id = json.loads(fs.read_text(f"{self.checkpoint}/metadata"))["id"]
            handler(f"stream-{query_id}-{batch_id}", batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


class QueryGroup:
    """Manages a job's streaming queries as if they were a single query."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self._queries = queries

    def processAllAvailable(self) -> None:
        for query in self._queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others."""
        try:
            while not all([query.awaitTermination(1) for query in self._queries]):
                pass
        finally:
            self.stop()
