"""Base class for streaming jobs, providing checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caregrid.sources.scratch import scratch_scope, store
from caregrid.sources.versioned import NotPublishedError

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that maintains its output tables and checkpoint under ``root``.

    After a failure, Spark replays the unfinished micro-batch. Every table write carries the batch's label and
    is skipped if that label is already committed, so no data is lost or duplicated.
    """

    # Name of the input table that the job consumes.
    input_table: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, folder: str) -> "StreamJob":
        """Create the job, loading any static tables it needs from a folder of input tables."""
        return cls(spark, root)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that can run directly on the streaming DataFrame."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one prepared micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute', or with ``availableNow`` if omitted."""
        prepared_df = self.prepare(stream_df)
        writer = (
            prepared_df.writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        if self.spark.conf.get(_STATE_STORE_SETTING, None):
            return writer.start()
        # Default to RocksDB because state may exceed the executor heap. A query keeps the settings it started with.
        self.spark.conf.set(_STATE_STORE_SETTING, _ON_DISK_STATE_STORE)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_SETTING)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        try:
            return self.result()
        except NotPublishedError:
            # No input has arrived yet, so process an empty batch to create the tables.
            self.apply(
                self.spark.createDataFrame([], self.prepare(stream_df).schema), "empty"
            )
            return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that the source and stateful operators run once, however often it is read.
        with scratch_scope(self.spark):
            self.apply(store(batch_df, self.spark), f"batch-{batch_id}")
