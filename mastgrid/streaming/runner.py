"""Shared file sources, state store configuration and base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mastgrid.schemas import TABLE_SCHEMAS
from mastgrid.scratch import short_lived
from mastgrid.session import session_defaults

# Late data is never dropped, so state is kept on disk in RocksDB with changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the schema of the named table."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key. There is no watermark, so state never expires and late duplicates are dropped too."""
    return stream.dropDuplicates([key])


def foreach_batch_with_cleanup(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch and its ID, then deletes the batch's scratch data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output tables in one folder.

    When restarted on the same folder, it resumes after the last completed micro-batch with exactly-once
    semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured, but no trigger or checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with an optional trigger, for example ``processingTime="1 minute"``."""
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        with session_defaults(self.spark, _STATE_STORE_CONFIG):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
