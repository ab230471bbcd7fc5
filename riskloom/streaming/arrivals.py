"""File source and trigger configuration for streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a landing directory. Files must be fully written before they are moved in.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes the available
    files and stops, and the next run resumes from the checkpoint. ``bytes_per_batch`` splits a backlog into micro-batches.
    """

    folder: str
    interval: str | None = None
    bytes_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        return (
            reader.option("maxBytesPerTrigger", self.bytes_per_batch)
            if self.bytes_per_batch
            else reader
        )

    def parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self.reader(spark).schema(schema).parquet(self.folder)

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start the query with the configured trigger, checkpointing progress and state to ``<output>/checkpoint``."""
        triggered_writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{output}/checkpoint"
        ).start()
