"""Streaming table readers and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from namepoll.operators.request_log import usable_requests
from namepoll.sources import tables
from namepoll.sources.schemas import SCHEMAS
from namepoll.sources.scratch import scratch_scope

# Approximate micro-batch size when processing a backlog.
DEFAULT_BATCH_BYTES = 256 * 2**30


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream with its declared schema, after validating existing files."""
    path = tables.require_table(spark, data_dir, table_name)
    schema = SCHEMAS[table_name]
    tables.read_path(spark, path, schema)
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    if not tables.is_flat_layout(spark, path):
        return tables.parse_partition_dates(
            reader.schema(tables.to_partitioned_schema(schema)).parquet(path)
        )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    parent_dir, basename = path.rsplit("/", 1)
    return reader.schema(schema).parquet(f"{parent_dir}/{{{basename}}}")


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the valid requests from the live log."""
    return usable_requests(read_stream(spark, data_dir, "dns_requests"))


class StreamJob(ABC):
    """Base class for jobs that store their outputs and checkpoint under `root`.

    After a restart, Spark replays the unfinished batch with the same label.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Apply a micro-batch to the outputs. Must be idempotent under full or partial retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored output."""

    def finish(self) -> None:
        """Finalize any pending work after all available data has been processed."""

    def start(
        self, stream: DataFrame, every: str | None = "10 minutes"
    ) -> StreamingQuery:
        """Start a background query with trigger interval `every`, or `availableNow` if None."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.foreachBatch(self._process_numbered).trigger(**trigger).start()

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Process all available data and return the result; with `every`, run until stopped."""
        self.start(stream, every).awaitTermination()
        if every is None:
            with scratch_scope(self.spark):
                self.finish()
        return self.result()

    def _process_numbered(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, f"batch-{batch_id:012d}")
