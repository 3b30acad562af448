"""Utilities for reading file streams and running streaming jobs continuously or until they have caught up."""

from collections.abc import Callable
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from everwas.plans.scratch import work_area
from everwas.session import create_isolated_session
from everwas.sources.files import create_recursive_reader
from everwas.sources.warehouse import Warehouse
from everwas.spec import Layout

STREAM_BATCH = "sys_stream_batch"


def read_landed_stream(
    spark: SparkSession, path: str, schema: StructType | str, format: str = "parquet"
) -> DataFrame:
    """Read files under `path` recursively as a streaming DataFrame."""
    return (
        create_recursive_reader(spark, streaming=True).schema(schema).load(path, format)
    )


@dataclass
class StreamingJob:
    """A streaming query definition that can be started and restarted from its checkpoint.

    Attributes:
        stream: The streaming DataFrame to process.
        handle: Called with each micro-batch and its ID. A batch may be retried after a restart.
        checkpoint: A checkpoint directory on shared storage, exclusive to this job.
        mode: Spark's output mode.
        state_partitions: Reduces the number of state stores when the state is small. By default Spark creates
            one per shuffle partition and commits each of them in every batch.
        first_number: The ID of the first batch. A checkpoint tracks every file name, so a long-lived job
            rolls over to a new directory and checkpoint, and continues numbering after its last batch.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, int], object]
    checkpoint: str
    mode: str = "append"
    state_partitions: int | None = None
    first_number: int = 0
    _error: Exception | None = field(default=None, init=False, repr=False)

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, polling for new files at the given trigger interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all available data, then stop. Batch handler exceptions are re-raised unwrapped."""
        self._error = None
        try:
            self._start(availableNow=True).awaitTermination()
        except StreamingQueryException:
            if self._error:
                raise self._error from None
            raise

    def _start(self, **trigger_options) -> StreamingQuery:
        stream_df = (
            self.stream
            if self.state_partitions is None
            else _with_shuffle_partitions(self.stream, self.state_partitions)
        )
        writer = (
            stream_df.writeStream.outputMode(self.mode)
            .trigger(**trigger_options)
            .foreachBatch(self._handle)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            with work_area(batch_df.sparkSession):
                self.handle(batch_df, self.first_number + batch_id)
        except Exception as error:
            self._error = error
            raise


def _with_shuffle_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Rebind the stream to an isolated session with the given number of shuffle partitions."""
    spark = stream_df.sparkSession
    view_name = f"everwas_{uuid4().hex}"
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
    stream_df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A sink table that a single stream appends to. Each batch has its own partition, so retries are idempotent.

    Batch IDs are scoped to a checkpoint, so a stream with a new checkpoint needs a new table or a `first_number`.
    """

    warehouse: Warehouse
    table: str

    def ensure(self, schema: StructType) -> None:
        """Create the table with this schema plus the batch ID column, if it does not exist."""
        table_schema = StructType(list(schema)).add(STREAM_BATCH, "long")
        self.warehouse.ensure(
            self.table, table_schema, Layout(partition_by=[STREAM_BATCH])
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.warehouse.write_partition(self.table, STREAM_BATCH, batch_id, df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`."""
        df = self.warehouse.read(self.table)
        return (df if before is None else df.filter(F.col(STREAM_BATCH) < before)).drop(
            STREAM_BATCH
        )
