"""Replay stored rows through a streaming job, for backfills and restart testing.

The rows are staged once, unchanged, in several delivery directories. Each delivery is then moved into the
stream's input directory as a unit, so it forms one micro-batch regardless of its file count.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from everwas.plans.scratch import new_scratch_path
from everwas.sources import files
from everwas.sources.extracts import PATH_COLUMN, ExtractFormat, write_lines
from everwas.streaming.job import StreamingJob, read_landed_stream


@dataclass(frozen=True)
class DeliveryQueue:
    """A queue of staged directories that are moved into a stream's input directory one at a time."""

    spark: SparkSession
    root: str
    schema: StructType
    waiting: list[str]

    @classmethod
    def of_rows(cls, df: DataFrame, delivery_col: Column) -> Self:
        """Stage one Parquet delivery per value of `delivery_col`, ordered by the value cast to string."""
        spark = df.sparkSession
        root = new_scratch_path(df.sparkSession, "replay")
        # Hex encoding is path-safe and preserves the sort order of the string.
        partition_value = F.concat_ws(
            "", F.lit("x"), F.hex(delivery_col.cast("string"))
        )
        df.withColumn("delivery", partition_value).write.partitionBy(
            "delivery"
        ).parquet(f"{root}/waiting")
        return cls(
            spark, root, df.schema, files.list_subfolders(spark, f"{root}/waiting")
        )

    @classmethod
    def of_lines(
        cls, lines_df: DataFrame, extract_format: ExtractFormat, max_deliveries: int
    ) -> Self:
        """Rebuild text extracts from archived lines, hash-partitioned into at most `max_deliveries` deliveries."""
        spark = lines_df.sparkSession
        root = new_scratch_path(lines_df.sparkSession, "replay")
        partitioned_df = lines_df.withColumn(
            "delivery", F.pmod(F.xxhash64(PATH_COLUMN), F.lit(max_deliveries))
        )
        write_lines(
            partitioned_df, f"{root}/waiting", extract_format, within=["delivery"]
        )
        return cls(
            spark,
            root,
            lines_df.schema,
            files.list_subfolders(spark, f"{root}/waiting"),
        )

    def __post_init__(self):
        files.make_folder(self.spark, self.inbox)

    @property
    def inbox(self) -> str:
        return f"{self.root}/inbox"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the job that reads the input directory."""
        return f"{self.root}/checkpoint"

    def stream(self) -> DataFrame:
        """Read the Parquet deliveries as a streaming DataFrame."""
        return read_landed_stream(self.spark, self.inbox, self.schema)

    def deliver_next(self) -> bool:
        """Move the next delivery into the input directory. Return False if the queue was empty."""
        if not self.waiting:
            return False
        folder = self.waiting.pop(0)
        files.move_path(
            self.spark, f"{self.root}/waiting/{folder}", f"{self.inbox}/{folder}"
        )
        return True


def replay(job: StreamingJob, *queues: DeliveryQueue) -> None:
    """Restart the job from its checkpoint and catch up after each round of deliveries. It runs at least once."""
    while True:
        for queue in queues:
            queue.deliver_next()
        job.catch_up()
        if not any(queue.waiting for queue in queues):
            return
