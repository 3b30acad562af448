"""Export a history table's change events to a consumer with exactly-once semantics."""

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas.functions.times import timestamp_ntz_lit
from everwas.operators.changelog import build_change_events, last_change_time
from everwas.sources import files
from everwas.sources.warehouse import Warehouse
from everwas.spec import HistorySpec


@dataclass(frozen=True)
class ChangeFeed:
    """A change feed for one table and consumer, with a Parquet directory per export and a watermark for progress.

    Attributes:
        warehouse: Warehouse that stores the watermark in `<table>_mark_<consumer>`.
        spec: Specification of the table to export.
        consumer: Consumer name, containing only letters, digits and underscores.
        folder: Output directory. Each export writes an `after-<watermark>` subdirectory.
        first_mark: Initial watermark, used if none is stored for the consumer.
    """

    warehouse: Warehouse
    spec: HistorySpec
    consumer: str
    folder: str
    first_mark: datetime = datetime.min

    @property
    def mark_table(self) -> str:
        return f"{self.spec.table}_mark_{self.consumer}"

    def mark(self) -> datetime:
        """Return the watermark: the timestamp of the last exported change."""
        self.warehouse.recover(self.mark_table)
        if not self.warehouse.exists(self.mark_table):
            return self.first_mark
        return self.warehouse.read(self.mark_table).first()["mark"]

    def export(self, history_df: DataFrame) -> DataFrame:
        """Write the change events after the watermark, advance the watermark and return the written events.

        An export directory becomes visible only once complete. If an interrupted run already wrote one for this
        watermark, the consumer may have read it, so it is left unchanged and the watermark is advanced past it.
        """
        spark = self.warehouse.spark
        watermark = self.mark()
        events_df = build_change_events(history_df, self.spec, watermark)
        output_path = f"{self.folder}/after-{watermark.isoformat(timespec='microseconds').replace(':', '')}"
        if not files.exists(spark, output_path):
            if history_df.filter(
                last_change_time() > timestamp_ntz_lit(watermark)
            ).isEmpty():
                return events_df.limit(0)
            staging_path = f"{self.folder}/_unfinished-{uuid4().hex}"
            events_df.write.parquet(staging_path)
            files.move_path(spark, staging_path, output_path)
        exported_df = spark.read.schema(events_df.schema).parquet(output_path)
        self.warehouse.replace(
            self.mark_table, exported_df.agg(F.max("change_dt").alias("mark"))
        )
        return exported_df
