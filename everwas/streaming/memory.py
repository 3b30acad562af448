"""Keyed streaming state, bucketed so that each batch shuffles only its own rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas.plans.sizes import get_shuffle_partitions
from everwas.sources.warehouse import Warehouse, repartition_by_bucket
from everwas.spec import Layout
from everwas.streaming.job import STREAM_BATCH, BatchPartitionedTable


@dataclass(frozen=True)
class KeyedStateTable:
    """A state table bucketed by `keys`, to which each batch adds a partition.

    Every `fold_every` batches, `fold` is applied and the partitions are compacted into one to limit the file count.
    """

    warehouse: Warehouse
    table: str
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows
    fold_every: int = 64

    def start_with(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows` as the initial state before the first batch."""
        self._replace(rows, -1)

    def prepare(
        self, batch_id: int, get_initial_state: Callable[[], DataFrame]
    ) -> None:
        """Prepare for a batch: initialize the state if the table is missing, or compact it when due."""
        self.warehouse.recover(self.table)
        if not self.warehouse.exists(self.table):
            self.start_with(get_initial_state())
        elif batch_id % self.fold_every == 0:
            self._replace(self.fold(self._batches.read(before=batch_id)), batch_id - 1)

    def about(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the state rows written before `batch_id` for the keys in `batch_df`."""
        num_buckets = self.warehouse.layout(self.table).buckets
        batch_keys_df = (
            batch_df.select(*self.keys).distinct().repartition(num_buckets, *self.keys)
        )
        return self._batches.read(before=batch_id).join(
            batch_keys_df, list(self.keys), "left_semi"
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self._batches.write(
            repartition_by_bucket(rows, self.warehouse.layout(self.table)), batch_id
        )

    @property
    def _batches(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(self.warehouse, self.table)

    def _replace(self, rows: DataFrame, batch_id: int) -> None:
        layout = Layout(
            [STREAM_BATCH],
            get_shuffle_partitions(self.warehouse.spark),
            self.keys,
            self.keys,
        )
        self.warehouse.replace(
            self.table,
            rows.withColumn(STREAM_BATCH, F.lit(batch_id).cast("long")),
            layout,
        )
