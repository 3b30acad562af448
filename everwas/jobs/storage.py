"""Read and write history tables while preserving their layout, handling key skew and minimizing rewrites."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from everwas import columns as c
from everwas.functions.times import timestamp_ntz_lit, truncate_to_month
from everwas.functions.values import holds
from everwas.functions.versions import is_closed
from everwas.operators.rewrites import ARCHIVE_MONTH_COLUMN
from everwas.plans.skew import HotKeys, anti_join_by_row_hash
from everwas.sources.tables import TableSource, read_history
from everwas.sources.warehouse import (
    TableProperties,
    Warehouse,
    repartition_by_bucket,
    work_table_name,
)
from everwas.spec import HistorySpec, Layout

ARCHIVE_LAYOUT = Layout(partition_by=[ARCHIVE_MONTH_COLUMN])


@dataclass(frozen=True)
class StoredHistory:
    """The current state of a history table. Metadata is cached, so create a new instance after each publish."""

    warehouse: Warehouse
    spec: HistorySpec

    @cached_property
    def layout(self) -> Layout:
        """The table's existing layout. The spec's bucketing applies only if the table is not bucketed yet."""
        stored_layout = self.warehouse.layout(self.spec.history_table)
        return (
            stored_layout
            if stored_layout.buckets
            else replace(self.spec.layout, partition_by=stored_layout.partition_by)
        )

    @cached_property
    def hot(self) -> HotKeys:
        """The distribution key values with too many rows for a single task to read or write."""
        key_columns = self.layout.distribute_by
        return (
            HotKeys.find(self.warehouse.scan(self.spec.history_table), key_columns)
            if key_columns
            else HotKeys(key_columns)
        )

    def read(self) -> DataFrame:
        """Read the table with a bucketed scan, or by file split if it has hot keys."""
        return (self.warehouse.scan if self.hot else self.warehouse.read)(
            self.spec.history_table
        )

    def stage(
        self,
        versions: DataFrame,
        properties: TableProperties | None = None,
        unchanged: DataFrame | None = None,
    ) -> DataFrame:
        """Stage the table's next state. `unchanged` rows come directly from `read` and are copied without a shuffle.

        Existing table properties are kept: an interrupted backlog or stream uses them to identify loaded batches.
        """
        table = self.spec.history_table
        df = repartition_by_bucket(versions, self.layout, self.hot)
        if unchanged is not None:
            df = unchanged.select(*df.columns).union(df)
        properties = {**self.warehouse.notes(table), **(properties or {})}
        staged = self.warehouse.stage(table, df, self.layout, properties, arranged=True)
        return self.warehouse.scan(work_table_name(table)) if self.hot else staged

    def stage_live(
        self, versions: DataFrame, properties: TableProperties | None = None
    ) -> DataFrame:
        """Stage the next state from `versions`, which must exclude previously closed ones. Call `retire_closed` next."""
        return self.stage(
            versions,
            properties,
            None if self.spec.archive_closed else self.read().filter(is_closed()),
        )

    def retire_closed(self) -> None:
        """Archive the closed versions omitted by `stage_live`, skipping any that an interrupted job already archived."""
        if not self.spec.archive_closed:
            return
        to_archive = _exclude_archived_versions(
            self.warehouse, self.spec, self.read().filter(is_closed())
        )
        to_archive = to_archive.withColumn(
            ARCHIVE_MONTH_COLUMN, truncate_to_month(c.VALID_TO)
        )
        self.warehouse.ensure(
            self.spec.archive_table, to_archive.schema, ARCHIVE_LAYOUT
        )
        self.warehouse.append(self.spec.archive_table, to_archive, widen=True)


def all_versions(tables: TableSource, spec: HistorySpec) -> DataFrame:
    """Return the union of the history and its archive, deduplicating versions present in both."""
    history = read_history(tables, spec)
    if not tables.exists(spec.archive_table):
        return history
    unarchived = history.filter(~holds(is_closed())).union(
        _exclude_archived_versions(tables, spec, history.filter(is_closed()))
    )
    return unarchived.union(_read_archived_versions(tables, spec, history))


def append_missing_rows(
    warehouse: Warehouse, table: str, df: DataFrame, audit_columns: Sequence[str] = ()
) -> None:
    """Append only rows missing from `table`, so reruns are idempotent. `audit_columns` are not compared."""
    if warehouse.exists(table):
        existing_df = df.limit(0).unionByName(
            warehouse.read(table), allowMissingColumns=True
        )
        df = anti_join_by_row_hash(
            df, existing_df.select(*df.columns).drop(*audit_columns)
        )
    warehouse.append(table, df, widen=True)


def _read_archived_versions(
    tables: TableSource, spec: HistorySpec, history: DataFrame
) -> DataFrame:
    """Read the archive aligned to the history schema, which may have gained columns."""
    archive = tables.read(spec.archive_table).drop(ARCHIVE_MONTH_COLUMN)
    return history.limit(0).unionByName(archive, allowMissingColumns=True)


def _exclude_archived_versions(
    tables: TableSource, spec: HistorySpec, closed: DataFrame
) -> DataFrame:
    """Anti-join `closed` against the archive, pruning archive rows (usually all) that ended before its earliest end time."""
    if not tables.exists(spec.archive_table):
        return closed
    min_valid_to = closed.agg(F.min(c.VALID_TO)).first()[0] or c.OPEN_END
    is_recent = (F.col(c.VALID_TO) >= timestamp_ntz_lit(min_valid_to)) | F.isnull(
        c.VALID_TO
    )
    return anti_join_by_row_hash(
        closed, _read_archived_versions(tables, spec, closed).filter(is_recent)
    )
